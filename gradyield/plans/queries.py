"""Sandboxed runs of the warehouse jobs over a directory of Parquet tables.

The input directory is never modified. Each job runs end to end, including file and table writes,
in a temporary warehouse and returns the data it stored there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradyield import schemas
from gradyield.feeds import jobs
from gradyield.plans.build import publish_views
from gradyield.plans.refresh import refresh_warehouse
from gradyield.quality.control_totals import compute_view_totals
from gradyield.session import materialize, run_concurrently
from gradyield.sources.dataset import Dataset
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming.ingest import ingest_jobs


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from all landing tables and return the main mart."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(
        spark, dataset, *schemas.FEED_TABLES, *schemas.LOOKUP_TABLES
    )
    return refresh_warehouse(warehouse, dataset).models["degree_roi_outlook"]
