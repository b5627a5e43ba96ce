"""Expected row counts for each load in the landing tables, computed without running a merge.

A non-null key is inserted by the first load that contains it, unless it is already in the target
table. Keys containing a null are handled differently by each feed. The counts provide an
independent check on the load reports.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.feeds import institutions, layoffs, projections
from gradyield.operators.checks import any_null
from gradyield.schemas import (
    EMPLOYMENT_PROJECTIONS,
    INSTITUTIONS,
    LAYOFF_EVENTS,
    TableSpec,
)
from gradyield.sources.dataset import TableProvider


@dataclass(frozen=True)
class _FeedConfig:
    """Reconciliation settings for one feed.

    ``null_key_adds`` is a SQL expression for the number of rows inserted when a null key occurs
    ``n`` times in one load.
    """

    table: TableSpec
    landed: str
    transform: Callable[[DataFrame], DataFrame]
    null_key_adds: str
    load: str = "load_timestamp"


_FEEDS = {
    "institutions": _FeedConfig(
        INSTITUTIONS, "institution_pages", institutions.extract, "0", load="load_date"
    ),
    "projections": _FeedConfig(
        EMPLOYMENT_PROJECTIONS, "projection_lines", projections.transform, "n"
    ),
    "layoffs": _FeedConfig(LAYOFF_EVENTS, "layoff_lines", layoffs.transform, "1"),
}


def reconcile_loads(tables: TableProvider) -> DataFrame:
    """Return the rows transformed, rows inserted and resulting table row count per feed and load."""
    changes = (
        _count_changes_by_key(tables, feed).withColumn("feed", F.lit(name))
        for name, feed in _FEEDS.items()
    )
    running_total = F.sum("rows_inserted").over(
        Window.partitionBy("feed").orderBy("load_time")
    )
    return (
        reduce(DataFrame.unionByName, changes)
        .groupBy("feed", "load_time")
        .agg(
            F.sum("n").alias("records_transformed"),
            F.sum("inserted").alias("rows_inserted"),
        )
        .withColumn("final_row_count", running_total)
        .filter("load_time IS NOT NULL")
    )


def _count_changes_by_key(tables: TableProvider, feed: _FeedConfig) -> DataFrame:
    """Count incoming and inserted rows per key and load.

    Existing rows are treated as an initial load with a null ``load_time``.
    """
    merge_key = feed.table.key
    landing_df = tables[feed.landed]
    load_time = F.col(feed.load).cast("timestamp_ntz").alias("load_time")
    load_rank = F.row_number().over(Window.partitionBy(*merge_key).orderBy("load_time"))
    inserted_count = (
        F.when(F.isnull("load_time"), F.col("n"))
        .when(any_null(merge_key), F.expr(feed.null_key_adds))
        .otherwise((load_rank == 1).cast("int"))
    )
    load_placeholders = landing_df.select(load_time).selectExpr(
        "load_time", "0 AS n", "0 AS inserted"
    )
    return (
        feed.transform(landing_df)
        .select(*merge_key, load_time)
        .unionByName(
            tables[feed.table.name].select(*merge_key), allowMissingColumns=True
        )
        .groupBy(*merge_key, "load_time")
        .agg(F.count("*").alias("n"))
        .select("load_time", "n", inserted_count.alias("inserted"))
        .unionByName(load_placeholders)
    )
