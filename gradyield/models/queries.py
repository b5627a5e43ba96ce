"""Entry points that build the models and views from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.models import entities, views
from gradyield.plans.build import build_models, publish_views
from gradyield.sources.dataset import Dataset
from gradyield.sources.warehouse import Warehouse


def degree_roi_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging views and build the main mart by institution and occupation group."""
    selection = ["staging", "degree_roi_outlook"]
    models = build_models(Warehouse.scratch(spark), selection, Dataset(spark, folder))
    return models["degree_roi_outlook"]


def institution_outlook_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main mart and publish the view that adds each institution's attributes."""
    warehouse = Warehouse.scratch(spark)
    build_models(
        warehouse, ["stg_institution", "degree_roi_outlook"], Dataset(spark, folder)
    )
    return spark.table(f"{warehouse.namespace}.{views.OUTLOOK_DETAIL}")


def institution_local_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart that joins each institution to its state's job-market metrics."""
    model_name = "institution_local_outlook"
    return build_models(Warehouse.scratch(spark), [model_name], Dataset(spark, folder))[
        model_name
    ]


def stg_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Publish institutions with full state names and ROI metrics."""
    return _read_published_view(spark, folder, "stg_institution")


def stg_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish job listings with integer salaries and occupation groups."""
    return _read_published_view(spark, folder, "stg_jobs")


def stg_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish layoff notices with occupation groups."""
    return _read_published_view(spark, folder, "stg_layoffs")


def stg_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish projections with integer measures and occupation groups."""
    return _read_published_view(spark, folder, "stg_projections")


def stg_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the union of the three lookup tables, tagged by lookup type."""
    return _read_published_view(spark, folder, "stg_lookups")


def skill_demand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish demand and salary metrics per category and load date."""
    return _read_published_view(spark, folder, "vw_skill_demand_index")


def salary_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Publish salary mean and quartiles per category and posting date."""
    return _read_published_view(spark, folder, "vw_salary_trends")


def job_market_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily job-market metrics per city."""
    return _read_published_view(spark, folder, "vw_job_market_by_location")


def company_hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily hiring metrics per employer."""
    return _read_published_view(spark, folder, "vw_company_hiring_trends")


def occupation_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row per occupation, with unrounded metrics."""
    return entities.get_current_occupations(
        Dataset(spark, folder)["employment_projections"]
    )


def layoff_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row per layoff notice, with its row count before deduplication."""
    return entities.get_latest_notices(Dataset(spark, folder)["layoff_events"])


def _read_published_view(spark: SparkSession, folder: str, view: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    publish_views(warehouse, [view], Dataset(spark, folder))
    return spark.table(f"{warehouse.namespace}.{view}")
