"""Entry points that run each streaming job on a dataset folder, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.schemas import JOB_LISTINGS, LAYOFF_EVENTS
from gradyield.sources.dataset import Dataset
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming import aggregates, alerts, ingest, postings


def incremental_job_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream job extracts into the job table and return the updated table."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark, dataset, JOB_LISTINGS)
    return ingest.ingest_jobs(warehouse, dataset.stream("job_extracts"))


def stream_layoff_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed layoff lines into the layoff table and return the updated table."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark, dataset, LAYOFF_EVENTS)
    return ingest.ingest_layoffs(warehouse, dataset.stream("layoff_lines"))


def stream_institution_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream listing pages into the institution history table and return the updated table."""
    dataset = Dataset(spark, folder)
    pages = dataset.stream("institution_pages")
    return ingest.ingest_institution_history(
        Warehouse.scratch(spark), pages, dataset["institutions"]
    )


def stream_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate demand and pay by category and day from streamed job listings."""
    jobs = Dataset(spark, folder).stream("job_listings")
    return aggregates.maintain_skill_demand(Warehouse.scratch(spark), jobs)


def stream_group_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the national group outlook from streamed job listings."""
    dataset = Dataset(spark, folder)
    jobs = dataset.stream("job_listings")
    return aggregates.maintain_group_outlook(Warehouse.scratch(spark), jobs, dataset)


def stream_weekly_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate weekly layoff totals by state from streamed layoff lines."""
    lines = Dataset(spark, folder).stream("layoff_lines")
    return aggregates.maintain_weekly_layoffs(Warehouse.scratch(spark), lines)


def stream_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings in a stream of raw records that are not already in the job table."""
    dataset = Dataset(spark, folder)
    extracts = dataset.stream("job_extracts")
    return postings.detect_new_postings(
        Warehouse.scratch(spark), extracts, dataset["job_listings"]
    )


def stream_posting_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the continuous active periods of each posting in a stream of job listings."""
    jobs = Dataset(spark, folder).stream("job_listings")
    return postings.track_spells(Warehouse.scratch(spark), jobs)


def stream_hiring_layoff_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for hiring within 30 days of a layoff by the same employer in the same state."""
    dataset = Dataset(spark, folder)
    jobs = dataset.stream("job_listings")
    layoffs = dataset.stream("layoff_events")
    return alerts.alert_hiring_near_layoffs(Warehouse.scratch(spark), jobs, layoffs)
