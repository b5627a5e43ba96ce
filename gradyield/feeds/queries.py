"""Queries that run individual cleaning steps on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.feeds import jobs
from gradyield.session import materialize
from gradyield.sources.dataset import Dataset


def clean_html_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, company and description of each job record as plain text."""
    records = jobs.clean_text(Dataset(spark, folder)["job_extracts"])
    return records.select("record_id", *jobs.HTML_COLUMNS)


def parse_posting_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publication date of each job record, without time zone conversion."""
    records = jobs.parse_posting_date(Dataset(spark, folder)["job_extracts"])
    return records.select("record_id", "posting_date")


def normalize_salary_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered salary bounds of each job record and their midpoint."""
    records = jobs.normalize_salaries(Dataset(spark, folder)["job_extracts"])
    return records.select("record_id", "salary_min", "salary_max", "salary_avg")


def split_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Split the location of each job record into city and state."""
    records = jobs.split_location(Dataset(spark, folder)["job_extracts"])
    return records.select("record_id", "location", "city", "state")


def job_transform_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input, invalid, duplicate and retained records per extraction."""
    extracts = Dataset(spark, folder)["job_extracts"]
    return jobs.compute_funnel_stats(
        extracts, jobs.transform_extractions(extracts), jobs.EXTRACTION_KEY
    )


def job_strict_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the search page records dropped and retained by the strict rules, per load date."""
    records = materialize(
        jobs.extract(Dataset(spark, folder)["job_pages"], jobs.STRICT_RULES), "records"
    )
    cleaned = jobs.transform_page_records(records, jobs.STRICT_RULES)
    return jobs.compute_funnel_stats(records, cleaned, ["load_date"], jobs.STRICT_RULES)
