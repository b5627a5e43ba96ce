"""Statistics, audits and data tests over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.feeds import jobs
from gradyield.operators.checks import require_non_empty
from gradyield.plans.build import MODELS, run_model_tests
from gradyield.quality import audits, lookups, reconciliation, statistics
from gradyield.schemas import INSTITUTIONS
from gradyield.sources.dataset import Dataset


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of every data test on the staging models and the main mart."""
    return run_model_tests(Dataset(spark, folder)).results


def job_feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report missed runs and late-arriving rows in the job feed, by day."""
    return audits.check_feed_freshness(Dataset(spark, folder)["job_listings"])


def job_load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return job table statistics for each load date."""
    return statistics.job_load_stats(Dataset(spark, folder)["job_listings"])


def job_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the job table's latest load date."""
    return statistics.job_quality_summary(Dataset(spark, folder)["job_listings"])


def wage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coverage and range of median wages in the projections table."""
    return statistics.compute_wage_stats(
        Dataset(spark, folder)["employment_projections"]
    )


def layoff_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals, distinct counts and the date range of the layoff table."""
    return statistics.layoff_stats(Dataset(spark, folder)["layoff_events"])


def institution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and value ranges for the institution table, which must not be empty."""
    institutions = require_non_empty(
        Dataset(spark, folder)["institutions"], "institutions"
    )
    return statistics.institution_profile(institutions)


def stored_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report not-null, length and uniqueness violations in the four feed tables."""
    return audits.check_stored_constraints(Dataset(spark, folder))


def page_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed, empty, cut-off and used job pages per load date and category."""
    pages = Dataset(spark, folder)["job_pages"]
    return audits.audit_pages(
        pages, jobs.STANDARD_RULES.paging, by=["load_date", "category"]
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return transformed, inserted and final row counts for each load in the landing tables."""
    return reconciliation.reconcile_loads(Dataset(spark, folder))


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts for the feed tables and models."""
    return audits.get_row_counts(Dataset(spark, folder))


def merge_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate merge keys in the four feed tables."""
    return audits.merge_key_audit(Dataset(spark, folder))


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw values with missing or duplicate lookup mappings."""
    return lookups.lookup_coverage(Dataset(spark, folder))


def lookup_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an occupation group for raw values missing from the lookups."""
    return lookups.suggest_lookup_mappings(Dataset(spark, folder))
