"""Deduplicate source tables to one row per posting, layoff notice or occupation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.numbers import parse_amount
from gradyield.operators.dedup import deduplicate_keep_last
from gradyield.schemas import LAYOFF_EVENTS

OCCUPATION_METRICS = {
    "employment_2024": "employment_2024",
    "employment_2034": "employment_2034",
    "annual_openings": "occupational_openings_2024_2034_annual_avg",
    "median_wage": "median_annual_wage_2024",
}

_NOTICE_PRECEDENCE = (
    "load_timestamp",
    "number_of_workers",
    "city",
    "warn_received_date",
    "closure_layoff",
    "layoffduration",
    "region",
    "county",
    "industry",
)


def get_latest_postings(jobs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest ``columns``, ``first_seen``, ``last_seen`` and ``days_seen`` per ``job_id``."""
    return jobs.groupBy("job_id").agg(
        *(F.expr(f"max_by({name}, load_date) AS {name}") for name in columns),
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        F.count("*").alias("days_seen"),
    )


def get_latest_notices(layoffs: DataFrame) -> DataFrame:
    """Return the latest row per layoff notice, with its row count across reruns as ``copies``."""
    return deduplicate_keep_last(
        layoffs, LAYOFF_EVENTS.key, _NOTICE_PRECEDENCE, copies=F.count("*")
    )


def deduplicate_notices(layoffs: DataFrame) -> DataFrame:
    """Return the key, worker count and industry of each notice from its latest load.

    Ties are broken by the highest worker count, then by the alphabetically first industry.
    """
    order_by = ["load_timestamp", "number_of_workers"]
    grouped = layoffs.groupBy(*LAYOFF_EVENTS.key, *order_by)
    return deduplicate_keep_last(
        grouped.agg(F.min("industry").alias("industry")), LAYOFF_EVENTS.key, order_by
    )


def get_current_occupations(projections: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per occupation code with the unrounded metrics from its latest load.

    Conflicts within that load resolve to the maximum metric and the alphabetically first string.
    """
    per_load_df = (
        projections.filter("occupation_code IS NOT NULL")
        .groupBy("occupation_code", "load_timestamp")
        .agg(
            F.min("occupation_title").alias("occupation_title"),
            F.min("typical_entry_level_education").alias("entry_education"),
            F.count_distinct("job_title").alias("job_titles"),
            *(
                F.max(parse_amount(source_col)).alias(name)
                for name, source_col in OCCUPATION_METRICS.items()
            ),
            *(F.min(name).alias(name) for name in extra_columns),
        )
    )
    return deduplicate_keep_last(
        per_load_df, ["occupation_code"], ["load_timestamp"]
    ).drop("load_timestamp")
