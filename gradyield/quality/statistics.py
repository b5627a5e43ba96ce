"""Summary statistics computed after each load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.numbers import parse_amount


def job_load_stats(jobs: DataFrame) -> DataFrame:
    """Compute row and distinct counts, posting date range and mean salary bounds per load date."""
    return jobs.groupBy("load_date").agg(
        F.count("*").alias("total_records"),
        F.count_distinct("job_id").alias("unique_jobs"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("category").alias("unique_categories"),
        F.min("posting_date").alias("earliest_posting"),
        F.max("posting_date").alias("latest_posting"),
        F.avg("salary_min").alias("avg_min_salary"),
        F.avg("salary_max").alias("avg_max_salary"),
        F.count("salary_min").alias("jobs_with_salary"),
    )


def job_quality_summary(jobs: DataFrame, load_date: date | None = None) -> DataFrame:
    """Summarize one load date, by default the latest. Only that partition is fully scanned."""
    load_date = load_date or jobs.agg(F.max("load_date")).first()[0]
    target_date = F.lit(load_date).cast("date")
    return jobs.filter(F.col("load_date") == target_date).agg(
        target_date.alias("load_date"),
        F.count("*").alias("total_records"),
        F.count_distinct("job_id").alias("unique_jobs"),
        F.min("posting_date").alias("earliest_date"),
        F.max("posting_date").alias("latest_date"),
        F.avg("salary_min").alias("avg_min_salary"),
        F.avg("salary_max").alias("avg_max_salary"),
    )


def compute_wage_stats(projections: DataFrame) -> DataFrame:
    """Compute the coverage and range of median wages.

    Top-coded values ('>=210,000') are counted but excluded from the wage aggregates.
    """
    return (
        projections.filter("median_annual_wage_2024 NOT IN ('', 'N/A')")
        .withColumn("wage", parse_amount("median_annual_wage_2024"))
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("occupation_code").alias("unique_occupations"),
            F.count_distinct("job_title").alias("unique_job_titles"),
            F.min("wage").alias("min_wage"),
            F.max("wage").alias("max_wage"),
            F.avg("wage").alias("avg_wage"),
        )
    )


def layoff_stats(layoffs: DataFrame) -> DataFrame:
    """Compute totals, distinct counts and the date range of the layoff table."""
    return layoffs.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("state").alias("unique_states"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("industry").alias("unique_industries"),
        F.sum("number_of_workers").alias("total_workers_affected"),
        F.min("effective_date").alias("earliest_date"),
        F.max("effective_date").alias("latest_date"),
    )


def institution_profile(institutions: DataFrame) -> DataFrame:
    """Compute the row count, key field null counts and monetary min/max/avg (0 if all null)."""
    key_fields = {"id": "institution_id", "name": "institution_name", "state": "state"}
    amount_fields = {
        "tuition": "tuition_in_state",
        "earnings": "earnings_10yrs",
        "debt": "median_debt",
    }
    return institutions.selectExpr(
        "count(*) AS record_count",
        *(
            f"count_if({column} IS NULL) AS null_{label}"
            for label, column in key_fields.items()
        ),
        *(
            f"zeroifnull({agg_func}({column})) AS {agg_func}_{label}"
            for label, column in amount_fields.items()
            for agg_func in ("min", "max", "avg")
        ),
    )
