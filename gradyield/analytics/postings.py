"""Posting lifecycle reports. A posting has at most one row per day, which bounds window sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.analytics.calendar import join_calendar, build_run_calendar
from gradyield.models.entities import get_latest_postings
from gradyield.operators.intervals import assign_island_ids
from gradyield.operators.joins import attach
from gradyield.session import materialize


def compute_posting_lifetimes(jobs: DataFrame) -> DataFrame:
    """Return each posting's lifetime in the feed and how many runs in that period omitted it."""
    calendar = build_run_calendar(jobs)
    start_runs = calendar.selectExpr("load_date AS first_seen", "run AS first_run")
    end_runs = calendar.selectExpr(
        "load_date AS last_seen", "run AS final_run", "last_run"
    )
    return (
        get_latest_postings(jobs, "company", "category")
        .transform(join_calendar, start_runs, "first_seen")
        .transform(join_calendar, end_runs, "last_seen")
        .selectExpr(
            "job_id",
            "company",
            "category",
            "first_seen",
            "last_seen",
            "days_seen",
            "datediff(last_seen, first_seen) + 1L AS span_days",
            "final_run - first_run + 1 - days_seen AS runs_missed",
            "last_seen = last_run AS still_open",
        )
    )


def posting_survival(jobs: DataFrame) -> DataFrame:
    """Estimate the share of postings open longer than ``span_days`` per category (Kaplan-Meier).

    A simple mean underestimates lifetimes because open postings are right-censored. Here they
    count as at risk for their observed duration. Postings from the first run are excluded because
    their start date is unknown.
    """
    has_known_start = F.col("first_seen") > jobs.agg(F.min("load_date")).scalar()
    duration_counts = (
        compute_posting_lifetimes(jobs)
        .filter(has_known_start)
        .groupBy("category", "span_days")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(~F.col("still_open")).alias("closed"),
        )
    )
    category_window = Window.partitionBy("category")
    at_risk = F.sum("postings").over(category_window.orderBy(F.desc("span_days")))
    survival = F.product(F.expr("1 - closed / at_risk")).over(
        category_window.orderBy("span_days")
    )
    return duration_counts.select(
        "category", "span_days", at_risk.alias("at_risk"), "closed"
    ).withColumn("survival", survival)


def compute_daily_churn(jobs: DataFrame) -> DataFrame:
    """Count new, continued, returned and dropped postings per category between consecutive runs."""
    run_window = Window.partitionBy("job_id", "category").orderBy("run")
    observations = (
        jobs.select("job_id", "category", "load_date")
        .transform(join_calendar, build_run_calendar(jobs), "load_date")
        .withColumns(
            {
                "before": F.lag("run").over(run_window),
                "after": F.lead("run").over(run_window),
            }
        )
    )
    run_counts = observations.groupBy("category", "load_date", "next_run").agg(
        F.expr("count_if(before IS NULL) AS new"),
        F.expr("count_if(before = run - 1) AS continued"),
        F.expr("count_if(before < run - 1) AS returned"),
        F.expr("count_if(after IS DISTINCT FROM run + 1) AS leaving"),
    )
    # Attribute dropped postings to the next run, the first one they are missing from.
    churn_counts = run_counts.selectExpr(
        "category",
        """stack(2, load_date, new, continued, returned, 0L, next_run, 0L, 0L, 0L, leaving)
           AS (load_date, new, continued, returned, dropped)""",
    )
    statuses = ("new", "continued", "returned", "dropped")
    return (
        churn_counts.filter("load_date IS NOT NULL")
        .groupBy("load_date", "category")
        .agg(
            F.expr("sum(new + continued + returned) AS active_jobs"),
            *(F.sum(status).alias(f"{status}_jobs") for status in statuses),
        )
    )


def detect_salary_changes(jobs: DataFrame) -> DataFrame:
    """Return each change in a posting's salary relative to its previous positive salary."""
    date_window = Window.partitionBy("job_id").orderBy("load_date")
    return (
        jobs.filter("salary_avg > 0")
        .select(
            "job_id",
            "load_date",
            "company",
            F.lag("load_date").over(date_window).alias("previous_load_date"),
            F.lag("salary_avg").over(date_window).alias("old_salary"),
            F.col("salary_avg").alias("new_salary"),
        )
        .filter("old_salary != new_salary")
        .withColumn(
            "change_pct", F.expr("100 * (new_salary - old_salary) / old_salary")
        )
    )


def build_repost_chains(jobs: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group job IDs for the same vacancy (company, title, location) into repost chains.

    IDs first seen on the same day always share a chain, so they are pre-aggregated into one
    interval. This limits each window partition to one row per day, even with millions of IDs.
    """
    vacancy_keys = ["company", "job_title", "location"]
    postings = materialize(get_latest_postings(jobs, *vacancy_keys), "postings")
    intervals = postings.groupBy(*vacancy_keys, "first_seen").agg(
        F.max("last_seen").alias("last_seen"),
        F.min("job_id").alias("first_id"),
        F.count("*").alias("ids"),
    )
    chain_window = Window.partitionBy(*vacancy_keys, "island")
    chains = assign_island_ids(
        intervals, vacancy_keys, "first_seen", "last_seen", max_gap_days
    ).select(
        *vacancy_keys,
        "first_seen",
        F.min_by("first_id", "first_seen").over(chain_window).alias("chain_id"),
        F.sum("ids").over(chain_window).alias("chain_size"),
        F.min("first_seen").over(chain_window).alias("chain_start"),
        F.max("last_seen").over(chain_window).alias("chain_end"),
    )
    return attach(postings, chains, [*vacancy_keys, "first_seen"]).select(
        "job_id", "chain_id", "chain_size", "chain_start", "chain_end"
    )
