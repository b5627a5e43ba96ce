"""Demand per job category: daily counts, trends, rolling distinct counts and skill terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.analytics.calendar import cross_join_calendar, build_run_calendar
from gradyield.functions.text import terms
from gradyield.models.entities import get_latest_postings

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def count_daily_jobs(jobs: DataFrame) -> DataFrame:
    """Return a zero-filled ``job_count`` per category and run, plus the ``last_run`` date."""
    counts = jobs.groupBy("category", "load_date").count()
    counts_by_date = F.map_from_entries(F.collect_list(F.struct("load_date", "count")))
    per_category = counts.groupBy("category").agg(counts_by_date.alias("by_day"))
    return cross_join_calendar(per_category, build_run_calendar(jobs)).selectExpr(
        "category",
        "load_date",
        "zeroifnull(by_day[load_date]) AS job_count",
        "last_run",
    )


def compute_moving_average(jobs: DataFrame) -> DataFrame:
    """Return daily job counts with a 7-day average over runs, daily share and weekly growth."""
    date_window = Window.partitionBy("category").orderBy(F.unix_date("load_date"))
    job_count = F.col("job_count")
    prev_week_count = F.max(job_count).over(date_window.rangeBetween(-7, -7))
    return count_daily_jobs(jobs).select(
        "category",
        "load_date",
        job_count,
        F.avg(job_count).over(date_window.rangeBetween(-6, 0)).alias("avg_7d"),
        (job_count / F.sum(job_count).over(Window.partitionBy("load_date"))).alias(
            "share"
        ),
        F.try_divide(job_count - prev_week_count, prev_week_count).alias(
            "weekly_growth"
        ),
    )


def forecast_demand(jobs: DataFrame, days_ahead: int = 14) -> DataFrame:
    """Extrapolate each category's least-squares trend beyond the last run, floored at 0."""
    trends = (
        count_daily_jobs(jobs)
        .withColumn("day", F.datediff("load_date", "last_run"))
        .groupBy("category", "last_run")
        .agg(
            F.avg("job_count").alias("mean_jobs"),
            F.avg("day").alias("mean_day"),
            F.zeroifnull(F.regr_slope("job_count", "day")).alias("slope"),
        )
    )
    return trends.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(days_ahead)))
    ).selectExpr(
        "category",
        "date_add(last_run, day) AS forecast_date",
        "greatest(mean_jobs + slope * (day - mean_day), 0) AS forecast_jobs",
        "mean_jobs",
    )


def estimate_rolling_reach(jobs: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct postings and employers per category over a trailing window.

    Each day is aggregated into HyperLogLog sketches once, so windows merge sketches, not raw rows.
    """
    sketch_cols = {"approx_jobs": "job_id", "approx_companies": "company"}
    daily_sketches = jobs.groupBy("category", "load_date").agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    trailing_window = (
        Window.partitionBy("category").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumn("day", F.unix_date("load_date")).select(
        "category",
        "load_date",
        F.sum("rows").over(trailing_window).alias("window_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(c).over(trailing_window)).alias(c)
            for c in sketch_cols
        ),
    )


def find_distinctive_terms(
    jobs: DataFrame, top_n: int = 20, min_postings: int = 3
) -> DataFrame:
    """Return the description terms most concentrated in each category, with their mean salary."""
    term_stats = (
        get_latest_postings(jobs, "category", "description", "salary_avg")
        .select("category", "salary_avg", F.explode(terms("description")).alias("term"))
        .groupBy("category", "term")
        .agg(F.count("*").alias("postings"), F.avg("salary_avg").alias("avg_salary"))
    )
    share = F.col("postings") / F.sum("postings").over(Window.partitionBy("term"))
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("category_share"), F.desc("postings"), "term"
    )
    return (
        term_stats.withColumn("category_share", share)
        .filter(F.col("postings") >= min_postings)
        .withColumn("term_rank", F.row_number().over(rank_window))
        .filter(F.col("term_rank") <= top_n)
        .select(
            "category", "term", "term_rank", "postings", "category_share", "avg_salary"
        )
    )
