"""Layoff trends and notice lead times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.operators.joins import attach
from gradyield.operators.quantiles import exact_quantiles

FULL_NOTICE_DAYS = 60


def compute_monthly_trends(grouped_layoffs: DataFrame) -> DataFrame:
    """Return gap-filled monthly layoffs per group, with a 12-month rolling sum and 12-month lag."""
    monthly = (
        grouped_layoffs.filter("effective_date IS NOT NULL")
        .groupBy(
            "occupation_group", F.expr("trunc(date(effective_date), 'month') AS month")
        )
        .agg(F.count("*").alias("notices"), F.sum("number_of_workers").alias("workers"))
    )
    group_window = Window.partitionBy("occupation_group")
    gap_end = F.coalesce(
        F.add_months(F.lead("month").over(group_window.orderBy("month")), -1), "month"
    )
    gap_filled = (
        monthly.withColumn("gap", F.months_between(gap_end, "month").cast("int"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
        .selectExpr(
            "occupation_group",
            "add_months(month, offset) AS month_start",
            "IF(offset = 0, notices, 0) AS notices",
            "IF(offset = 0, zeroifnull(workers), 0) AS workers",
        )
    )
    month_window = group_window.orderBy("month_start")
    return gap_filled.withColumns(
        {
            "workers_12m": F.sum("workers").over(month_window.rowsBetween(-11, 0)),
            "workers_year_before": F.lag("workers", 12).over(month_window),
        }
    )


def compute_notice_lead_time(layoffs: DataFrame) -> DataFrame:
    """Return the median lead time in days and short and late notice counts per state and year."""
    keys = ["state", "effective_year"]
    lead_times = layoffs.dropna(
        subset=["warn_received_date", "effective_date"]
    ).selectExpr(
        "state",
        "year(effective_date) AS effective_year",
        "datediff(effective_date, warn_received_date) AS lead",
        "number_of_workers",
    )
    is_short_notice = F.col("lead") < FULL_NOTICE_DAYS
    short_notice_workers = F.sum(F.when(is_short_notice, F.col("number_of_workers")))
    counts = lead_times.groupBy(*keys).agg(
        F.count_if(is_short_notice).alias("short_notices"),
        F.zeroifnull(short_notice_workers).alias("short_notice_workers"),
        F.count_if(F.col("lead") < 0).alias("late_notices"),
    )
    medians = exact_quantiles(lead_times, keys, "lead", {"median_lead_days": 0.5})
    medians = medians.selectExpr(*keys, "group_size AS notices", "median_lead_days")
    return attach(medians, counts, keys)
