"""Employer reports across the job and layoff feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.functions.text import employer_key
from gradyield.models.entities import get_latest_postings
from gradyield.operators.components import group_by_shared_key
from gradyield.operators.joins import attach, union_by_name
from gradyield.session import materialize

# "Doing business as" and "formerly known as" separate the aliases within one company name.
_ALIAS_SEPARATOR = "(?i) (?:dba|fka) "


def compute_employer_concentration(jobs: DataFrame) -> DataFrame:
    """Return the Herfindahl-Hirschman index and the largest employer per state and category."""
    company_counts = (
        get_latest_postings(jobs, "state", "category", "company")
        .filter("state IS NOT NULL")
        .groupBy("state", "category", "company")
        .agg(F.count("*").alias("n"))
    )
    return company_counts.groupBy("state", "category").agg(
        F.sum("n").alias("postings"),
        F.count("*").alias("employers"),
        F.expr("sum(pow(n, 2)) / pow(sum(n), 2) AS concentration"),
        F.expr("min_by(company, struct(-n, company)) AS top_company"),
        F.expr("max(n) / sum(n) AS top_share"),
    )


def find_dominant_employers(jobs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return employers with at least ``min_share`` of all job rows, without shuffling the others.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates with no false negatives.
    Only those are then counted, so the reported counts are in fact exact.
    """
    candidates = jobs.freqItems(["company"], min_share / 2).selectExpr(
        "explode(company_freqItems) AS suspect"
    )
    counts = (
        jobs.join(F.broadcast(candidates), F.col("company") == F.col("suspect"), "left")
        .groupBy("suspect")
        .agg(F.count("*").alias("approx_rows"))
    )
    return (
        counts.selectExpr(
            "collect_list(struct(suspect AS company, approx_rows)) AS suspects",
            "sum(approx_rows) AS total_rows",
        )
        .select(F.inline("suspects"), "total_rows")
        .filter(
            F.isnotnull("company") & (F.expr("approx_rows / total_rows") >= min_share)
        )
    )


def count_postings_around_layoffs(
    layoffs: DataFrame, jobs: DataFrame, window_days: int = 90
) -> DataFrame:
    """Count an employer's postings in the ``window_days`` before and starting on each layoff date.

    Both feeds are aggregated into one timeline with a row per employer and day. This avoids joining
    layoffs to postings and bounds even the largest window partition by the number of days.
    """
    notices = layoffs.selectExpr(
        "company",
        "date(effective_date) AS day",
        "1 AS notices",
        "number_of_workers AS workers",
    )
    postings = get_latest_postings(jobs, "company", "posting_date").selectExpr(
        "company", "posting_date AS day", "1 AS postings"
    )
    timeline = (
        union_by_name(notices, postings)
        .filter("day IS NOT NULL")
        .groupBy(
            employer_key("company").alias("employer"), F.unix_date("day").alias("day")
        )
        .agg(*(F.sum(name).alias(name) for name in ("notices", "workers", "postings")))
    )
    date_window = Window.partitionBy("employer").orderBy("day")
    frame_bounds = {
        "postings_before": (-window_days, -1),
        "postings_after": (0, window_days - 1),
    }
    return timeline.select(
        "employer",
        F.date_from_unix_date("day").alias("layoff_date"),
        "notices",
        "workers",
        *(
            F.zeroifnull(
                F.sum("postings").over(date_window.rangeBetween(*bounds))
            ).alias(name)
            for name, bounds in frame_bounds.items()
        ),
    ).filter("notices > 0 AND employer != ''")


def group_employer_names(jobs: DataFrame, layoffs: DataFrame) -> DataFrame:
    """Group the spelling variants, trade names and former names of each employer."""
    mentions = union_by_name(
        jobs.selectExpr("company", "true AS is_job"),
        layoffs.selectExpr("company", "false AS is_job"),
    )
    name_counts = materialize(
        mentions.filter("company IS NOT NULL")
        .groupBy("company")
        .agg(
            F.expr("count_if(is_job) AS job_rows"),
            F.expr("count_if(NOT is_job) AS layoff_rows"),
        ),
        "employer-names",
    )
    name_parts = name_counts.select(
        "company", F.explode(F.split("company", _ALIAS_SEPARATOR)).alias("piece")
    )
    aliases = name_parts.withColumn("alias", employer_key("piece")).filter(
        "alias != ''"
    )
    members = name_counts.join(
        group_by_shared_key(aliases, "company", "alias"), "company", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "company"))
    group_stats = members.groupBy("component").agg(
        F.min("company").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("job_rows").alias("group_job_rows"),
        F.sum("layoff_rows").alias("group_layoff_rows"),
    )
    return attach(
        members.select("company", "component"), group_stats, ["component"]
    ).drop("component")
