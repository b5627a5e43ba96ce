"""Helpers for building and joining a calendar of feed run dates.

A calendar has one row per day, so a century is at most 36,525 rows regardless of feed size. This
bound makes it safe to collect into an array, sort and broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_run_calendar(rows: DataFrame) -> DataFrame:
    """Return each ``load_date`` with its ``run`` index and ``next_run`` and ``last_run`` dates."""
    load_dates = rows.select("load_date").distinct()
    return (
        load_dates.agg(F.sort_array(F.collect_list("load_date")).alias("days"))
        .select("days", F.posexplode("days").alias("run", "load_date"))
        .selectExpr(
            "load_date",
            "run",
            "get(days, run + 1) AS next_run",
            "element_at(days, -1) AS last_run",
        )
    )


def join_calendar(rows: DataFrame, calendar: DataFrame, day: str) -> DataFrame:
    """Broadcast join ``calendar`` to ``rows`` on the date column named by ``day``."""
    return rows.join(F.broadcast(calendar), day)


def cross_join_calendar(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cross join pre-aggregated rows with every date in ``calendar``."""
    calendar_array = calendar.agg(F.collect_list(F.struct(*calendar.columns)))
    return rows.select("*", F.inline(calendar_array.scalar()))
