"""Alerts for employers that post jobs in a state close to the date of a layoff there."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.operators.joins import union_by_name
from gradyield.schemas import Field, TableSpec
from gradyield.session import materialize, run_concurrently
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming.runner import MicroBatch, run_available_batches

_EMPLOYER_FIELDS = (Field("company"), Field("state"))
_LAYOFF_FIELDS = (Field("layoff_date", "date"),)
_HIRING_FIELDS = (Field("load_date", "date"), Field("open_jobs", "bigint"))

LAYOFF_DAYS = TableSpec(
    "layoff_days", "Days with layoffs", _EMPLOYER_FIELDS + _LAYOFF_FIELDS, listed=False
)
HIRING_DAYS = TableSpec(
    "hiring_days",
    "Open jobs per employer, state and day",
    _EMPLOYER_FIELDS + _HIRING_FIELDS,
    key=("company", "state", "load_date"),
    partition="load_date",
    listed=False,
)
ALERTS = TableSpec(
    "hiring_layoff_alerts",
    "Days of hiring close to a layoff by the same employer in the same state",
    _EMPLOYER_FIELDS + _LAYOFF_FIELDS + _HIRING_FIELDS,
    partition="load_date",
)


def join_hiring_to_layoffs(
    hiring: DataFrame, layoffs: DataFrame, within_days: int
) -> DataFrame:
    """Join hiring days to layoff days at most ``within_days`` apart, by employer and state.

    Dates are grouped into bins as wide as the range, so each layoff overlaps at most two bins and
    the range join becomes an equi-join with a few dozen days per join key.
    """
    bin_size = 2 * within_days + 1

    def bin_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {bin_size})"

    first_bin = bin_expr(f"layoff_date - {within_days}")
    last_bin = bin_expr(f"layoff_date + {within_days}")
    binned_layoffs = layoffs.selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin})) AS block"
    )
    return (
        hiring.selectExpr("*", f"{bin_expr('load_date')} AS block")
        .join(binned_layoffs, ["company", "state", "block"])
        .filter(F.abs(F.datediff("load_date", "layoff_date")) <= within_days)
    )


def alert_hiring_near_layoffs(
    warehouse: Warehouse, jobs: DataFrame, layoffs: DataFrame, within_days: int = 30
) -> DataFrame:
    """Update the alerts table incrementally, regardless of which stream is ahead.

    A stream-stream join without a watermark would keep all of an employer's job rows in state under
    one key indefinitely. Instead, both streams are aggregated into tables with one row per employer,
    state and day, and each batch recomputes alerts for the hiring days affected by either stream.
    """
    events = union_by_name(
        jobs.selectExpr("company", "state", "load_date AS day", "true AS is_job"),
        layoffs.selectExpr(
            "company", "state", "date(effective_date) AS day", "false AS is_job"
        ),
    )
    hiring_table, layoff_table, alerts_table = map(
        warehouse.table, (HIRING_DAYS, LAYOFF_DAYS, ALERTS)
    )

    def process_batch(batch: MicroBatch) -> None:
        event_counts = materialize(
            batch.rows.groupBy(*events.columns).count(), "changed-days"
        )
        new_hiring = (
            event_counts.filter("is_job").drop("is_job").toDF(*HIRING_DAYS.columns)
        )
        new_layoffs = (
            event_counts.filter("NOT is_job")
            .drop("is_job", "count")
            .toDF(*LAYOFF_DAYS.columns)
        )
        affected_dates_df = (
            event_counts.selectExpr("day", f"IF(is_job, 0, {within_days}) AS reach")
            .distinct()
            .selectExpr("day", "explode(sequence(-reach, reach)) AS offset")
            .selectExpr("day + offset AS load_date")
        )

        def merge_hiring_counts() -> None:
            days = hiring_table.partitions_of(new_hiring)
            grouped = (
                hiring_table.read(days)
                .unionByName(new_hiring)
                .groupBy(*HIRING_DAYS.key)
            )
            batch.write_once(
                hiring_table, grouped.agg(F.sum("open_jobs").alias("open_jobs")), days
            )

        affected_days, *_ = run_concurrently(
            warehouse.spark,
            lambda: alerts_table.partitions_of(affected_dates_df),
            merge_hiring_counts,
            lambda: layoff_table.replace(
                layoff_table.read().unionByName(new_layoffs).distinct()
            ),
        )
        alerts_table.replace(
            join_hiring_to_layoffs(
                hiring_table.read(affected_days), layoff_table.read(), within_days
            ),
            affected_days,
        )

    run_available_batches(
        warehouse, "hiring_layoff_alerts", events.dropna(), process_batch
    )
    return alerts_table.read()
