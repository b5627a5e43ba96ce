"""Institution rankings, peer comparisons and changes over time.

These reports take either institutions with ROI measures, as returned by ``stg_institution``, or
the institution version history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.analytics.calendar import cross_join_calendar
from gradyield.functions.numbers import weighted_mean
from gradyield.models.staging import add_return_measures
from gradyield.operators.history import changed_values
from gradyield.operators.joins import attach, union_by_name
from gradyield.session import materialize
from gradyield.operators.quantiles import quantiles_of_ranked, rank_values

TRACKED_OUTCOMES = (
    "tuition_in_state",
    "tuition_out_of_state",
    "avg_net_price",
    "earnings_10yrs",
    "earnings_6yrs",
    "median_debt",
    "completion_rate",
)


def rank_top_by_state(institutions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's best-value institutions. Each task keeps its top N before the shuffle."""
    rank_window = Window.partitionBy("state").orderBy(
        F.desc("value_index"), "institution_id"
    )
    return (
        institutions.dropna(subset=["state", "value_index"])
        .select(
            "state",
            F.row_number().over(rank_window).alias("state_rank"),
            "institution_id",
            "institution_name",
            "value_index",
            "roi_in_state",
            "debt_to_earnings_ratio",
        )
        .filter(F.col("state_rank") <= top_n)
    )


def compute_peer_percentiles(institutions: DataFrame) -> DataFrame:
    """Compute each institution's in-state ROI percentile within its degree level and ownership."""
    peer_keys = ["school_type", "ownership"]
    value_col = "roi_in_state"
    with_roi = institutions.select("institution_id", *peer_keys, value_col).dropna(
        subset=[value_col]
    )
    ranked = rank_values(with_roi, peer_keys, value_col)
    medians = quantiles_of_ranked(ranked, peer_keys, value_col, {"peer_median": 0.5})
    return (
        with_roi.transform(attach, ranked, [*peer_keys, value_col])
        .transform(attach, medians.select(*peer_keys, "peer_median"), peer_keys)
        .selectExpr(
            *with_roi.columns,
            "group_size AS peers",
            "peer_median",
            "rows_below / greatest(group_size - 1, 1) AS roi_percentile",
        )
    )


def roi_rollup(institutions: DataFrame) -> DataFrame:
    """Aggregate ROI and debt burden at three grains: state and ownership, state, and total."""
    measures = (
        F.count("*").alias("institution_count"),
        F.avg("roi_in_state").alias("avg_roi_in_state"),
        F.avg("debt_to_earnings_ratio").alias("avg_debt_to_earnings"),
        weighted_mean(F.col("value_index"), F.col("student_size")).alias(
            "weighted_value_index"
        ),
    )
    grain = F.expr("IF(grouping(ownership) = 0, 'state_ownership', 'state') AS grain")
    by_state = institutions.groupingSets(
        [["state", "ownership"], ["state"]], "state", "ownership"
    )
    # Aggregate the grand total separately, because rollup() omits it for empty input.
    total = institutions.agg(F.lit("total").alias("grain"), *measures)
    combined = union_by_name(by_state.agg(grain, *measures), total)
    return combined.select("grain", *combined.drop("grain").columns)


def compute_state_roi_as_of(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Return point-in-time ROI measures per state at the end of each ``load_date`` in ``loads``.

    Each version contributes a positive delta on its start date and a negative delta on its end
    date. A running sum per state then gives the totals as of the midnight ending each day.
    """

    def snapshot_date_sql(timestamp_col: str) -> str:
        return f"date({timestamp_col} - INTERVAL 1 MICROSECOND)"

    metrics = ("roi_in_state", "value_index")
    delta_exprs = {"versions": "sign"}
    delta_exprs |= {f"sum_{name}": f"sign * {name}" for name in metrics}
    delta_exprs |= {f"n_{name}": f"nvl2({name}, sign, 0)" for name in metrics}
    start_sql = snapshot_date_sql("valid_from")
    end_sql = snapshot_date_sql("valid_to")
    deltas = (
        add_return_measures(history)
        .selectExpr(
            "state",
            *metrics,
            f"stack(2, {start_sql}, 1, {end_sql}, -1) AS (load_date, sign)",
        )
        .filter("load_date IS NOT NULL")
        .groupBy("state", "load_date")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in delta_exprs.items()))
    )
    deltas = materialize(deltas, "state-changes")
    date_spine = cross_join_calendar(
        deltas.select("state").distinct(), loads.select("load_date").distinct()
    )
    cumulative_window = Window.partitionBy("state").orderBy("load_date")
    return (
        union_by_name(deltas, date_spine.withColumn("is_asked", F.lit(True)))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in delta_exprs}
        )
        .filter("is_asked AND versions > 0")
        .selectExpr(
            "CAST(date_add(load_date, 1) AS timestamp_ntz) AS as_of",
            "state",
            "versions AS institution_count",
            *(f"try_divide(sum_{name}, n_{name}) AS avg_{name}" for name in metrics),
        )
    )


def detect_outcome_changes(history: DataFrame) -> DataFrame:
    """Return changes in cost, earnings, debt and completion, ignoring unchanged reloads."""
    return changed_values(history, ["institution_id"], TRACKED_OUTCOMES)
