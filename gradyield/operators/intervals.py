"""Gaps-and-islands grouping of overlapping or nearly adjacent date intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_island_ids(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Add an ``island`` ID per key that increments after each gap longer than ``max_gap_days``.

    A single sorted pass avoids pairwise comparisons. All intervals of a key share one window
    partition, so pre-aggregate hot keys to one interval per start date; the partition size is then
    bounded by the number of dates.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "_after_gap", F.datediff(start_col, prev_max_end) > max_gap_days
        )
        .withColumn("island", F.count_if("_after_gap").over(window))
        .drop("_after_gap")
    )
