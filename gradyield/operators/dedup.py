"""Deduplicate to one complete row per key.

These use aggregations rather than window functions: partial aggregation reduces a hot key to one
row per task before the shuffle, and the same code works on streaming DataFrames. Null keys compare
equal, and nulls sort first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, in ascending ``order_by`` order."""
    return _deduplicate(F.min_by, df, keys, order_by, {})


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus ``aggregates`` over all the key's rows."""
    return _deduplicate(F.max_by, df, keys, order_by, aggregates)


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    payload = F.struct(*(name for name in columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_kept"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_kept.{name}" for name in columns), *aggregates
    )
