"""Joins that tolerate key skew."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.session import materialize

MAX_INLINE_ROWS = 2_000

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a ``summary`` with at most one row per key onto ``rows``, using null-safe equality.

    Use this to join a group's aggregate back onto its rows. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution from splitting a hot key. The
    null-safe condition gives each side its own shuffle, so Spark either broadcasts the summary, if
    it is small enough, or splits the skewed partitions.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the inputs by column name, filling missing columns with null.

    Followed by an aggregation, this replaces a chain of full outer joins with a single shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def cross_join_dimension(
    rows: DataFrame, dimension: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join ``rows`` with a small dimension table, such as the occupation groups.

    The dimension is evaluated eagerly to check its size. Up to ``max_inline_rows`` rows are inlined
    as an array literal that each task explodes, with no join or shuffle. A larger dimension is
    hashed into buckets and equi-joined, so that no task holds all of it.
    """
    row_json = F.to_json(F.struct(*dimension.columns), _LOSSLESS_JSON_OPTIONS)
    json_rows = [
        json_row for (json_row,) in dimension.select(row_json).take(max_inline_rows + 1)
    ]
    if len(json_rows) <= max_inline_rows:
        schema = f"array<{dimension.schema.simpleString()}>"
        array_literal = F.from_json(
            F.lit(f"[{','.join(json_rows)}]"), schema, _LOSSLESS_JSON_OPTIONS
        )
        return rows.select("*", F.inline(array_literal))
    dimension = materialize(dimension, "dimension")
    bucketed_df = dimension.withColumn(
        "_slot", F.pmod(F.xxhash64(*dimension.columns), max_inline_rows)
    )
    replicated_df = rows.withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), F.lit(max_inline_rows - 1)))
    )
    return replicated_df.join(bucketed_df, "_slot").drop("_slot")
