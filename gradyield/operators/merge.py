"""MERGE operations for plain Parquet tables. Each returns the merged contents as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.operators.joins import attach


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key is in ``source`` and insert the source rows.

    The operation is idempotent, and null keys match. Only the source's key columns are joined.
    """
    unmatched_df = attach(target, source.select(*keys), keys, "left_anti")
    return unmatched_df.unionByName(source.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update all columns of matched target rows and insert unmatched source rows, like ``MERGE``.

    Duplicate target rows are preserved. A key containing a null never matches, so such source rows
    are always inserted. All other keys must be unique in ``source``; see ``deduplicate_keep_last``.
    """
    columns = target.columns
    row_struct = F.struct(*columns)
    updates_df = source.select(*keys, row_struct.alias("_update"))
    updated_df = (
        target.join(updates_df, list(keys), "left")
        .select(F.coalesce("_update", row_struct).alias("_row"))
        .select("_row.*")
    )
    target_keys_df = target.select(*keys).dropna().distinct()
    return updated_df.unionByName(
        attach(source, target_keys_df, keys, "left_anti").select(*columns)
    )
