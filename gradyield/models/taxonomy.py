"""Map categories, industries and occupations to the shared occupation groups.

A lookup table has two columns: the join key, named as in the fact table, and ``occupation_group``.
Keys must match exactly. There is no broadcast hint: Spark broadcasts the lookup if its files are
small enough and uses a shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNMAPPED = "Other / Unmapped"


def add_occupation_group(fact_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``occupation_group`` with a left join. Duplicate lookup keys fan out the fact rows."""
    (join_key,) = (name for name in lookup_df.columns if name != "occupation_group")
    return fact_df.join(lookup_df, join_key, "left").selectExpr(
        *fact_df.columns,
        f"coalesce(occupation_group, '{UNMAPPED}') AS occupation_group",
    )


def add_distinct_occupation_groups(
    fact_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Like ``add_occupation_group``, but each fact row appears only once per group."""
    return add_occupation_group(
        fact_df, lookup_df.fillna(UNMAPPED, ["occupation_group"]).distinct()
    )


def get_unambiguous_mappings(lookup_df: DataFrame) -> DataFrame:
    """Return one row for each key that maps to exactly one distinct group."""
    group_bounds_df = (
        lookup_df.dropna()
        .groupBy(*lookup_df.drop("occupation_group").columns)
        .agg(
            F.min("occupation_group").alias("first"),
            F.max("occupation_group").alias("last"),
        )
    )
    return (
        group_bounds_df.filter("first = last")
        .drop("last")
        .withColumnRenamed("first", "occupation_group")
    )
