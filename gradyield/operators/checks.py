"""Data quality checks. Checks return their violations; only the ``require_`` functions raise."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.errors import EmptyDataError, MissingColumnsError
from gradyield.schemas import TableSpec

VIOLATIONS_TYPE = "array<struct<column_name: string, rule: string>>"


def require_non_empty(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyDataError`` if it is empty."""
    if df.isEmpty():
        raise EmptyDataError(f"{dataset_name} has no rows")
    return df


def require_columns(
    columns: Sequence[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns that are not in ``columns``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(missing, dataset_name)


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true where at least one of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    key_counts_df = (
        df.filter(~any_null(keys)).groupBy(*keys).agg(F.count("*").alias("occurrences"))
    )
    return key_counts_df.filter("occurrences > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Iterable[str]
) -> DataFrame:
    """Return the non-null values of ``column`` not in ``accepted``, with their ``occurrences``."""
    invalid_df = df.filter(~F.col(column).isin(*accepted))
    return invalid_df.groupBy(column).agg(F.count("*").alias("occurrences"))


def build_row_rules(spec: TableSpec) -> list[tuple[str, str, str]]:
    """Return a table's not-null and max-length rules as (column, rule, SQL violation predicate)."""
    rules = [
        (f.name, "not_null", f"{f.name} IS NULL") for f in spec.fields if f.required
    ]
    max_length_fields = (f for f in spec.fields if f.max_length)
    return rules + [
        (f.name, "max_length", f"length({f.name}) > {f.max_length}")
        for f in max_length_fields
    ]


def get_row_violations(spec: TableSpec) -> Column:
    """Return an array column with a (column_name, rule) struct for each rule the row violates."""
    violation_exprs = [
        f"IF({predicate}, array(struct('{name}' AS column_name, '{rule}' AS rule)), array())"
        for name, rule, predicate in build_row_rules(spec)
    ]
    return F.expr(
        f"CAST(concat({', '.join(['array()', *violation_exprs])}) AS {VIOLATIONS_TYPE})"
    )
