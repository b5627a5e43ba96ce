"""Helpers for building small test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradyield import sql_definitions
from gradyield.schemas import JOB_LISTINGS, TABLE_SPECS


def make_date(day: int) -> date:
    return date(2025, 3, 1) + timedelta(day - 1)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, 1, hour) + timedelta(day - 1)


def make_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark, spec, rows=(), **defaults) -> DataFrame:
    """Create a DataFrame with the spec's schema, filling missing columns from ``defaults`` or with null."""
    return make_df(spark, spec.ddl, [defaults | row for row in rows])


def make_listings(spark, rows, **defaults) -> DataFrame:
    required = {
        "job_title": "Clerk",
        "company": "Acme",
        "category": "it-jobs",
        "load_date": make_date(1),
    }
    return table(spark, JOB_LISTINGS, rows, **required | defaults)


def tables(spark, **dfs: DataFrame) -> dict[str, DataFrame]:
    """Return all tables by name, using an empty DataFrame for any not in ``dfs``."""
    return {
        name: dfs[name] if name in dfs else table(spark, spec)
        for name, spec in TABLE_SPECS.items()
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(got, want, strict=True)
        ), f"{got} != {want}"


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SPECS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(data_dir, name: str) -> list[tuple]:
    """Run the named query's reference SQL in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(sql_definitions.statement(name)).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> list[str]:
    float_keys = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)] + float_keys


def _values_match(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b
