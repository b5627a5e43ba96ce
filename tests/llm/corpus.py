"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

TABLES = ("documents", "benchmark", "labels", "pages", "conversations", "embeddings")
CONFLICTING_COLUMNS = (
    "id",
    "line",
    "bytes",
    "size",
    "count",
    "start",
    "doc",
    "row",
    "score",
    "key",
    "a.b",
)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0, spread over several partitions."""
    return make_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def make_edge_case_documents(spark, texts) -> DataFrame:
    """Like ``make_documents``, plus a duplicate row, a row with a null id and conflicting columns."""
    extra_df = make_df(
        spark, "doc_id long, text string", [(0, texts[0]), (None, texts[0])]
    )
    return add_conflicting_columns(make_documents(spark, texts).union(extra_df))


def generate_random_text(rng: random.Random, n_words: int) -> str:
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
