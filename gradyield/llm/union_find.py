"""Distributed union-find (connected components) using only DataFrame operations.

Each iteration links every node to its smallest neighbour with a lower ID, compresses the resulting
trees by pointer jumping, and contracts the edges onto the roots. The number of nodes with edges at
least halves every two iterations. Only joins and aggregations are used, so no single task has to
hold a giant component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.llm.frames import Materializer
from gradyield.operators.joins import attach


def find_roots(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns and may contain duplicates and self-loops.
    """
    edges = store(_orient_edges(edges))
    roots = None
    while not edges.isEmpty():
        new_roots = _compress_paths(
            store(edges.groupBy("node").agg(F.min("root").alias("root"))), store
        )
        roots = new_roots if roots is None else store(merge_roots(roots, new_roots))
        edges = store(
            _orient_edges(
                replace_with_root(
                    replace_with_root(edges, new_roots, "node"), new_roots, "root"
                )
            )
        )
    return edges if roots is None else roots


def replace_with_root(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = attach(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def merge_roots(old_roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Return the node-to-root mapping after applying the merges in ``new_roots`` to ``old_roots``."""
    return replace_with_root(old_roots, new_roots, "root").unionByName(new_roots)


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _compress_paths(parents: DataFrame, store: Materializer) -> DataFrame:
    while True:
        with_grandparents = store(
            attach(parents, parents.toDF("root", "above"), ["root"], "left")
        )
        if with_grandparents.filter("above IS NOT NULL").isEmpty():
            return parents
        parents = with_grandparents.selectExpr("node", "coalesce(above, root) AS root")
