"""Connected components by randomized contraction.

Each iteration draws a new pseudo-random ranking, maps every node to the lowest-ranked node it is
known to be connected to, and rewrites the edges between these representatives. On average this
eliminates at least a quarter of the nodes for any graph topology, so a chain of n nodes takes
O(log n) shrinking iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each task first computes local components within each Arrow batch of edges,
which avoids a long tail of small iterations.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.operators.joins import attach
from gradyield.session import materialize


def group_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Return ``node_col`` and ``component`` for nodes that share a non-null key with another node.

    Nodes with the same key are linked to a single hub node rather than pairwise, so the edge count
    is linear in the number of nodes per key. ``component`` is an arbitrary node of the component.
    """
    node_keys_df = materialize(
        df.select(node_col, key_col).dropna().distinct(), "shared-keys"
    )
    hubs_df = node_keys_df.groupBy(key_col).agg(
        F.min(node_col).alias("hub"), F.count("*").alias("holders")
    )
    edges = attach(node_keys_df, hubs_df.where("holders > 1"), [key_col]).select(
        node_col, "hub"
    )
    return connected_components(edges).withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, which has two string columns."""
    edges = edges.toDF("a", "b")
    mappings = []
    for seed in itertools.count():
        roots_df = materialize(_batch_roots(edges, seed), "components")
        if mappings and roots_df.isEmpty():
            break
        mapping_df = roots_df.groupBy("node").agg(
            F.min_by("root", F.struct("rank", "root")).alias("component")
        )
        mappings.append(mapping_df)
        edges = (
            roots_df.transform(attach, mapping_df.toDF("node", "a"), ["node"])
            .transform(attach, mapping_df.toDF("root", "b"), ["root"])
            .where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = attach(
            mapping_df, labels_df.toDF("component", "later"), ["component"], "left"
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return labels_df


def _batch_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in a batch of edges to the lowest-ranked node reachable within that batch."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, nodes = pd.factorize(batch.to_numpy().ravel())
            ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
            rank_order = np.argsort(ranks)
            nodes = nodes[rank_order]
            ranks = ranks[rank_order] >> 1
            endpoints = np.argsort(rank_order)[codes].reshape(-1, 2)
            root = np.arange(len(nodes))
            while (endpoints[:, 0] != endpoints[:, 1]).any():
                np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
            yield pd.DataFrame(
                {"node": nodes, "root": nodes[root], "rank": ranks[root]}
            )

    return edges.mapInPandas(find_roots, "node string, root string, rank bigint")
