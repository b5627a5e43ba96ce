"""Exact top-k search over integer vectors, with one KD-tree per shard.

Vectors are hash-partitioned by ID into shards, and queries into blocks, so each task holds one
bounded shard and one bounded block regardless of how the vectors cluster. Shard 0 is searched first,
and each query's k-th best score there is used as the pruning threshold for the remaining shards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradyield.llm.frames import deduplicate_by_id, workspace
from gradyield.session import materialize

VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192
VECTORS_PER_LEAF = 256
METRICS = ("inner_product", "euclidean")

# Up to this squared norm, all scores and bounding-box bounds fit in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**60
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value to ``floor(scale * x)``.

    Drops rows with a null ID, null vectors, vectors with null or non-finite components, and vectors
    whose scaled norm exceeds 2**30, since their scores could overflow. Rows are deduplicated by ID.
    """
    deduped = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return deduped.filter(squared_norm <= _MAX_SQUARED_NORM).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
    leaf_vectors: int = VECTORS_PER_LEAF,
) -> DataFrame:
    """Return up to ``k`` best matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. The score is the inner product, or
    the negative squared distance for "euclidean". Ties are broken by the smaller ID, a query never
    matches the vector with its own ID, and shorter vectors are zero-padded. The shard, block and
    leaf sizes do not affect the result.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and metric one of {METRICS}")

    def search_group(points: pa.Table, asked: pa.Table) -> pa.Table:
        return _search_shard(points, asked, k, metric == "euclidean", leaf_vectors)

    def find_candidates(points: DataFrame, asked: DataFrame) -> DataFrame:
        groups = points.groupBy("shard", "block").cogroup(
            asked.groupBy("shard", "block")
        )
        return groups.applyInArrow(
            search_group, "query_id long, vec_id long, score long"
        )

    with workspace(vectors.sparkSession) as store:
        vectors = store(vectors.select("vec_id", "vector"))
        queries = store(queries.selectExpr("vec_id AS query_id", "vector"))
        num_shards = vectors.count() // shard_vectors + 1
        num_blocks = queries.count() // block_queries + 1
        points = vectors.withColumn("shard", _hash_partition_id("vec_id", num_shards))
        points = points.withColumn("block", _explode_partition_ids(0, num_blocks))
        query_blocks = queries.withColumn(
            "block", _hash_partition_id("query_id", num_blocks)
        )

        unbounded_queries = query_blocks.withColumns(
            {"shard": F.lit(0), "bar": F.lit(None).cast("long")}
        )
        candidates = store(
            find_candidates(points.filter("shard = 0"), unbounded_queries)
        )
        if num_shards > 1:
            threshold = F.when(F.count("*") == k, F.min("score")).alias("bar")
            bounded_queries = query_blocks.join(
                candidates.groupBy("query_id").agg(threshold), "query_id", "left"
            )
            bounded_queries = bounded_queries.withColumn(
                "shard", _explode_partition_ids(1, num_shards)
            )
            candidates = candidates.union(
                find_candidates(points.filter("shard > 0"), bounded_queries)
            )

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = candidates.select("query_id", rank, "vec_id", "score")
        return materialize(ranked.filter(F.col("rank") <= k), "top-k")


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), num_partitions).cast("int")


def _explode_partition_ids(first: int, num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(num_partitions - 1)))


@dataclass(frozen=True)
class _KDTreeNode:
    """A node with the minimal bounding box of its ``rows`` and its child indices (none if a leaf)."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    children: tuple[int, ...]

    def bounds(self, queries: np.ndarray, euclidean: bool) -> np.ndarray:
        """Return each query's upper bound on scores in the box, with a margin for rounding error."""
        if euclidean:
            dim_bounds = -np.square(queries - queries.clip(self.low, self.high))
        else:
            dim_bounds = queries * np.where(queries > 0, self.high, self.low)
        return dim_bounds.sum(axis=1) + 1e-9 * np.abs(dim_bounds).sum(axis=1)


def _build_kd_tree(points: np.ndarray, leaf_vectors: int) -> list[_KDTreeNode]:
    """Build a KD-tree by splitting at the median of the widest dimension. Node 0 is the root."""
    nodes, pending = [], [np.arange(len(points))]
    for rows in pending:
        low = points[rows].min(axis=0)
        high = points[rows].max(axis=0)
        children = ()
        if len(rows) > leaf_vectors:
            middle = len(rows) // 2
            children = (len(pending), len(pending) + 1)
            order = np.argpartition(points[rows, np.argmax(high - low)], middle)
            pending += [rows[order[:middle]], rows[order[middle:]]]
        nodes.append(_KDTreeNode(low.astype(float), high.astype(float), rows, children))
    return nodes


def _search_shard(
    shard: pa.Table, asked: pa.Table, k: int, euclidean: bool, leaf_vectors: int
) -> pa.Table:
    """Run a vectorized best-first search of one shard for the block of queries in ``asked``.

    Each query has its own frontier of nodes, prioritized by upper bound. It expands its best node in
    each iteration and stops when that bound falls below its current k-th best score. Queries that
    expand the same node in the same iteration share one matrix multiplication.
    """
    ids = shard["vec_id"].to_numpy()
    query_ids = asked["query_id"].to_numpy()
    top_scores = np.full((len(asked), k), _NO_SCORE)
    top_ids = np.full((len(asked), k), _NO_ID)
    if len(shard) and len(asked):
        points, queries = _to_matrices(shard["vector"], asked["vector"])
        nodes = _build_kd_tree(points, leaf_vectors)
        thresholds = asked["bar"].fill_null(_NO_SCORE).to_numpy()
        frontier = np.full((len(queries), len(nodes)), -np.inf)
        frontier[:, 0] = np.inf
        while (active := np.flatnonzero(frontier.max(axis=1) >= thresholds)).size:
            best_nodes = frontier[active].argmax(axis=1)
            frontier[active, best_nodes] = -np.inf
            for node_idx in np.unique(best_nodes):
                node = nodes[node_idx]
                query_idx = active[best_nodes == node_idx]
                for child in node.children:
                    frontier[query_idx, child] = nodes[child].bounds(
                        queries[query_idx], euclidean
                    )
                if not node.children:
                    scores = _scores(queries[query_idx], points[node.rows], euclidean)
                    scores[query_ids[query_idx, None] == ids[node.rows]] = _NO_SCORE
                    can_improve = scores.max(axis=1) >= thresholds[query_idx]
                    _update_top_k(
                        top_scores,
                        top_ids,
                        query_idx[can_improve],
                        scores[can_improve],
                        ids[node.rows],
                    )
            thresholds = np.maximum(thresholds, top_scores[:, -1])
    row_idx, rank_idx = np.nonzero(top_scores > _NO_SCORE)
    columns = [
        query_ids[row_idx],
        top_ids[row_idx, rank_idx],
        top_scores[row_idx, rank_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors into matrices of equal width: float64 if sums stay exact, otherwise int64."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(1, *(int(x.max()) for x in lengths))
    max_abs = max(int(np.abs(x).max(initial=0)) for x in values)
    dtype = np.float64 if 4 * width * max_abs**2 < 2**53 else np.int64
    matrices = [np.zeros((len(x), width), dtype) for x in lengths]
    for matrix, length, value in zip(matrices, lengths, values):
        matrix[np.arange(width) < length[:, None]] = value
    return matrices


def _scores(queries: np.ndarray, points: np.ndarray, euclidean: bool) -> np.ndarray:
    scores = queries @ points.T
    if euclidean:
        scores = (
            2 * scores - (queries**2).sum(axis=1)[:, None] - (points**2).sum(axis=1)
        )
    return scores.astype(np.int64)


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    ids = np.hstack([top_ids[query_idx], np.broadcast_to(ids, scores.shape)])
    scores = np.hstack([top_scores[query_idx], scores])
    order = np.lexsort((ids, -scores))[:, : top_scores.shape[1]]
    top_scores[query_idx], top_ids[query_idx] = (
        np.take_along_axis(x, order, axis=1) for x in (scores, ids)
    )
