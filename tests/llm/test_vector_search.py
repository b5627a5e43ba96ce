import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from gradyield.llm import vector_search
from gradyield.llm.vector_search import quantize, top_k
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, k, metric):
    def score(a, b):
        pairs = itertools.zip_longest(a, b, fillvalue=0)
        return sum(
            -((x - y) ** 2) if metric == "euclidean" else x * y for x, y in pairs
        )

    for query_id, query in vectors[::10]:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -x)
            for rank, (x, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("metric", vector_search.METRICS)
@pytest.mark.parametrize("largest", [3, 2**28])
def test_sharded_top_k_matches_brute_force_with_ties_and_large_values(
    spark, metric, largest
):
    rng = random.Random(11)
    samples = [
        rng.choices(range(-largest, largest + 1), k=rng.randint(0, 4))
        for _ in range(300)
    ]
    vectors = [
        (vec_id, [largest, 1, -1] if vec_id % 3 == 0 else x)
        for vec_id, x in enumerate(samples)
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors)
    sizes = {"shard_vectors": 70, "block_queries": 12, "leaf_vectors": 4}
    result = top_k(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, metric, **sizes)
    assert_same_rows(result, list(brute_force_top_k(vectors, 5, metric)))


def test_bounding_boxes_prune_most_leaves_in_low_dimensions(monkeypatch):
    points = np.random.default_rng(12).integers(0, 10_000, (4096, 2))
    shard = pa.table({"vec_id": range(4096), "vector": points.tolist()})
    queries = pa.table(
        {"query_id": [-1], "vector": [[5000, 5000]], "bar": pa.nulls(1, pa.int64())}
    )
    score_fn, calls = vector_search._scores, []
    monkeypatch.setattr(
        vector_search, "_scores", lambda *args: calls.append(args) or score_fn(*args)
    )
    assert len(vector_search._search_shard(shard, queries, 5, True, 16)) == 5
    assert len(calls) < 10


def test_invalid_and_duplicate_vectors_are_dropped(spark):
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (2, None),
    ]
    rows += [
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (6, [1e30, 1.0]),
    ]
    embeddings = make_df(spark, "vec_id long, embedding array<float>", rows)
    vectors = quantize(add_conflicting_columns(embeddings), 256)
    assert_same_rows(vectors, [(0, [128, -1]), (1, [256, 256])])
    assert_same_rows(top_k(vectors, vectors, 5), [(0, 1, 1, 32512), (1, 1, 0, 32512)])


def test_top_k_is_empty_when_either_input_is_empty(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    one_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert (
        top_k(empty_df, one_row_df, 5).isEmpty()
        and top_k(one_row_df, empty_df, 5).isEmpty()
    )
