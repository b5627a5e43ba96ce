import itertools
import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from gradyield.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    add_prefix_sums,
    workspace,
)
from gradyield.llm.union_find import find_roots
from tests.llm.corpus import brute_force_components
from tests.support import assert_same_rows, make_df, collect_tuples


def test_workspace_cleans_up_only_its_own_files(spark):
    with workspace(spark) as outer:
        outer_df = outer(spark.range(3))
        with workspace(spark) as inner:
            inner_file = Path(urlparse(inner(spark.range(3)).inputFiles()[0]).path)
            assert inner_file.exists()
        assert not inner_file.exists()
        assert outer_df.count() == 3


def test_large_table_is_not_broadcast(spark):
    df = spark.range(2_000_000)
    assert broadcast_if_small(df) is df


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "z"),
        (1, "b", "y"),
        (1, None, "x"),
        (None, "c", "w"),
        (2, None, None),
    ]
    docs = make_df(spark, "doc_id long, text string, row string", rows)
    assert_same_rows(deduplicate_by_id(docs), [(1, "b", "y"), (2, None, None)])


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'cold', null) AS source")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = add_prefix_sums(df, ["id"], ["source"], before=F.col("id"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(result.inputFiles()) > 4
    null_source_ids = [n for n in range(3000) if n % 3]
    expected = list(
        zip(null_source_ids, itertools.accumulate(null_source_ids, initial=0))
    )
    assert_same_rows(result.filter("source IS NULL").select("id", "before"), expected)


def test_union_find_matches_brute_force_on_chain_and_star_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 120)
    edges = [*itertools.pairwise(nodes[:40]), *((nodes[40], x) for x in nodes[41:90])]
    edges += [
        (nodes[91], nodes[91]),
        *edges[:5],
        *itertools.pairwise(sorted(nodes[100:])),
    ]
    with workspace(spark) as store:
        roots = collect_tuples(
            find_roots(make_df(spark, "a long, b long", edges), store), "node", "root"
        )
    expected = [
        pair
        for pair in brute_force_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(roots, expected)
