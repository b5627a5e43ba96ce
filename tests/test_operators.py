"""Test the generic operators against hand-written cases and brute-force implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradyield.operators.components import connected_components, group_by_shared_key
from gradyield.operators.dedup import deduplicate_keep_first, deduplicate_keep_last
from gradyield.operators.fixed_effects import fit_two_way_fixed_effects
from gradyield.operators.intervals import assign_island_ids
from gradyield.operators.joins import cross_join_dimension
from gradyield.operators.merge import replace_by_key, upsert
from gradyield.operators.similarity import find_best_matches
from tests.support import (
    assert_same_rows,
    make_date,
    make_df,
    make_timestamp,
    collect_tuples,
    settings,
)


def test_dedup_keeps_whole_rows_groups_null_keys_and_sorts_nulls_first(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, None, "x"), (None, 0, "y")]
    rows = make_df(spark, "k string, n int, v string", rows)
    assert_same_rows(
        deduplicate_keep_first(rows, ["k"], ["n"]), [("a", 1, "old"), (None, None, "x")]
    )
    latest_df = deduplicate_keep_last(rows, ["k"], ["n"], copies=F.count("*"))
    assert_same_rows(latest_df, [("a", 2, None, 2), (None, 0, "y", 2)])


def test_upsert_and_replace_by_key_differ_on_duplicate_and_null_keys(spark):
    target = make_df(
        spark, "k string, v int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    source = make_df(spark, "k string, v int", [("a", None), ("c", 5), (None, 6)])
    assert_same_rows(
        upsert(target, source, ["k"]),
        [("a", None), ("a", None), ("b", 3), ("c", 5), (None, 4), (None, 6)],
    )
    replaced = replace_by_key(target, source, ["k"])
    assert_same_rows(replaced, [("a", None), ("b", 3), ("c", 5), (None, 6)])
    assert_same_rows(replace_by_key(replaced, source, ["k"]), replaced)


def test_long_interval_merges_later_intervals_into_one_island(spark):
    intervals = [
        ("k", make_date(a), make_date(b))
        for a, b in [(1, 20), (2, 3), (15, 16), (23, 23), (27, 28)]
    ]
    islands = assign_island_ids(
        make_df(spark, "k string, a date, b date", intervals), ["k"], "a", "b", 3
    )
    assert [row.island for row in islands.orderBy("a").collect()] == [0, 0, 0, 0, 1]


@pytest.mark.parametrize("max_inline", [2, 100])
def test_cross_join_result_is_independent_of_inline_threshold(spark, max_inline):
    timestamp = make_timestamp(1).replace(microsecond=123456)
    dim_rows = [
        ('q"\\\n', 0.1 + 0.2, timestamp),
        (None, None, None),
        ("é", 1e-300, make_timestamp(2)),
    ] * 2
    dimension = make_df(spark, "name string, x double, at timestamp_ntz", dim_rows)
    expected = [(i, *row) for i in range(3) for row in dim_rows]
    result = collect_tuples(cross_join_dimension(spark.range(3), dimension, max_inline))
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    assert cross_join_dimension(
        spark.range(3), dimension.limit(0), max_inline
    ).isEmpty()


@pytest.fixture(scope="module")
def groups_of_values():
    rng = random.Random(2)
    return {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-4, 12) for _ in range(501)],
        "narrow": [50_000 + rng.random() for _ in range(200)],
        "ties": [float(rng.randint(-2, 2)) for _ in range(300)],
        "one": [3.0],
        None: [10.0, 20.0, 40.0, 100.0],
    }


def get_component_sets(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_connected_components_match_brute_force(spark, edges_per_batch):
    rng = random.Random(3)
    edges = [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(150)]
    edges += [("hub", f"spoke{i}") for i in range(60)] + [("alone", "alone"), ("", "é")]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(80)]
    rng.shuffle(edges)
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        node_labels = collect_tuples(
            connected_components(make_df(spark, "a string, b string", edges))
        )
    assert len(node_labels) == len(expected)
    assert get_component_sets(node_labels) == set(expected.values())


def test_group_by_shared_key_ignores_nulls(spark):
    pairs = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("d", None),
        ("e", None),
        (None, "x"),
    ]
    components = group_by_shared_key(
        make_df(spark, "n string, k string", pairs), "n", "k"
    )
    assert get_component_sets(collect_tuples(components)) == {frozenset("abc")}


@pytest.mark.parametrize(("threshold", "max_short"), [(0.6, 8), (0.6, 3), (0.35, 5)])
def test_best_matches_agree_with_brute_force_jaccard(spark, threshold, max_short):
    rng = random.Random(4)

    def make_token_sets(prefix: str) -> dict[str, set[str]]:
        vocabulary = [*"abcdefghijklmn", f"{prefix}1", f"{prefix}2"]
        return {f"{prefix}{i}": set(rng.sample(vocabulary, i % 14)) for i in range(150)}

    probes = make_token_sets("p")
    candidates = make_token_sets("c")
    expected = []
    for text, a in probes.items():
        scores = [
            (-len(a & b) / len(a | b), name) for name, b in candidates.items() if a & b
        ]
        if scores and -min(scores)[0] >= threshold:
            expected.append((text, min(scores)[1], -min(scores)[0]))

    input_dfs = (
        make_df(
            spark,
            "text string, words array<string>",
            [(t, list(w)) for t, w in token_sets.items()],
        )
        for token_sets in (probes, candidates)
    )
    assert_same_rows(find_best_matches(*input_dfs, threshold, max_short), expected)


def test_fixed_effects_match_least_squares_on_chained_and_disconnected_levels(spark):
    rng = random.Random(5)
    pairs = [(f"link{i}", f"c{i + step}") for i in range(6) for step in (0, 1)]
    pairs += [("giant", "c0"), ("giant", "c1"), ("giant", "c2"), ("single", "c3")]
    pairs += [
        (company, category) for company in ("x", "y") for category in ('is"le', "é")
    ]
    cells = [(*pair, rng.choice([1, 3, 5000]), rng.gauss(11, 1)) for pair in pairs]

    levels = sorted({level for pair in pairs for level in pair})
    design = np.array(
        [[level in pair for level in levels] for pair in pairs], dtype=float
    )
    weights = np.sqrt([cell[2] for cell in cells])
    means = np.array([cell[3] for cell in cells])
    expected = design @ np.linalg.lstsq(design * weights[:, None], means * weights)[0]

    cells = make_df(spark, "company string, category string, n bigint, y double", cells)
    result = fit_two_way_fixed_effects(cells, "company", "category", "n", "y")
    fitted = {(row.company, row.category): row.fitted for row in result.collect()}
    assert [fitted[pair] for pair in pairs] == pytest.approx(expected, abs=1e-5)
