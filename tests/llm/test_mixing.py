from collections import Counter

import pytest

from gradyield.llm import mixing
from gradyield.llm.queries import build_mix_plan, read_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def compute_reference_targets(sizes):
    """Compute per-source targets by capping and redistributing until none exceeds its limit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        unit_budget = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            x: 2 * sizes[x]
            for x, weight in uncapped.items()
            if weight * unit_budget > 2 * sizes[x]
        }
        if not newly_capped:
            return capped | {
                source: weight * unit_budget for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_exact_mix(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    targets = compute_reference_targets(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5001)
    truncated_counts = Counter(
        row.source for row in plan if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values(), default=0) <= 1


def test_plan_meets_source_budgets_regardless_of_partitioning(spark, data_root):
    docs = read_table(spark, data_root / "sf0.01", "documents")
    plan = build_mix_plan(docs).collect()
    assert_exact_mix(plan)
    assert_same_rows(build_mix_plan(docs.repartition(7)), [tuple(row) for row in plan])


def test_output_word_counts_match_plan_for_edge_case_rows(spark):
    rows = [(n, "hot", " a\u00a0b\tc \n" * (n + 1)) for n in range(30)]
    rows += [
        (30, None, "w " * 400),
        (31, "Z", None),
        (32, "Z", ""),
        (33, "é", "x " * 50_000),
    ]
    rows += [rows[0], (None, "hot", "no id")]
    docs = add_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    plan = build_mix_plan(docs)
    plan_rows = plan.orderBy("doc_id").collect()
    assert [row.size for row in plan_rows] == [*range(2, 62, 2), 400, 0, 0, 50_000]
    assert_exact_mix(plan_rows)

    word_counts = Counter()
    for doc_id, text, n_words in collect_tuples(
        mixing.apply_mix(docs, plan), "doc_id", "text", "n_words"
    ):
        assert len(text.encode().split()) == n_words and rows[doc_id][2].startswith(
            text
        )
        word_counts[doc_id] += n_words
    assert word_counts == {row.doc_id: row.taken for row in plan_rows if row.taken}


def test_targets_are_zero_without_weight_and_capped_at_max_epochs(spark):
    sizes = make_df(
        spark, "doc_id long, source string, size long", [(1, "a", 10), (2, "b", 90)]
    )
    weights = make_df(
        spark, "source string, weight double", [("a", 1.0), ("c", 5.0), ("b", None)]
    )
    targets = mixing.compute_source_targets(sizes, weights, scale=1, max_epochs=3)
    assert_same_rows(targets, [("a", 10, 30.0), ("b", 90, 0.0)])


def test_empty_input_returns_empty_result(spark):
    assert build_mix_plan(make_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
