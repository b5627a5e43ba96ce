import itertools
import random

import pytest

from gradyield.llm.decontamination import measure_contamination, find_contaminated_spans
from gradyield.llm.positional_index import build_index
from gradyield.session import materialize
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def make_benchmark(spark, items):
    return add_conflicting_columns(make_df(spark, "item_id long, text string", items))


def brute_force_decontaminate(texts, items, window, slop):
    """Yield each word position in a minimal span that has a benchmark n-gram as a subsequence."""

    def contains_subsequence(span, phrase):
        remaining = iter(span)
        return all(word in remaining for word in phrase)

    def is_minimal_match(span, phrase):
        return (
            contains_subsequence(span, phrase)
            and not contains_subsequence(span[1:], phrase)
            and not contains_subsequence(span[:-1], phrase)
        )

    for (doc_id, text), (item_id, query) in itertools.product(enumerate(texts), items):
        words, query = text.split(), query.split()
        phrases = [
            query[i : i + window] for i in range(max(len(query) - window + 1, 1))
        ]
        for phrase, start, gap in itertools.product(
            phrases, range(len(words)), range(slop + 1)
        ):
            end = start + len(phrase) + gap
            if end <= len(words) and is_minimal_match(words[start:end], phrase):
                yield from (
                    (doc_id, item_id, pos, not gap) for pos in range(start, end)
                )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_equal_brute_force(spark, slop):
    rng = random.Random(5)

    def make_text(max_words):
        return " ".join(
            rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 0.2], k=rng.randint(1, max_words))
        )

    texts = [make_text(50) for _ in range(50)]
    items = [(item_id, make_text(9)) for item_id in range(14)]
    index = materialize(
        build_index(make_documents(spark, texts), segment_bytes=300), "index"
    )
    spans = find_contaminated_spans(
        index, make_benchmark(spark, items), window=4, slop=slop, block_bytes=60
    )
    spans = spans.collect()
    actual = {
        (x.doc_id, x.item_id, pos, x.exact)
        for x in spans
        for pos in range(x.start, x.end)
    }
    assert actual == set(brute_force_decontaminate(texts, items, 4, slop))
    assert {span.exact for span in spans} == {True, not slop}


def test_matches_are_counted_once_and_do_not_span_documents(spark):
    number_words = "one two three four five six seven eight nine ten eleven"
    items = [(10, number_words), (9, "TEN, eleven"), (9, "TEN, eleven")]
    items += [(None, "Été"), (3, None), (4, "?")]
    texts = [
        "So: ONE two-three_four five six seven eight nine ten eleven!",
        "one two three four five six seven eight nine",
        "ten",
        "eleven été Été",
        None,
        "",
        "x " * 100_000 + "ten eleven",
    ]
    assert_same_rows(
        measure_contamination(
            make_edge_case_documents(spark, texts), make_benchmark(spark, items)
        ),
        [
            (0, 12, 11, ["10", "9"]),
            (1, 9, 0, []),
            (2, 1, 0, []),
            (3, 3, 1, []),
            (4, 0, 0, []),
            (5, 0, 0, []),
            (6, 100_002, 2, ["9"]),
        ],
    )


def test_handles_empty_inputs(spark):
    assert measure_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    report = measure_contamination(
        make_documents(spark, ["a", None]), make_benchmark(spark, [])
    )
    assert_same_rows(report, [(0, 1, 0, []), (1, 0, 0, [])])
