import itertools
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradyield.llm import substring_dedup
from gradyield.llm.arrays import lengths_to_offsets
from gradyield.llm.burrows_wheeler import (
    compute_lcp_array,
    find_repeat_starts,
    build_suffix_array,
)
from gradyield.llm.queries import read_table
from gradyield.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_random_text,
)


def brute_force_substring_dedup(texts, min_length):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def outcome(result):
    rows = result.orderBy("doc_id").collect()
    return [
        (x.doc_id, x.n_bytes, [tuple(span) for span in x.removed], bytes(x.kept))
        for x in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_array_and_capped_lcp_array_match_brute_force(text, max_lcp):
    text = [*text, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    symbols = np.array(text, np.uint16)
    assert build_suffix_array(symbols).tolist() == suffix_array
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in itertools.pairwise(suffix_array)
    ]
    actual = compute_lcp_array(symbols[np.array(suffix_array) - 1], max_lcp)
    assert actual.tolist() == [0, *(min(length, max_lcp) for length in lcp_lengths)]


def test_repeats_do_not_span_document_boundaries():
    texts = [b"\0a", b"b\xff", b"\0a", b"b\xff", b"ab\xff", b"ab\xff"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert find_repeat_starts(
        data, lengths_to_offsets([len(x) for x in texts]), 3
    ).tolist() == [11]


@pytest.mark.parametrize("max_pieces", [2, 10**6])
def test_skewed_and_non_skewed_anchors_match_brute_force(spark, max_pieces):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 200))) for _ in range(60)]
    texts += [None, "", "z" * 12, "z" * 11, "y" * 500, "xw" * 40, texts[3], texts[3]]
    texts += ["".join(rng.choices("cdef", k=150_000))]
    result = dedup_substrings(make_edge_case_documents(spark, texts), 12, max_pieces)
    assert outcome(result) == list(brute_force_substring_dedup(texts, 12))


def test_shuffled_row_count_is_bounded_for_heavily_duplicated_passage(
    spark, monkeypatch
):
    # Synthetic texts: exact duplicates, near-duplicates, and the passage embedded in other text.
    rng = random.Random(7)
    passage = generate_random_text(rng, 400)
    texts = [passage] * 100 + [
        f"{passage[:pos]}#{passage[pos:]}" for pos in range(0, 2000, 20)
    ]
    texts += [
        f"{generate_random_text(rng, 20)} {passage} {generate_random_text(rng, 20)}"
        for _ in range(100)
    ]
    rng.shuffle(texts)
    original_cut_out = substring_dedup._cut_out
    original_collapse = substring_dedup._collapse
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(
        substring_dedup,
        "_cut_out",
        lambda *args: record_row_count(original_cut_out(*args)),
    )
    monkeypatch.setattr(
        substring_dedup,
        "_collapse",
        lambda df, store: original_collapse(record_row_count(df), store),
    )
    assert outcome(dedup_substrings(make_documents(spark, texts))) == list(
        brute_force_substring_dedup(texts, 100)
    )
    assert max(row_counts) < 10 * len(texts)


def test_sample_dataset_matches_brute_force(spark, data_root):
    docs = read_table(spark, data_root / "sf0.01", "documents")
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    assert outcome(dedup_substrings(docs)) == list(
        brute_force_substring_dedup(texts, 100)
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_substrings(make_documents(spark, [])).isEmpty()
