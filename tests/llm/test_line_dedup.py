import itertools
import random
import string

import pytest

from gradyield.llm.line_dedup import LineMatchConfig, dedup_lines
from tests.llm.corpus import (
    make_documents,
    brute_force_components,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(texts, config):
    width, shingles = config.shingle_chars, {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if (line := line.strip(" ").lower()).strip():
                starts = range(max(len(line) - width + 1, 1))
                shingles[doc_id, line_no] = {line[i : i + width] for i in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingles.items(), 2)
        if len(x & y) / len(x | y) >= config.threshold
    ]
    duplicates = {
        line_id
        for line_id, root in brute_force_components(shingles, edges).items()
        if line_id != root
    }
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_keeps_first_line_of_exact_near_and_transitive_duplicates(spark):
    rng = random.Random(2)
    words = generate_random_text(rng, 90).split()
    footer = generate_random_text(rng, 9)
    long_line = generate_random_text(rng, 20_000)
    # Adjacent lines in the chain are near-duplicates, but the first and last do not overlap.
    chain = [" ".join(words[i : i + 40]) for i in range(0, 50, 2)]
    rng.shuffle(chain)
    texts = [f"{generate_random_text(rng, 12)}\n\n{line}\n{footer}" for line in chain]
    texts += [
        None,
        "",
        " \n\t\n",
        "ok\nOK\n ok\nno",
        "😀 é\n😀 É",
        long_line,
        f"{long_line} more",
        footer,
    ]
    result = dedup_lines(make_edge_case_documents(spark, texts))
    expected = list(brute_force_line_dedup(texts, LineMatchConfig()))
    assert sum(removed for *_, removed in expected) == 24 + 25 + 2 + 1 + 1
    assert_same_rows(result, expected)


def test_finds_all_duplicates_in_lsh_buckets_with_many_false_positives(spark):
    rng = random.Random(3)
    common_prefix = generate_random_text(rng, 15)
    dissimilar_lines = [
        f"{common_prefix} {generate_random_text(rng, 8)}" for _ in range(150)
    ]
    texts = [*dissimilar_lines, *(f"{line}s" for line in dissimilar_lines[::2])]
    config = LineMatchConfig(bands=4, band_rows=1)
    expected = list(brute_force_line_dedup(texts, config))
    assert sum(removed for *_, removed in expected) == 75
    assert_same_rows(dedup_lines(make_documents(spark, texts), config), expected)


def test_repeated_shingles_count_once_per_line(spark):
    phrase = generate_random_text(random.Random(4), 12) + " "
    texts = [phrase * 2, phrase * 300, "ha" * 10, "ha" * 4_000, "ho" * 4_000]
    expected = list(brute_force_line_dedup(texts, LineMatchConfig()))
    assert [removed for *_, removed in expected] == [0, 1, 0, 1, 0]
    assert_same_rows(dedup_lines(make_documents(spark, texts)), expected)


def test_recall_is_high_at_similarity_threshold(spark):
    rng, texts = random.Random(5), []
    for n_shingles in [5, 10, 20, 40, 80, 400] * 150:
        line = "".join(rng.choices(string.ascii_lowercase, k=n_shingles + 7))
        texts.append(f"{line}\n{line[n_shingles // 5 :]}")
    removed_counts = [
        row.n_removed for row in dedup_lines(make_documents(spark, texts)).collect()
    ]
    assert max(removed_counts) == 1
    assert sum(removed_counts) >= 0.985 * len(texts)


@pytest.mark.parametrize("threshold, removed", [(0.8, 1), (0.81, 0)])
def test_threshold_is_inclusive(spark, threshold, removed):
    config = LineMatchConfig(threshold, shingle_chars=1, bands=4, band_rows=1)
    assert (
        dedup_lines(make_documents(spark, ["abcd\nabcde"]), config).first().n_removed
        == removed
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
