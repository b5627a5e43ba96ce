import itertools
import random
import re

import pytest
import xxhash

from gradyield.llm.simhash import group_fingerprints, find_near_duplicates
from tests.llm.corpus import (
    make_documents,
    brute_force_components,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import make_df, collect_tuples


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprints_and_components_for_edge_case_texts(spark):
    long_text = generate_random_text(random.Random(7), 20_000)
    texts = [
        "One  TWO",
        "one\ttwo\n",
        None,
        "",
        " \x0b",
        "É a\u00a0b c d",
        "a b c a b c a",
        long_text,
    ]
    texts += [f"{long_text} and more"]
    rows = (
        find_near_duplicates(make_edge_case_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        reference_simhash(x) for x in texts
    ]
    assert [row.component_id for row in rows] == [0, 0, 2, 2, 2, 5, 6, 7, 7]


@pytest.mark.parametrize("distance, max_bucket", [(2, 256), (2, 8), (3, 40), (0, 8)])
def test_pigeonring_filter_has_no_false_negatives(spark, distance, max_bucket):
    rng = random.Random(8)

    def flip_random_bits(fingerprint, max_flips):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
        )

    centers = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = [
        *centers,
        *(flip_random_bits(x, 4) for x in centers),
        *(flip_random_bits(centers[0], 5) for _ in range(150)),
    ]
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= distance]
    signed_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        enumerate(x - 2**63 for x in fingerprints),
    )
    components = collect_tuples(
        group_fingerprints(signed_df, distance, max_bucket), "doc_id", "component_id"
    )
    assert sorted(components) == list(
        brute_force_components(range(len(fingerprints)), edges).items()
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
