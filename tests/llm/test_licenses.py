"""The copyright holders in these tests are fictional."""

import itertools
import random

from gradyield.llm.license_templates import LICENSE_TEMPLATES
from gradyield.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import assert_same_rows, collect_tuples


def test_detects_notices_and_license_texts_at_any_position(spark):
    filler = generate_random_text(random.Random(9), 30_000)
    header = "\n".join(
        f"# {line}" for line in LICENSE_TEMPLATES["Apache-2.0"][0].splitlines()
    )
    notices = "Licenced under CC BY-NC 4.0\nReleased under the MIT license"
    expected = {
        f"MIT License\n\nCopyright (c) 2020 Jo Doe\n{LICENSE_TEMPLATES['MIT'][0].upper()}": [
            "MIT"
        ],
        f"{header}\n\n{filler}": ["Apache-2.0"],
        f"{filler}\n{notices}": ["CC-BY-NC-4.0", "MIT"],
        "© 2021 Acme Inc. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        LICENSE_TEMPLATES["BSD-2-Clause"][0]: ["BSD-2-Clause"],
        "The driver was released under the terms of a license.": [],
        "License": [],
        "": [],
        None: [],
    }
    actual = (
        scan_licenses(make_edge_case_documents(spark, list(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == list(expected.values())
    assert (actual[-1].license, actual[-1].dice) == (None, None)


def test_size_pruning_does_not_drop_matches(spark):
    rng = random.Random(10)
    words = generate_random_text(rng, 40).split()
    templates = {f"L{n:02}": [" ".join(words[:n])] for n in (3, 7, 19)}
    texts = [
        " ".join(words[start:end]) for start in range(8) for end in range(start + 2, 40)
    ]

    def find_best_match(text):
        bigrams = set(itertools.pairwise(text.split()))
        template_bigrams = {
            name: set(itertools.pairwise(x.split())) for name, (x,) in templates.items()
        }
        dice = {
            name: 2 * len(bigrams & x) / (len(bigrams) + len(x))
            for name, x in template_bigrams.items()
        }
        name = max(dice, key=dice.get)
        return (name, dice[name]) if dice[name] >= 0.8 else (None, None)

    actual = collect_tuples(
        scan_licenses(make_documents(spark, texts), templates),
        "doc_id",
        "license",
        "dice",
    )
    assert_same_rows(
        actual, [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    )


def test_handles_empty_inputs(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    assert_same_rows(
        scan_licenses(make_documents(spark, ["a b"]), {}), [(0, None, None, [])]
    )
