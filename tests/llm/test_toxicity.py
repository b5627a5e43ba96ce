"""The insults and obfuscated spellings in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from gradyield.llm import queries
from gradyield.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def collect_toxicity_scores(spark, texts, lexicon=DEFAULT_LEXICON):
    return (
        score_toxicity(make_documents(spark, texts), lexicon)
        .orderBy("doc_id")
        .collect()
    )


def test_obfuscated_spellings_score_same_as_plain_text(spark):
    texts = [
        "stupid loser",
        "5TUP1D 1o53r",
        "ѕtuріd lоѕеr",
        "ｓｔｕｐｉｄ lo\u200bser",
        "$tup!d, loser!",
    ]
    expected = [(1.8 / (1.8 + 1.004), ["loser", "stupid"])] * len(texts)
    assert_same_rows(
        [(row.score, row.terms) for row in collect_toxicity_scores(spark, texts)],
        expected,
    )


def test_term_matching_respects_word_boundaries_and_exceptions(spark):
    lexicon = Lexicon(
        {"ass": 1, "trash": 1, "rot*": 1, "rotten egg": 3}, ["trash can", "the rot*"]
    )
    expected = {
        "a class of 455 passes": [],
        "a55": ["ass"],
        "one trash can, the rotor": [],
        "trash can trash": ["trash"],
        "trash cannot": ["trash"],
        "rotten\n egg": ["rot*", "rotten egg"],
        "rotten eggs": ["rot*"],
    }
    assert [
        row.terms for row in collect_toxicity_scores(spark, list(expected), lexicon)
    ] == list(expected.values())


def test_score_is_length_normalized_and_includes_trailing_terms(spark):
    short_doc, long_doc = collect_toxicity_scores(
        spark, ["you stupid idiot", "word " * 200_000 + "you stupid idiot"]
    )
    assert short_doc.score > 0.5 > long_doc.score > 0
    assert long_doc.n_words == 200_003


def test_scores_each_edge_case_row_independently(spark):
    result = score_toxicity(make_edge_case_documents(spark, [None, "", "..."]))
    assert_same_rows(result, [(doc_id, 0.0, 0, []) for doc_id in (0, 0, None, 1, 2)])
    assert score_toxicity(make_documents(spark, [])).isEmpty()
    assert collect_toxicity_scores(spark, ["idiot"], Lexicon({}))[0].score == 0


def test_learn_lexicon_finds_stem_and_ignores_noise_words(spark):
    rng = random.Random(4)
    texts = [generate_random_text(rng, 30) for _ in range(60)]
    texts[:10] = [
        f"{text} zorg{generate_random_text(rng, 1)} zorg{generate_random_text(rng, 1)}"
        for text in texts[:10]
    ]
    texts += [texts[0]] * 20 + [None]
    labels = [
        (doc_id, int(text is None or "zorg" in text))
        for doc_id, text in enumerate(texts)
    ]
    labels = make_df(
        spark, "doc_id long, toxic int", [*labels, (None, 1), (11, None), (0, 0)]
    )
    lexicon = learn_lexicon(make_edge_case_documents(spark, texts), labels, Lexicon({}))
    assert list(lexicon.weights) == ["zorg*"]
    flagged_ids = [
        row.doc_id
        for row in collect_toxicity_scores(spark, texts[:60], lexicon)
        if row.score >= 0.5
    ]
    assert flagged_ids == list(range(10))
    assert (
        learn_lexicon(make_documents(spark, texts), labels.limit(0)) == DEFAULT_LEXICON
    )


def test_predicts_held_out_labels_without_leakage(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    predictions = queries.classify_toxicity(
        docs, labels.withColumn("toxic", flipped_label)
    )
    outcomes = collect_tuples(
        predictions.join(labels, "doc_id").filter("held_out"), "toxic", "predicted"
    )
    true_positives = outcomes.count((1, 1))
    # About 5% of toxic texts contain no indicative term, which limits the recall of any lexicon.
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95
