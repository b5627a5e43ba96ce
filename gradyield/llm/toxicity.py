"""Score texts for toxicity with a weighted lexicon, and extend the lexicon from labelled texts.

Texts and terms are normalized so that ``1d10t`` and ``іdіоt`` both become ``idiot``. A single
Aho-Corasick pass finds all terms and exception phrases. The weights of terms outside any exception
phrase are summed and divided by an allowance that grows with the text's length.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.llm.frames import workspace
from gradyield.llm.toxic_terms import EXCEPTION_PHRASES, HOMOGLYPHS, TERMS_BY_WEIGHT

WORDS_PER_ALLOWED_TERM = 500

_STEM_LENGTHS = range(3, 9)
_TEXTS_PER_BATCH = 1_000
_MIN_TOXIC_TEXTS = 3
_MIN_Z_SCORE = 3.0
_WEIGHT_STEPS = (0.25, 0.5, 1.0)
_FALSE_POSITIVE_COST = 2.0
# Hinge loss margins on the normalized weight: a lower bound for toxic texts, an upper one for clean.
_TOXIC_LOAD, _CLEAN_LOAD = 2.0, 0.75

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w@$][0-9])[0-9]*+(?![\w@$])")
_INNER_EXCLAMATION_PATTERN = re.compile(r"!(?<=\w!)(?=[a-z0-9])")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and the exception phrases within which they are ignored.

    Both match whole words. A trailing ``*`` matches any suffix of the last word.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


DEFAULT_LEXICON = Lexicon(
    {term: weight for weight, terms in TERMS_BY_WEIGHT.items() for term in terms},
    EXCEPTION_PHRASES,
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_words`` and the contributing ``terms`` for each row.

    The score is ``weight / (weight + allowance)``, so it is 0.5 when the total weight equals the
    allowance: 1, plus 1 per ``WORDS_PER_ALLOWED_TERM`` words. Overlapping terms all count. Null and
    empty texts score 0. Rows are scored independently, without a shuffle, so null and duplicate IDs
    pass through.
    """

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _TermMatcher([*lexicon.weights, *lexicon.exceptions])
        for batch in batches:
            rows = []
            for n_words, matches in map(matcher.scan, batch["bytes"]):
                terms = _filter_excepted_matches(matches, lexicon)
                norm_weight = _normalized_weight(terms, lexicon.weights, n_words)
                rows.append(
                    (norm_weight / (norm_weight + 1), n_words, sorted(set(terms)))
                )
            scores_pdf = pd.DataFrame(rows, columns=["score", "n_words", "terms"])
            yield scores_pdf.assign(doc_id=batch["doc_id"])

    # Pass IDs as strings: pandas would convert a column of large integers with nulls to floats.
    texts = docs.selectExpr(
        "string(doc_id) AS doc_id", "binary(coalesce(text, '')) AS bytes"
    )
    schema = "doc_id string, score double, n_words long, terms array<string>"
    return texts.mapInPandas(score_batches, schema).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = DEFAULT_LEXICON,
    max_labelled: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``base`` with the words and stems that predict a ``toxic`` label of 1.

    Training uses at most ``max_labelled`` labelled documents, sampled by ID hash, and selects from
    the ``max_terms`` terms most strongly associated with the toxic class. Weights in ``base`` are
    never lowered. Null labels are ignored, and a document with conflicting labels is treated as
    toxic. If either class has no examples, ``base`` is returned unchanged.
    """
    sampled = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sampled = sampled.agg((F.max("toxic") == 1).alias("toxic"))
    sampled = sampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sampled), "doc_id")
    )
    # Deduplicate first: copies of one toxic text would make its rare words look predictive.
    line_minhash = F.array_min(
        F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    )
    examples = labelled.groupBy(line_minhash.alias("family"), "toxic").agg(
        F.min("text").alias("text")
    )

    with workspace(docs.sparkSession) as store:
        num_partitions = docs.sparkSession.sparkContext.defaultParallelism
        examples = store(
            examples.selectExpr("toxic", "binary(text) AS bytes").repartition(
                num_partitions
            )
        )
        candidates = _select_candidate_terms(examples, max_terms)
        deltas = (
            _fit_weights(_build_term_features(examples, candidates, base), candidates)
            if candidates
            else {}
        )
    updated_weights = {
        term: delta + base.weights.get(term, 0) for term, delta in deltas.items()
    }
    return Lexicon({**base.weights, **updated_weights}, base.exceptions)


class _CharFoldingTable(dict):
    """A lazily populated ``str.translate`` table that normalizes characters."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        if char in _HOMOGLYPH_TO_LETTER:
            folded = _HOMOGLYPH_TO_LETTER[char]
        elif char.isalnum():
            folded = "".join(
                _HOMOGLYPH_TO_LETTER.get(letter, letter) for letter in char.lower()
            )
        else:
            folded = "" if unicodedata.category(char) in ("Cf", "Mn") else " "
        self[code_point] = folded
        return folded

    def words(self, text: bytes) -> list[str]:
        """Split text into normalized words. Plain numbers become ``2``, which maps to no letter."""
        normalized = unicodedata.normalize("NFKC", text.decode(errors="replace"))
        return (
            _NUMBER_PATTERN.sub("2", _INNER_EXCLAMATION_PATTERN.sub("i", normalized))
            .translate(self)
            .split()
        )


class _TermMatcher:
    """An Aho-Corasick automaton over normalized terms, with spaces as word boundaries."""

    def __init__(self, terms: Iterable[str]):
        self._folding = _CharFoldingTable()
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            if normalized := " ".join(self._folding.words(term.encode())):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                _, _, existing_terms = self._automaton.get(pattern, (0, 0, ()))
                self._automaton.add_word(
                    pattern, (len(pattern), len(normalized), (*existing_terms, term))
                )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, str]]]:
        """Return the word count and all matches as ``(start, end, term)`` tuples."""
        words = self._folding.words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        return len(words), [
            (end_idx - pattern_len, end_idx - pattern_len + term_len, term)
            for end_idx, (pattern_len, term_len, terms) in matches
            for term in terms
        ]


def _weight_allowance(n_words: int) -> float:
    return 1 + n_words / WORDS_PER_ALLOWED_TERM


def _normalized_weight(
    terms: list[str], weights: Mapping[str, float], n_words: int
) -> float:
    """Return the total weight of ``terms`` divided by the text's allowance."""
    return sum(weights.get(term, 0) for term in terms) / _weight_allowance(n_words)


def _filter_excepted_matches(
    matches: list[tuple[int, int, str]], lexicon: Lexicon
) -> list[str]:
    """Return the matched terms that are not contained in an exception phrase."""
    terms, exception_end = [], -np.inf
    for _, end, term in sorted(
        matches, key=lambda x: (x[0], x[2] not in lexicon.exceptions)
    ):
        if term in lexicon.exceptions:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            terms.append(term)
    return terms


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems significantly overrepresented in toxic texts, by z-score."""

    def count_doc_frequencies(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        folding_table = _CharFoldingTable()
        for batch in batches:
            sub_batch_id = batch.index // _TEXTS_PER_BATCH
            for (toxic, _), texts in batch.groupby(["toxic", sub_batch_id])["bytes"]:
                counts = Counter()
                for text in texts:
                    words = set(folding_table.words(text))
                    stems = {
                        f"{w[:n]}*" for n in _STEM_LENGTHS for w in words if len(w) >= n
                    }
                    counts.update(words | stems)
                yield pd.DataFrame(counts.items(), columns=["term", "texts"]).assign(
                    toxic=toxic
                )

    counts = examples.mapInPandas(
        count_doc_frequencies, "term string, texts long, toxic boolean"
    )
    totals = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.expr("sum(if(toxic, texts, 0))").alias("toxic")
    )
    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    expected = F.col("texts") * toxic_rate
    z_score = F.try_divide(
        F.col("toxic") - expected, F.sqrt(expected * (1 - toxic_rate))
    )
    significant = totals.where(
        (F.col("toxic") >= _MIN_TOXIC_TEXTS) & (z_score >= _MIN_Z_SCORE)
    )
    ranked = significant.orderBy(z_score.desc(), F.length("term").desc(), "term")
    return [row.term for row in ranked.take(max_terms)]


def _build_term_features(
    examples: DataFrame, terms: list[str], base: Lexicon
) -> pd.DataFrame:
    """Return one row per example and candidate term found in it.

    ``load`` is the example's normalized weight under ``base``, and ``rate`` is how much that
    increases per unit of weight added to the term.
    """
    term_to_idx = {term: idx for idx, term in enumerate(terms)}

    def extract_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _TermMatcher({*term_to_idx, *base.weights, *base.exceptions})
        for batch in batches:
            rows = []
            for toxic, text, example_id in batch.itertuples(index=False):
                n_words, matches = matcher.scan(text)
                matched_terms = _filter_excepted_matches(matches, base)
                norm_weight = _normalized_weight(matched_terms, base.weights, n_words)
                rows += [
                    (
                        example_id,
                        toxic,
                        norm_weight,
                        term_to_idx[term],
                        count / _weight_allowance(n_words),
                    )
                    for term, count in Counter(matched_terms).items()
                    if term in term_to_idx
                ]
            yield pd.DataFrame(
                rows, columns=["example", "toxic", "load", "term", "rate"]
            )

    schema = "example long, toxic boolean, load double, term int, rate double"
    examples_with_id = examples.withColumn("example", F.xxhash64("toxic", "bytes"))
    features = examples_with_id.mapInPandas(extract_features, schema)
    return features.toArrow().to_pandas().sort_values(["example", "term"])


def _fit_weights(features: pd.DataFrame, terms: list[str]) -> dict[str, float]:
    """Greedily add weight to minimize hinge loss, while the gain exceeds a regularization penalty.

    Words that only co-occur with toxic terms yield no gain once those terms are weighted.
    """
    example_idx, example_ids = pd.factorize(features["example"])
    toxic, norm_weight, term_idx, rate = (
        features[x].to_numpy() for x in ("toxic", "load", "term", "rate")
    )

    def hinge_loss(norm_weight: np.ndarray) -> np.ndarray:
        return np.where(
            toxic,
            _TOXIC_LOAD - norm_weight,
            _FALSE_POSITIVE_COST * (norm_weight - _CLEAN_LOAD),
        ).clip(0)

    def compute_gain(step: float) -> np.ndarray:
        return (
            np.bincount(
                term_idx,
                hinge_loss(norm_weight) - hinge_loss(norm_weight + step * rate),
                len(terms),
            )
            - 1
            - 3 * step
        )

    weights = Counter()
    while (gains := np.array([compute_gain(step) for step in _WEIGHT_STEPS])).max() > 0:
        best_step, best_term = np.unravel_index(gains.argmax(), gains.shape)
        weights[terms[best_term]] += _WEIGHT_STEPS[best_step]
        deltas = np.bincount(
            example_idx,
            _WEIGHT_STEPS[best_step] * rate * (term_idx == best_term),
            len(example_ids),
        )
        norm_weight = norm_weight + deltas[example_idx]
    return weights
