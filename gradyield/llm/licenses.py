"""Detect license texts and notices in documents using only built-in DataFrame functions.

Each line, each paragraph and the full text are compared with the templates using the Dice
coefficient of their word bigram sets. Sets of sizes a and b cannot reach a coefficient of t unless
``t / (2 - t) <= a / b <= (2 - t) / t``, so a passage is only joined to templates of similar size.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.llm.frames import deduplicate_by_id
from gradyield.llm.license_templates import LICENSE_TEMPLATES
from gradyield.session import materialize

MIN_DICE = 0.8

# Matches a line's leading copyright notice (year and holder), which varies between license copies.
_COPYRIGHT_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©]*+(?:copyright|©)[ ©(c)]*+\d{4}.*?(?=all rights reserved|$)"
)
_WORD_SEPARATOR = r"[^a-z0-9\p{L}\p{N}]+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return the best ``license``, its ``dice`` score and all matched ``licenses`` per ``doc_id``.

    Matching ignores case, punctuation, comment markers, the "licence" spelling variant and
    copyright notices. Each passage is assigned only to its closest template, with ties broken by
    license name. If nothing matches, as with null or empty text, ``license`` and ``dice`` are null
    and ``licenses`` is empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    normalized = docs.select("doc_id", _normalize_text("text").alias("text"))
    passage_array = F.concat(
        F.array("text"), F.split("text", _PARAGRAPH_BREAK), F.split("text", "\n")
    )
    exploded = F.posexplode_outer(F.array_distinct(passage_array)).alias(
        "passage", "text"
    )
    passages = normalized.select("doc_id", exploded)
    candidates = _hash_bigrams(passages).join(
        _index_templates_by_size(docs, templates, min_dice), "size"
    )
    dice = F.expr(
        "2 * size(array_intersect(bigrams, template)) / (size + size(template))"
    )
    matches = candidates.withColumn("dice", dice).filter(F.col("dice") >= min_dice)

    sort_key = F.struct((-F.col("dice")).alias("rank"), "license", "dice")
    best_per_passage = matches.groupBy("doc_id", "passage").agg(
        F.min(sort_key).alias("best")
    )
    doc_matches = best_per_passage.groupBy("doc_id").agg(
        F.min("best").alias("best"),
        F.sort_array(F.collect_set("best.license")).alias("licenses"),
    )
    result = docs.select("doc_id").join(doc_matches, "doc_id", "left")
    return result.select(
        "doc_id",
        "best.license",
        "best.dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _normalize_text(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(normalized, _COPYRIGHT_PATTERN, "")


def _hash_bigrams(passages: DataFrame) -> DataFrame:
    """Replace ``text`` with its distinct hashed ``bigrams`` and their count, ``size``."""
    tokenized = passages.withColumn(
        "words", F.array_remove(F.split("text", _WORD_SEPARATOR), "")
    )
    bigrams_sql = (
        "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
    )
    # Exploding a single-element array stops downstream filters from recomputing the bigrams.
    bigram_sets = tokenized.withColumn(
        "bigrams", F.explode(F.array(F.array_distinct(F.expr(bigrams_sql))))
    )
    return bigram_sets.withColumn("size", F.size("bigrams")).drop("text", "words")


def _index_templates_by_size(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], min_dice: float
) -> DataFrame:
    """Return one row per ``license``, ``template`` and passage ``size`` the template can match."""
    rows = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    schema = pa.schema({"license": pa.string(), "text": pa.string()})
    templates_df = docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
    bigram_sets = _hash_bigrams(
        templates_df.withColumn("text", _normalize_text("text"))
    ).filter("size > 0")
    min_ratio = min_dice / (2 - min_dice)
    sizes = F.sequence(
        F.floor(F.col("size") * min_ratio), F.ceil(F.col("size") / min_ratio)
    )
    # Materialize the templates so Spark has size statistics to decide whether to broadcast them.
    return materialize(bigram_sets.coalesce(1), "license-templates").select(
        "license", F.col("bigrams").alias("template"), F.explode(sizes).alias("size")
    )
