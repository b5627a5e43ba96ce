"""Queries that run the corpus operators with production settings on the Parquet tables in a folder."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradyield.llm import mixing, vector_search
from gradyield.llm.decontamination import measure_contamination
from gradyield.llm.frames import deduplicate_by_id
from gradyield.llm.licenses import scan_licenses
from gradyield.llm.line_dedup import dedup_lines
from gradyield.llm.simhash import find_near_duplicates
from gradyield.llm.substring_dedup import dedup_substrings
from gradyield.llm.toxicity import learn_lexicon, score_toxicity
from gradyield.llm.url_filter import classify_urls

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the lexicon."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a lexicon trained on the labels that are not held out."""
    docs = deduplicate_by_id(docs)
    scores = score_toxicity(docs, learn_lexicon(docs, labels.filter(~is_held_out())))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "terms"
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute how many words to sample from each document with the default mix settings."""
    sizes = mixing.count_document_words(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes, mixing.compute_source_targets(sizes, weights, MIX_SCALE, MAX_EPOCHS)
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and contributing terms."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_toxicity(docs, labels)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of the remaining text."""
    return dedup_substrings(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    return find_near_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return build_mix_plan(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by the crawl rules."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return classify_urls(read_table(spark, folder, "pages"), rules)


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five embeddings by inner product for each ``vec_id`` divisible by 50."""
    vectors = vector_search.quantize(read_table(spark, folder, "embeddings"), scale=256)
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
