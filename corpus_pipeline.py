"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels``
and ``benchmark`` tables, and all but the last preserve the schema of ``docs``. Every stage drops
rows with a null ``doc_id`` and deduplicates on it. Null and empty texts pass the filters, are
treated as duplicates of each other, and contribute no words to the mix. Empty input produces empty
output, and extra columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradyield.llm.decontamination import measure_contamination
from gradyield.llm.frames import deduplicate_by_id, exclude_documents
from gradyield.llm.line_dedup import drop_duplicate_lines
from gradyield.llm.mixing import apply_mix
from gradyield.llm.queries import build_mix_plan, read_table, classify_toxicity
from gradyield.llm.simhash import find_near_duplicates
from gradyield.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the lexicon, which is expanded using the labels."""
    predictions = classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(
        deduplicate_by_id(docs), predictions.filter("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with only duplicates."""
    return _refresh_char_counts(drop_duplicate_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return exclude_documents(
        deduplicate_by_id(docs),
        find_near_duplicates(docs).filter("doc_id != component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    contamination = measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(deduplicate_by_id(docs), contamination.filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix as one row per document and ``epoch``, with the ``n_words`` selected."""
    return _refresh_char_counts(apply_mix(docs, build_mix_plan(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, since the text may have been shortened."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
