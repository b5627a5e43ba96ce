"""Mix corpus sources to target weights with exact word counts, using only DataFrame functions.

``count_document_words`` counts the words, ``compute_source_targets`` allocates a word budget across
sources, ``plan_mix`` decides how many words to sample from each document, and ``apply_mix`` builds
the mixed corpus.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.llm.frames import broadcast_if_small, deduplicate_by_id, add_prefix_sums
from gradyield.operators.joins import attach
from gradyield.session import materialize

_WORD_PATTERN = r"\S+"
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count when split on ASCII whitespace.

    Null text has size 0, and a null source is treated as a regular source. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    return materialize(
        deduplicate_by_id(docs).select("doc_id", "source", word_count.alias("size")),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in name order, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = add_prefix_sums(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    weight = F.lit([float(x) for x in pattern])[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` number of words to sample.

    A budget of ``scale`` times the corpus size is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. Sources without a
    positive weight get a target of zero. If a source has several weights, the largest is used.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = attach(source_sizes, weights, ["source"], "left").fillna({"weight": 0})
    sources = sources.withColumn("most", F.col("source_size") * float(max_epochs))
    sources = materialize(sources, "sources")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources reach their caps in order of cap / weight. Assuming that only those
    # before a given source are capped gives a candidate level (words per unit of weight), and the
    # true level is the maximum candidate.
    order_by = [F.col("most") / F.col("weight"), "source"]
    cumulative = add_prefix_sums(
        sources.filter("weight > 0"), order_by, used=F.col("most"), out=F.col("weight")
    )
    candidate_level = F.try_divide(
        scale * (total_words or 0) - F.col("used"), F.lit(total_weight) - F.col("out")
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least("most", F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Join each document's size to its source's target and compute the words ``taken`` from it.

    Each target is rounded to a whole word and filled with full epochs first, then with documents in
    pseudorandom hash order, truncating the last one. The plan is deterministic for a given ``seed``
    regardless of input partitioning. Empty documents and sources without a target contribute nothing.
    """
    keyed = sizes.select(
        "doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("key")
    )
    with_offsets = add_prefix_sums(
        keyed, ["key", "doc_id"], ["source"], before=F.col("size")
    )
    budgets = targets.select("source", "source_size", "target")
    budgets = budgets.withColumn("budget", F.round("target").cast("long"))
    return attach(with_offsets, budgets, ["source"], "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        """CASE WHEN source_size > 0
               THEN (budget div source_size) * size
                    + least(size, greatest(budget % source_size - before, 0))
               ELSE 0 END AS taken""",
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, with one row per document and zero-based ``epoch`` that samples it.

    ``n_words`` is the number of words sampled; partially sampled text is truncated after the last
    sampled word. Existing ``epoch`` and ``n_words`` columns are overwritten.
    """
    sampled = materialize(
        plan.filter("taken > 0").select("doc_id", "size", "taken"), "mix"
    )
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("doc"))
    rows = (
        rows.join(broadcast_if_small(sampled), "doc_id")
        .withColumn("epoch", F.explode(F.expr("sequence(0, (taken - 1) div size)")))
        .withColumn("n_words", F.expr("least(size, taken - epoch * size)"))
    )
    truncated_text = F.array_join(
        F.slice(F.split("doc.text", _WORD_END_PATTERN), 1, F.col("n_words")), ""
    )
    doc = (
        F.col("doc")
        .withField(
            "text",
            F.when(F.expr("n_words < size"), truncated_text).otherwise(
                F.col("doc.text")
            ),
        )
        .withField("epoch", F.col("epoch"))
        .withField("n_words", F.col("n_words"))
    )
    return rows.select(doc.alias("doc")).select("doc.*")
