"""Exact best-match similarity join between two tables of token sets, using Jaccard similarity.

Joining on shared tokens would pair every "senior ..." with every other. Short sets are matched
without generating candidate pairs. Two sets that meet the threshold have a large overlap, so both
sides enumerate their large subsets. For a given shared subset the smallest candidate is the most
similar, so keeping only that one makes the join many-to-one. Long sets have too many subsets and
are instead blocked on pairs of their rarest tokens (prefix filtering), which is also exact. Even
when every token is frequent, few sets share a given pair.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.operators.dedup import deduplicate_keep_first
from gradyield.operators.joins import attach
from gradyield.session import materialize

MAX_SHORT_WORDS = 8


def find_best_matches(
    probes: DataFrame,
    candidates: DataFrame,
    threshold: float,
    max_short_words: int = MAX_SHORT_WORDS,
) -> DataFrame:
    """Return ``text``, ``match`` and ``similarity`` for each probe whose best match meets the threshold.

    Both inputs need a unique ``text`` column and a ``words`` array without duplicates, and are
    scanned several times. Ties go to the first candidate in code point order.
    """
    probes, candidates = (
        df.select(
            "text", F.sort_array("words").alias("words"), F.size("words").alias("n")
        )
        for df in (probes, candidates)
    )
    is_short = F.col("n").between(1, max_short_words)
    matches = _match_by_subsets(
        probes.filter(is_short), candidates.filter(is_short), threshold, max_short_words
    )

    token_sets = probes.withColumn("is_probe", F.lit(True)).unionByName(
        candidates.withColumn("is_probe", F.lit(False))
    )
    if not token_sets.filter(F.col("n") > max_short_words).isEmpty():
        eligible_sets = token_sets.filter(
            F.col("n") >= _min_overlap(max_short_words + 1, threshold)
        )
        matches = matches.unionByName(
            _match_by_prefix_filter(eligible_sets, threshold, max_short_words)
        )
    return _select_best_match(matches, ["text"], threshold).select(
        "text", "match", "similarity"
    )


def _select_best_match(
    pairs: DataFrame, probe_keys: list[str], threshold: float
) -> DataFrame:
    similarity = F.expr("shared / (n + match_n - shared)")
    scored = pairs.withColumns({"similarity": similarity, "distance": -similarity})
    return deduplicate_keep_first(
        scored.filter(similarity >= threshold), probe_keys, ["distance", "match"]
    )


def _min_overlap(size: int, threshold: float) -> int:
    return max(1, math.ceil(size * Decimal(str(threshold))))


def _match_by_subsets(
    probes: DataFrame, candidates: DataFrame, threshold: float, max_short_words: int
) -> DataFrame:
    masks = _subset_masks(threshold, max_short_words)

    def explode_subsets(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "mask", F.explode(F.element_at(masks, F.col("n")))
        ).selectExpr(
            "array_join(filter(words, (word, i) -> bit_get(mask, i) = 1), ' ') AS subset",
            "bit_count(mask) AS shared",
            "text",
            "n",
        )

    candidate_subsets = explode_subsets(candidates).selectExpr(
        "subset", "text AS match", "n AS match_n"
    )
    smallest_per_subset = deduplicate_keep_first(
        candidate_subsets, ["subset"], ["match_n", "match"]
    )
    return attach(explode_subsets(probes), smallest_per_subset, ["subset"]).drop(
        "subset"
    )


def _subset_masks(threshold: float, max_short_words: int) -> Column:
    """Return, for each set size from 1, the bitmasks of subsets that meet the minimum overlap."""
    masks_by_size = (
        [
            mask
            for mask in range(2**size)
            if mask.bit_count() >= _min_overlap(size, threshold)
        ]
        for size in range(1, max_short_words + 1)
    )
    return F.from_json(F.lit(str(list(masks_by_size))), "array<array<int>>")


def _match_by_prefix_filter(
    token_sets: DataFrame, threshold: float, max_short_words: int
) -> DataFrame:
    """Match pairs with at least one long set by blocking on their rarest tokens.

    Every valid match shares a blocking key of up to two tokens, so none is missed. Sets that
    differ only in tokens absent from the other side are deduplicated first, so a boilerplate title
    with a million different serial numbers is compared once. Probes with an exact match skip the
    search.
    """
    filtered_sets = materialize(_filter_to_shared_words(token_sets), "long-sets")
    probes = filtered_sets.filter("is_probe")
    candidates = deduplicate_keep_first(
        filtered_sets.filter("NOT is_probe"), ["words"], ["n", "text"]
    )
    exact_candidates = candidates.filter("size(words) = n").selectExpr(
        "words", "n", "text AS match"
    )
    probe_sets = probes.select("words", "n").distinct()
    exact_matches = probe_sets.join(exact_candidates, ["words", "n"]).selectExpr(
        "*", "n AS match_n", "n AS shared"
    )

    key_size = min(2, _min_overlap(max_short_words + 1, threshold))
    probe_sets = _generate_blocking_keys(
        probe_sets.join(exact_candidates, ["words", "n"], "left_anti"),
        threshold,
        key_size,
    )
    candidates = _generate_blocking_keys(candidates, threshold, key_size).selectExpr(
        "block",
        "text AS match",
        "n AS match_n",
        "words AS match_words",
        "reach AS match_reach",
    )
    long_probe_pairs = probe_sets.filter(F.col("n") > max_short_words).join(
        candidates, "block"
    )
    long_candidate_pairs = probe_sets.filter(F.col("n") <= max_short_words).join(
        candidates.filter(F.col("match_n") > max_short_words), "block"
    )
    pairs = (
        long_probe_pairs.unionByName(long_candidate_pairs)
        .filter(
            f"least(reach, match_reach) * (1 + {threshold}) >= (n + match_n) * {threshold}"
        )
        .withColumn("shared", F.size(F.array_intersect("words", "match_words")))
    )
    best_matches = _select_best_match(
        exact_matches.unionByName(pairs.select(*exact_matches.columns)),
        ["words", "n"],
        threshold,
    )
    return attach(probes, best_matches, ["words", "n"]).select(
        "shared", "text", "n", "match", "match_n"
    )


def _generate_blocking_keys(
    token_sets: DataFrame, threshold: float, key_size: int
) -> DataFrame:
    """Return one row per blocking key (``block``), made of ``key_size`` tokens from the set's prefix.

    ``reach`` is an upper bound on the overlap with a match whose first shared tokens are that key.
    """
    prefix = f"slice(words, 1, greatest(size(words) - ceil(n * {threshold}) + {key_size}, 0))"
    preceding_words = "slice(words, 1, place)" if key_size == 2 else "array('')"
    return (
        token_sets.selectExpr("*", f"posexplode({prefix}) AS (place, word)")
        .selectExpr("*", f"explode({preceding_words}) AS earlier")
        .selectExpr(
            *token_sets.columns,
            "concat(earlier, ' ', word) AS block",
            f"size(words) - place - 1 + {key_size} AS reach",
        )
    )


def _filter_to_shared_words(token_sets: DataFrame) -> DataFrame:
    """Keep only tokens found in both probes and candidates, sorted by ascending frequency."""
    tokens = token_sets.select(
        "is_probe", "text", "n", F.explode("words").alias("word")
    )
    shared_tokens = (
        tokens.groupBy("word")
        .agg(F.count("*").alias("frequency"), F.count_if("is_probe").alias("in_probes"))
        .filter("in_probes BETWEEN 1 AND frequency - 1")
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "word")))[
        "word"
    ]
    return (
        attach(tokens, shared_tokens, ["word"])
        .groupBy("is_probe", "text", "n")
        .agg(words_by_frequency.alias("words"))
    )
