"""Remove duplicate and near-duplicate lines across a corpus, using only DataFrame functions.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature over its character
shingles, and lines that share an LSH band become candidate pairs. Candidates are verified by exact
Jaccard similarity, and union-find groups the verified pairs into connected components. Only the
earliest line of each component is kept. Lines and shingles are identified by 64-bit hashes.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.llm.frames import (
    Materializer,
    broadcast_if_small,
    evaluate_once,
    deduplicate_by_id,
    setting,
    workspace,
)
from gradyield.llm.union_find import find_roots, merge_roots, replace_with_root
from gradyield.operators.joins import attach
from gradyield.session import materialize

_DENSIFICATION_DONORS = 3
_PARITY_WORDS = 16
_PIVOT_GROWTH_FACTOR = 64


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH parameters for matching near-duplicate lines.

    A pair with similarity s is a candidate with probability about
    ``1 - (1 - s**band_rows)**bands``. With the defaults, that is 99.5% at the threshold and over
    99.99% at 0.9 or above.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4
    seed: int = 0


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text`` with duplicate lines removed, ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Lines are lowercased and trimmed of spaces for comparison; a line
    shorter than the shingle width is a single shingle. The first occurrence by ``doc_id``, then
    line number, is kept. Blank lines are always kept, and null text stays null with zero lines.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _remove_duplicate_lines(docs.select("doc_id", "text"), config).drop("doc")


def drop_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Apply ``dedup_lines`` to the text of ``docs`` and drop documents that become blank."""
    deduped = _remove_duplicate_lines(docs, config)
    # Filter with a generator so the optimizer does not compute each text twice.
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    doc = F.col("doc").withField("text", F.col("text"))
    return deduped.select(F.inline(F.when(should_keep, F.array(doc))))


def _remove_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the ``dedup_lines`` columns plus the full input row as a ``doc`` struct."""
    docs = deduplicate_by_id(docs)
    duplicates = _find_duplicate_lines(docs, config)
    removals = duplicates.groupBy("doc_id").agg(F.collect_list("line_no").alias("cut"))
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    rows = rows.join(broadcast_if_small(removals, duplicates.count()), "doc_id", "left")
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda i: F.col("lines")[i]), "\n"
    )
    return rows.withColumn("lines", F.split("doc.text", "\n")).select(
        "doc_id",
        F.when(F.isnull("cut"), F.col("doc.text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("cut"), F.lit(0)).alias("n_removed"),
        "doc",
    )


def _find_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` of every line except the earliest in each component."""
    lines = (
        docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter((F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S"))
        .withColumn("line", F.trim("line"))
        .withColumn("id", F.xxhash64("line"))
    )
    spark = docs.sparkSession
    with workspace(spark, dictionaries=False) as store:
        # Each task aggregates more lines than Spark's codegen fast hash map holds by default.
        with setting(
            spark, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "19"
        ):
            signatures = store(
                _compute_minhash_bands(
                    lines.select("id", "line").dropDuplicates(["id"]), config
                )
            )
            line_bands = _explode_bands(signatures)
            shared_bands = store(
                line_bands.groupBy("band").count().filter("count > 1").select("band")
            )
        members = store(
            line_bands.join(broadcast_if_small(shared_bands), "band", "left_semi")
        )

        candidate_ids = broadcast_if_small(
            store(members.select(F.col("id").alias("wanted")).distinct())
        )
        lines = lines.join(candidate_ids, F.expr("id = wanted"), "left")
        lines = store(
            lines.withColumn("line", F.expr("nvl2(wanted, line, NULL)")).drop("wanted")
        )
        texts = lines.dropna().groupBy("id").agg(F.first("line"), F.count("*"))
        texts = store(texts.toDF("id", "line", "copies"))
        roots = store(
            _cluster_similar_lines(members, texts, config, store).toDF("id", "root")
        )

        position = F.struct("doc_id", "line_no")
        lines = lines.join(broadcast_if_small(roots), "id", "left")
        lines = lines.withColumn("root", F.coalesce("root", "id"))
        duplicate_roots = store(
            lines.groupBy("root").count().filter("count > 1").select("root")
        )
        lines = store(
            lines.join(broadcast_if_small(duplicate_roots), "root", "left_semi").drop(
                "line"
            )
        )
        first_positions = broadcast_if_small(
            store(lines.groupBy("root").agg(F.min(position).alias("first")))
        )
        duplicates = lines.join(first_positions, "root").filter(
            position != F.col("first")
        )
        return materialize(duplicates.select("doc_id", "line_no"), "duplicate-lines")


def _encode_utf16(line_col: str) -> Column:
    """Lowercase a line and encode it as UTF-16, so shingles can be sliced in constant time.

    Each character takes two bytes; a surrogate pair, such as an emoji, counts as two characters.
    """
    return F.coalesce(F.encode(F.lower(line_col), "UTF-16LE"), F.lit(b""))


def _shingle_starts(encoded: Column, width: int) -> Column:
    return F.sequence(
        F.lit(1), F.greatest(F.length(encoded) - 2 * width + 1, F.lit(1)), F.lit(2)
    )


def _hash_shingle(encoded: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.substring(encoded, start, 2 * width))


def _hash_shingles(line_col: str, width: int) -> Column:
    def compute_hashes(encoded: Column) -> Column:
        return F.transform(
            _shingle_starts(encoded, width),
            lambda start: _hash_shingle(encoded, start, width),
        )

    return evaluate_once(_encode_utf16(line_col), compute_hashes)


def _aggregate_by_bin(shingles: DataFrame, num_bins: int, agg_expr: str) -> DataFrame:
    """Return each ``id`` with its shingle count (``size``) and ``agg_expr`` over each hash bin.

    Lines are already partitioned by id, so shingles are aggregated in the stage that generates them.
    """
    binned = shingles.withColumn(
        "cell", F.expr(f"shiftright((hash & 65535) * {num_bins}, 16)")
    )
    bin_aggs = (
        F.expr(f"{agg_expr} FILTER (WHERE cell = {n}) AS cell{n}")
        for n in range(num_bins)
    )
    return binned.groupBy("id").agg(F.count("*").alias("size"), *bin_aggs)


def _compute_minhash_bands(
    distinct_lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return each line's ``id`` and one hash column per band of its MinHash signature.

    Uses one-permutation MinHash: each shingle is hashed once and assigned to one bin, so it updates
    a single minimum rather than all of them. Empty bins in short lines are densified from donor
    bins, in the same order for every line.
    """
    width = config.shingle_chars
    num_bins = config.bands * config.band_rows
    shingles = (
        distinct_lines.select("id", _encode_utf16("line").alias("points"))
        .withColumn("start", F.explode(_shingle_starts(F.col("points"), width)))
        .select(
            "id", _hash_shingle(F.col("points"), F.col("start"), width).alias("hash")
        )
    )
    rng = random.Random(config.seed)

    def densify_bin(bin_idx: int) -> Column:
        other_bins = [other for other in range(num_bins) if other != bin_idx]
        donors = rng.sample(other_bins, min(_DENSIFICATION_DONORS, len(other_bins)))
        return F.coalesce(*(f"cell{n}" for n in (bin_idx, *donors)))

    def hash_band(band_idx: int) -> Column:
        band_values = map(densify_bin, range(band_idx, num_bins, config.bands))
        return F.xxhash64(F.lit(band_idx), *band_values)

    min_hashes = _aggregate_by_bin(shingles, num_bins, "min(hash)")
    return min_hashes.select(
        "id", *(hash_band(n).alias(f"band{n}") for n in range(config.bands))
    )


def _explode_bands(signatures: DataFrame) -> DataFrame:
    """Unpivot to ``id`` and ``band`` rows, dropping empty bands (which hash only their index)."""
    band_cols = signatures.columns[1:]
    rows = signatures.select(
        "id", F.stack(F.lit(len(band_cols)), *band_cols).alias("band")
    )
    return rows.filter(
        ~F.col("band").isin([F.xxhash64(F.lit(n)) for n in range(len(band_cols))])
    )


def _build_parity_sketches(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each line's ``id``, shingle set ``size`` and one parity bit per hash slot."""
    hashes = F.array_distinct(_hash_shingles("line", config.shingle_chars))
    shingle_sets = texts.repartition("id").withColumn("hashes", hashes)
    parity_expr = "bit_xor(shiftleft(1L, int(shiftrightunsigned(hash, 58))))"
    shingles = shingle_sets.select("id", F.explode_outer("hashes").alias("hash"))
    return _aggregate_by_bin(shingles, _PARITY_WORDS, parity_expr).fillna(0)


def _add_pivot_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"pivot_{name}" for name in df.columns))


def _passes_parity_filter(threshold: float) -> Column:
    """Return a predicate that prunes pairs whose sketches differ too much to reach ``threshold``.

    There are no false negatives: each differing parity bit implies a shingle unique to one line.
    """
    size = F.col("size")
    pivot_size = F.col("pivot_size")
    max_diff = (size + pivot_size) * ((1 - threshold) / (1 + threshold)) + 1
    hamming_expr = " + ".join(
        f"bit_count(cell{n} ^ pivot_cell{n})" for n in range(_PARITY_WORDS)
    )
    return (F.abs(size - pivot_size) <= max_diff) & (F.expr(hamming_expr) <= max_diff)


def _cluster_similar_lines(
    members: DataFrame, texts: DataFrame, config: LineMatchConfig, store: Materializer
) -> DataFrame:
    """Find the same components as all-pairs verification per bucket, without generating all pairs.

    Bucket members are first compared only with the bucket's most frequent line, which resolves a
    cluster of variants in linear time. While a bucket still spans several components, a growing
    number of its members become pivots and are compared with the members of other components. Each
    pivot is then removed from its bucket.
    """
    sketches = store(_build_parity_sketches(texts, config))
    line_counts = broadcast_if_small(texts.select("id", "copies"))
    leader = F.max(F.struct("copies", "id"))["id"].alias("leader")
    leaders = members.join(line_counts, "id").groupBy("band").agg(leader)
    members = store(attach(members, leaders, ["band"]).filter("id != leader"))
    pairs = members.select("id", "leader").distinct().join(sketches, "id")
    pairs = pairs.join(_add_pivot_prefix(sketches), F.expr("leader = pivot_id"))
    roots = find_roots(_verify_pairs(pairs, texts, config), store)
    num_pivots = 1
    while True:
        num_pivots *= _PIVOT_GROWTH_FACTOR
        members = _find_unresolved_members(
            members.select("band", "id"), roots, num_pivots, store
        )
        member_sketches = members.join(sketches, "id")
        pivots = _add_pivot_prefix(member_sketches.filter("is_pivot"))
        pairs = member_sketches.join(
            pivots, F.expr("band = pivot_band AND root != pivot_root")
        )
        pairs = pairs.filter("NOT is_pivot OR id < pivot_id")
        edges = store(_verify_pairs(pairs, texts, config))
        if not edges.isEmpty():
            edges = replace_with_root(replace_with_root(edges, roots, "a"), roots, "b")
            roots = store(merge_roots(roots, find_roots(edges, store)))
        members = members.filter("NOT is_pivot")
        if members.filter("is_outside").isEmpty():
            return roots


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, num_pivots: int, store: Materializer
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    In each bucket, about ``num_pivots`` members outside the largest component are flagged as pivots.
    """
    members = store(
        replace_with_root(members.withColumn("root", F.col("id")), roots, "root")
    )
    bucket_stats = (
        members.groupBy("band", "root")
        .count()
        .groupBy("band")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
    )
    is_outside = F.col("root") != F.col("largest")
    is_pivot = is_outside & (F.pmod(F.xxhash64("id"), F.col("outside")) < num_pivots)
    flags = is_outside.alias("is_outside"), is_pivot.alias("is_pivot")
    unresolved = attach(members, bucket_stats.filter("outside > 0"), ["band"])
    return store(unresolved.select(*members.columns, *flags))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the id pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.filter(_passes_parity_filter(config.threshold)).selectExpr(
        "least(id, pivot_id) AS a",
        "greatest(id, pivot_id) AS b",
        "size + pivot_size AS sizes",
    )
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(
            texts.selectExpr(f"id AS {side}", f"line AS line_{side}"), side
        )
    shingle_sets = (
        _hash_shingles(f"line_{side}", config.shingle_chars) for side in "ab"
    )
    pairs = pairs.withColumn("common", F.size(F.array_intersect(*shingle_sets)))
    # Explode a one-element array so the optimizer does not recompute the value at each reference.
    pairs = pairs.withColumn("common", F.explode(F.array("common")))
    return pairs.filter(F.expr("common / (sizes - common)") >= config.threshold).select(
        "a", "b"
    )
