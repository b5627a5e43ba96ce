"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

A suffix array over the whole corpus does not fit on one machine, so the corpus is sharded in a way
that preserves every match. A *window* is a substring of the minimum length, and its *anchor*
(minimizer) is the shorter substring within it that has the smallest hash. Identical windows have
identical anchors. Consecutive windows with the same anchor form a *chunk*. All chunks of an anchor
go to the same small shard, and each shard finds its repeated windows with its own Burrows-Wheeler
transform. A chunk with a unique anchor cannot be a duplicate, so it is skipped.

An anchor's shard key, ``home``, is the hash of one of the text blocks in which it occurs. Adjacent
anchors in a duplicated passage therefore share a shard, and their chunks are shuffled as one row.

A hot anchor (one with many chunks) would skew its shard. Its chunks are deduplicated first, and the
distinct ones are re-chunked with longer anchors to separate their contexts. A heavily duplicated
passage is extracted whole, and each task deduplicates its own copies before they are shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradyield.llm.arrays import (
    build_binary_array,
    chunk_by_size,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from gradyield.llm.burrows_wheeler import find_repeat_starts
from gradyield.llm.frames import Materializer, evaluate_once, encode_texts, workspace
from gradyield.operators.joins import attach
from gradyield.session import materialize

MIN_BYTES = 100
MAX_CHUNKS_PER_ANCHOR = 64
SHARD_BYTES = 1 << 18

_LOCALITY_BLOCK_BYTES = 1 << 12
_STRIDE = 1 << 16
_COMPARE_BATCH_BYTES = 1 << 21
_CORPUS_ORDER = [("doc_id", "ascending"), ("start", "ascending")]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def dedup_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_chunks: int = MAX_CHUNKS_PER_ANCHOR
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An earlier occurrence is one in a document with a smaller ``doc_id``, or at a smaller offset in
    the same document, including overlaps. Returns ``doc_id``, ``n_bytes``, the maximal ``removed``
    spans (``start``, ``end``) and the ``kept`` UTF-8 bytes. A span boundary may split a multi-byte
    character. Null texts are treated as empty, rows with a null ID are dropped, and rows are
    deduplicated by ID. ``max_chunks`` only sets the threshold for splitting a hot anchor; it does
    not affect the result.
    """
    texts = encode_texts(docs)
    with workspace(docs.sparkSession) as store:
        spans = materialize(
            _merge_spans(_find_repeated_spans(texts, min_bytes, max_chunks, store)),
            "repeats",
        )
    removed_spans = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    joined = texts.join(removed_spans.hint("shuffle_hash"), "doc_id", "left")
    joined = joined.withColumns(
        {
            "removed": F.coalesce("removed", F.array()),
            "n_bytes": F.length("bytes").cast("long"),
        }
    )

    def extract_kept_segments(text: Column) -> Column:
        return F.zip_with(
            F.array_prepend("removed.end", 0),
            F.array_append("removed.start", F.length(text)),
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )

    kept_bytes = F.array_join(
        evaluate_once(F.col("bytes"), extract_kept_segments), ""
    ).cast("binary")
    return joined.select("doc_id", "n_bytes", "removed", kept_bytes.alias("kept"))


def _find_repeated_spans(
    texts: DataFrame, window_len: int, max_chunks: int, store: Materializer
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that together cover all repeated windows."""
    texts = texts.withColumn("start", F.lit(0))
    span_dfs = []
    for anchor_len in sorted(
        {max(window_len * thirds // 3, 1) for thirds in (1, 2, 3)}
    ):
        chunks = store(
            _cut_out(
                texts,
                _find_candidate_ranges(
                    texts, window_len, anchor_len, max_chunks, store
                ),
            )
        )
        span_dfs.append(
            store(
                _find_repeats_per_shard(chunks.filter("home IS NOT NULL"), window_len)
            )
        )
        hot_chunks = chunks.filter("home IS NULL")
        if hot_chunks.isEmpty():
            break
        locally_deduped = store(
            _dedup_chunks_locally(hot_chunks, window_len, anchor_len)
        )
        texts, duplicate_spans = _collapse(
            locally_deduped.filter("bytes IS NOT NULL"), store
        )
        span_dfs += [
            duplicate_spans,
            _to_spans(locally_deduped.filter("bytes IS NULL")),
        ]
    # The longest anchor is the whole window, so chunks still distinct at that point are not repeats.
    return reduce(DataFrame.union, span_dfs)


def _find_candidate_ranges(
    texts: DataFrame,
    window_len: int,
    anchor_len: int,
    max_chunks: int,
    store: Materializer,
) -> DataFrame:
    """Return each text's ``cuts``: the byte ranges of chunks whose anchor occurs more than once.

    Adjacent chunks with the same shard key (``home``) are merged. This includes chunks of hot
    anchors, whose shard key is null.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary_array(batch["bytes"])
            for stride_start in range(0, len(data) - window_len + 1, _STRIDE):
                row_idx, *chunk_cols = _chunk_by_anchor(
                    data, offsets, stride_start, window_len, anchor_len
                )
                columns = [
                    batch["doc_id"].take(row_idx),
                    batch["start"].take(row_idx),
                    *chunk_cols,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "skip", "size", "anchor"]
                )

    shard_key = F.when(
        F.count("*") <= max_chunks,
        F.min(
            F.xxhash64("doc_id", F.expr(f"(start + skip) div {_LOCALITY_BLOCK_BYTES}"))
        ),
    )
    text_window = Window.partitionBy("doc_id", "start").orderBy("skip")
    end = F.expr("skip + size")
    continues_run = F.lag("home").over(text_window).eqNullSafe(F.col("home")) & (
        F.lag(end).over(text_window) - window_len + 1 == F.col("skip")
    )
    with workspace(texts.sparkSession) as temp_store:
        schema = "doc_id long, start int, skip int, size int, anchor long"
        chunk_ranges = temp_store(texts.mapInArrow(chunk_batches, schema))
        anchors = chunk_ranges.groupBy("anchor").agg(
            shard_key.alias("home"), F.count("*").alias("count")
        )
        repeated_anchors = temp_store(anchors.filter("count > 1").drop("count"))
        return store(
            chunk_ranges.join(repeated_anchors.hint("shuffle_hash"), "anchor")
            .withColumn(
                "run", F.count_if(~continues_run.eqNullSafe(True)).over(text_window)
            )
            .groupBy("doc_id", "start", "run", "home")
            .agg(
                F.min("skip").alias("skip"), (F.max(end) - F.min("skip")).alias("size")
            )
            .groupBy("doc_id", "start")
            .agg(F.collect_list(F.struct("skip", "size", "home")).alias("cuts"))
        )


def _cut_out(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    # Build the hash table on the narrow side, which has one row per key, to avoid sorting the texts.
    chunks = texts.join(cuts.hint("shuffle_hash"), ["doc_id", "start"])
    chunks = chunks.select("*", F.inline("cuts"))
    bytes_expr = "substring(bytes, skip + 1, size) AS bytes"
    return chunks.selectExpr(
        "doc_id", "start + skip AS start", bytes_expr, "size", "home"
    )


def _chunk_by_anchor(
    data: np.ndarray,
    offsets: np.ndarray,
    stride_start: int,
    window_len: int,
    anchor_len: int,
) -> tuple:
    """Return the row index, offset, size and anchor hash of each chunk in one stride of windows."""
    segment = data[stride_start : stride_start + _STRIDE + window_len - 1]
    hashes = _rolling_reduce(segment.astype(np.uint64), anchor_len, _combine_hashes)
    # Pack the position into the low bits so that ties resolve to the leftmost anchor in a window.
    packed = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    anchor_pos = _rolling_reduce(
        packed, window_len - anchor_len + 1, np.minimum
    ).astype(np.uint32)

    is_start = np.concatenate([[True], anchor_pos[1:] != anchor_pos[:-1]])
    first, last = np.searchsorted(offsets, [stride_start, stride_start + len(is_start)])
    is_start[offsets[first:last] - stride_start] = True
    starts = np.flatnonzero(is_start) + stride_start
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], stride_start + len(is_start)) + window_len - 1,
        offsets[row_idx + 1],
    )
    has_full_window = ends - starts >= window_len
    row_idx = row_idx[has_full_window]
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    anchors = hashes[anchor_pos[starts - stride_start]].view(np.int64)
    return (
        row_idx,
        (starts - offsets[row_idx]).astype(np.int32),
        (ends - starts).astype(np.int32),
        anchors,
    )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _find_repeats_per_shard(pieces: DataFrame, window_len: int) -> DataFrame:
    """Find the repeated spans within each shard using the Burrows-Wheeler transform."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_CORPUS_ORDER)
        data, offsets = flatten_binary_array(shard["bytes"])
        starts = find_repeat_starts(data, offsets, window_len)
        chunk_idx = np.searchsorted(offsets, starts, "right") - 1
        run_starts = np.flatnonzero(np.diff(starts + chunk_idx, prepend=-2) > 1)
        chunk_idx = chunk_idx[run_starts]
        run_lengths = np.diff(run_starts, append=len(starts))
        start = (
            starts[run_starts]
            - offsets[chunk_idx]
            + shard["start"].to_numpy()[chunk_idx]
        )
        span_cols = [
            start.astype(np.int32),
            (start + run_lengths + window_len - 1).astype(np.int32),
        ]
        return pa.table(
            [shard["doc_id"].take(chunk_idx), *span_cols], ["doc_id", "start", "end"]
        )

    num_shards = (pieces.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    sharded = pieces.select(
        "doc_id", "start", "bytes", F.pmod("home", num_shards).alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "doc_id long, start int, end int"
    )


def _dedup_chunks_locally(
    passages: DataFrame, window_len: int, anchor_len: int
) -> DataFrame:
    """Chunk passages and deduplicate map-side. Runs of duplicate chunks get null ``bytes``."""

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by(_CORPUS_ORDER)
            data, offsets = flatten_binary_array(batch["bytes"])
            stride_starts = range(0, len(data) - window_len + 1, _STRIDE)
            strides = (
                _chunk_by_anchor(data, offsets, pos, window_len, anchor_len)[:3]
                for pos in stride_starts
            )
            row_indices, skips, sizes = map(np.concatenate, zip(*strides))
            for sub_batch in chunk_by_size(sizes, _COMPARE_BATCH_BYTES):
                row_idx = row_indices[sub_batch]
                skip = skips[sub_batch]
                size = sizes[sub_batch]
                chunks = build_binary_array(
                    data[concat_ranges(offsets[row_idx] + skip, size)],
                    lengths_to_offsets(size),
                )
                start = batch["start"].to_numpy()[row_idx] + skip
                first, last, is_duplicate = _find_duplicate_runs(chunks, row_idx)
                span_cols = [start[first], start[last] + size[last] - start[first]]
                kept_bytes = chunks.take(pa.array(first, mask=is_duplicate))
                columns = [batch["doc_id"].take(row_idx[first]), *span_cols, kept_bytes]
                yield pa.record_batch(columns, ["doc_id", "start", "size", "bytes"])

    schema = "doc_id long, start int, size int, bytes binary"
    return passages.select("doc_id", "start", "bytes").mapInArrow(dedup_batches, schema)


def _find_duplicate_runs(pieces: pa.Array, passage_idx: np.ndarray) -> tuple:
    """Return each run's first index, last index and duplicate flag.

    Consecutive duplicate chunks in a passage form one run; each first occurrence is its own run.
    """
    is_duplicate = np.ones(len(pieces), bool)
    is_duplicate[
        np.unique(pieces.dictionary_encode().indices.to_numpy(), return_index=True)[1]
    ] = False
    is_run_start = np.append(
        True,
        ~(is_duplicate[1:] & is_duplicate[:-1]) | (passage_idx[1:] != passage_idx[:-1]),
    )
    return (
        np.flatnonzero(is_run_start),
        np.flatnonzero(np.roll(is_run_start, -1)),
        is_duplicate[is_run_start],
    )


def _collapse(pieces: DataFrame, store: Materializer) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct chunk, and the spans of its duplicates."""
    position = F.struct("doc_id", "start")
    digest = F.unhex(F.sha2("bytes", 256)).alias("digest")
    distinct_chunks = store(pieces.groupBy("bytes").agg(F.min(position).alias("first")))
    occurrences = pieces.select(digest, "doc_id", "start", "size")
    joined = attach(occurrences, distinct_chunks.select(digest, "first"), ["digest"])
    duplicates = joined.filter(position != F.col("first"))
    return distinct_chunks.select("first.*", "bytes"), store(_to_spans(duplicates))


def _to_spans(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr("doc_id", "start", "start + size AS end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("opens", F.col("start") > prev_max_end)
    runs = spans.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )
