"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document into segments of bounded size. Each segment stores the positions
at which each term occurs. Posting lists stay bounded as the corpus grows, even for frequent terms,
and each segment can be searched independently.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gradyield.llm.arrays import (
    build_binary_array,
    chunk_by_size,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from gradyield.llm.frames import encode_texts

SEGMENT_BYTES = 8 << 20

_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_BITS = 32
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "gaps": pa.binary(),
        "doc_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "query": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "exact": pa.bool_(),
    }
)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index entries without a shuffle, to be written once and searched many times.

    An entry is either a posting list (``term`` and ``gaps``, its positions delta-encoded as 32-bit
    integers) or a document (``doc_id``, the position of its ``first_word``, ``n_words``). One task
    emits both kinds, so a retry cannot leave them inconsistent. Null text has no words. Rows with a
    null id are dropped, and the rest are deduplicated by id.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            split_batches(batches, segment_bytes), first_segment
        ):
            terms, term_ids, doc_offsets = _tokenize(batch["bytes"])
            posting_offsets = lengths_to_offsets(
                np.bincount(term_ids, minlength=len(terms))
            )
            positions = np.sort(
                term_ids << _POSITION_BITS | np.arange(len(term_ids))
            ).astype("<u4")
            gaps = np.diff(positions, prepend=np.uint32(0))
            gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]
            yield _build_entry_batch(
                segment, term=terms, gaps=build_binary_array(gaps, 4 * posting_offsets)
            )
            yield _build_entry_batch(
                segment,
                doc_id=batch["doc_id"],
                first_word=doc_offsets[:-1],
                n_words=np.diff(doc_offsets),
            )

    return encode_texts(docs).mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every document in a stored index."""
    return index.where("doc_id IS NOT NULL").select("doc_id", "n_words")


def search_windows(
    index: DataFrame, queries: pa.Table, window_size: int, slop: int = 0
) -> DataFrame:
    """Search a stored index for every sliding window of ``window_size`` words in ``queries``.

    ``queries`` has an integer ``query`` id and its text as ``bytes``; a text shorter than the window
    size is a single window. A window matches where its words appear in order with at most ``slop``
    other words between them in total. Overlapping matches are merged into spans of word offsets:
    ``doc_id``, ``query``, ``start``, ``end`` (exclusive) and ``exact``, which is true for phrase
    matches and false for proximity matches.
    """
    spark = index.sparkSession
    windows = _Windows.of(queries, window_size)
    query_terms = spark.createDataFrame(
        pa.table({"term": windows.terms}), "term binary"
    )
    postings = index.join(F.broadcast(query_terms), "term", "left_semi")
    entries = postings.unionByName(
        index.where("doc_id IS NOT NULL").drop("term", "gaps"), True
    )
    broadcast_windows = spark.sparkContext.broadcast(vars(windows))

    def search(segment: pa.Table) -> pa.Table:
        spans = _search_segment(segment, _Windows(**broadcast_windows.value), slop)
        return pa.Table.from_batches(spans, _SPAN_SCHEMA)

    return entries.groupBy("segment").applyInArrow(
        search, from_arrow_schema(_SPAN_SCHEMA)
    )


def _build_entry_batch(segment: int, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(num_rows, segment)
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_INDEX_SCHEMA)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term id of every word, and the offsets of each text's words."""
    data, offsets = flatten_binary_array(texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = build_binary_array(
        _LOWERCASE_TABLE[data[in_word]], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    term_ids = words.indices.to_numpy().astype(np.int64)
    return words.dictionary, term_ids, np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over tokenized queries.

    ``words`` holds the words of all queries as indices into ``terms``. Each window has a ``query``
    id, a ``first`` offset into ``words`` and a ``length``.
    """

    terms: pa.Array
    words: np.ndarray
    query: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, window_size: int) -> "_Windows":
        terms, term_ids, query_offsets = _tokenize(queries["bytes"])
        word_counts = np.diff(query_offsets)
        window_counts = np.maximum(word_counts - window_size + 1, word_counts > 0)
        per_window = partial(np.repeat, repeats=window_counts)
        query = per_window(queries["query"].to_numpy())
        length = per_window(word_counts.clip(max=window_size))
        return cls(
            terms,
            term_ids,
            query,
            concat_ranges(query_offsets[:-1], window_counts),
            length,
        )


class _PostingLists:
    """A segment's posting lists, stored as one sorted array of packed (term id, position) keys."""

    def __init__(self, posting_rows: pa.Table, terms: pa.Array):
        term_ids = pc.index_in(posting_rows["term"], terms).to_numpy().astype(np.int64)
        order = np.argsort(term_ids)
        data, offsets = flatten_binary_array(posting_rows["gaps"].take(order))
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        lengths = np.diff(offsets) // 4
        bases = (term_ids[order] << _POSITION_BITS) - prefix_sums[offsets[:-1] // 4]
        self.keys = np.concatenate(
            [[-(2**62)], prefix_sums[1:] + np.repeat(bases, lengths), [2**62]]
        )
        self.counts = np.zeros(len(terms), np.int64)
        self.counts[term_ids[order]] = lengths

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        starts = np.searchsorted(self.keys, term_ids << _POSITION_BITS)
        return (
            self.keys[concat_ranges(starts, self.counts[term_ids])] % 2**_POSITION_BITS
        )

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next position (inclusive), or a value far past the segment if none."""
        bases = term_ids << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, bases + positions)] - bases

    def before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's previous position, or a value far before the segment if none."""
        bases = term_ids << _POSITION_BITS
        return (
            self.keys[np.searchsorted(self.keys, bases + positions).clip(1) - 1] - bases
        )


def _search_segment(
    entries: pa.Table, windows: _Windows, slop: int
) -> Iterator[pa.RecordBatch]:
    posting_rows = entries.filter(entries["term"].is_valid())
    if not len(posting_rows):
        return
    postings = _PostingLists(posting_rows, windows.terms)
    docs = entries.filter(pc.greater(entries["n_words"], 0)).sort_by("first_word")
    doc_ids = docs["doc_id"].to_numpy()
    doc_starts = docs["first_word"].to_numpy()

    # Sort each window's word offsets by term frequency, rarest first. Short windows are padded by
    # repeating their last offset.
    offsets = np.minimum(np.arange(windows.length.max()), windows.length[:, None] - 1)
    term_freqs = postings.counts[windows.words][windows.first[:, None] + offsets]
    candidates = np.flatnonzero(term_freqs.all(axis=1))
    offsets_by_freq = np.take_along_axis(
        offsets[candidates], term_freqs[candidates].argsort(axis=1), axis=1
    )

    for chunk in chunk_by_size(
        term_freqs[candidates].min(axis=1), _CANDIDATES_PER_BATCH
    ):
        window, start, end = _find_occurrences(
            postings, windows, candidates[chunk], offsets_by_freq[chunk], slop
        )
        doc = np.searchsorted(doc_starts, start, "right") - 1
        within_doc = doc == np.searchsorted(doc_starts, end) - 1
        is_exact = end - start == windows.length[window]
        for exact in (True, False):
            mask = within_doc & (is_exact == exact)
            query = windows.query[window[mask]]
            query, span_doc, span_start, span_end = _merge_spans(
                query, doc[mask], start[mask], end[mask]
            )
            spans = [
                span_start - doc_starts[span_doc],
                span_end - doc_starts[span_doc],
                np.full(len(span_doc), exact),
            ]
            yield pa.record_batch(
                [doc_ids[span_doc], query, *spans], schema=_SPAN_SCHEMA
            )


def _find_occurrences(
    postings: _PostingLists,
    windows: _Windows,
    candidates: np.ndarray,
    offsets_by_freq: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's window, start and end by intersecting posting lists, rarest term first."""
    term_ids = windows.words[windows.first[candidates, None] + offsets_by_freq]
    relative_offsets = offsets_by_freq - offsets_by_freq[:, :1]
    row = np.repeat(np.arange(len(candidates)), postings.counts[term_ids[:, 0]])
    anchor = postings.positions(term_ids[:, 0])
    for step in range(1, term_ids.shape[1]):
        min_position = (
            anchor
            + relative_offsets[row, step]
            - slop * (relative_offsets[row, step] < 0)
        )
        is_match = (
            postings.at_or_after(term_ids[row, step], min_position)
            <= min_position + slop
        )
        row, anchor = row[is_match], anchor[is_match]

    window = candidates[row]
    offset = offsets_by_freq[row, 0]
    if slop:
        return _find_minimal_spans(postings, windows, window, offset, anchor, slop)
    return window, anchor - offset, anchor - offset + windows.length[window]


def _find_minimal_spans(
    postings: _PostingLists,
    windows: _Windows,
    window: np.ndarray,
    offset: np.ndarray,
    anchor: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend matches in both directions from each anchor, keeping spans that contain no shorter one."""
    word_idx = windows.first[window] + offset
    length = windows.length[window]
    start, end = anchor.copy(), anchor + 1
    for step in range(1, length.max(initial=0)):
        extend_left = offset >= step
        extend_right = (offset + step < length) & (end - anchor <= length + slop)
        start[extend_left] = postings.before(
            windows.words[word_idx[extend_left] - step], start[extend_left]
        )
        end[extend_right] = (
            postings.at_or_after(
                windows.words[word_idx[extend_right] + step], end[extend_right]
            )
            + 1
        )
    within_slop = end - start <= length + slop
    window, start, end = np.unique(
        np.stack([window, start, end])[:, within_slop], axis=1
    )
    non_minimal = np.zeros(len(window), bool)
    same_window = window[1:] == window[:-1]
    non_minimal[1:] |= same_window & (start[1:] == start[:-1])
    non_minimal[:-1] |= same_window & (end[1:] == end[:-1])
    return window[~non_minimal], start[~non_minimal], end[~non_minimal]


def _merge_spans(
    query: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple:
    """Merge the overlapping spans of each query."""
    order = np.lexsort((start, query))
    query = query[order]
    doc = doc[order]
    start = start[order]
    end = end[order]
    query_offset = np.cumsum(np.diff(query, prepend=query[:1]) != 0) << _POSITION_BITS
    running_max_end = np.maximum.accumulate(end + query_offset)
    group_starts = np.flatnonzero(
        start + query_offset >= np.concatenate([[0], running_max_end[:-1]])
    )
    return (
        query[group_starts],
        doc[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )
