"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Candidate generation uses the pigeonring principle (Qin and Xiao, "Pigeonring: a principle for faster
thresholded similarity search", VLDB 2018). The bits are partitioned into a ring of m segments. If two
fingerprints differ in at most d bits, there is a starting segment from which every chain of n
consecutive segments differs in at most ``n * d / m`` bits. Chains whose bound rounds down to zero form
the join key, longer chains prune the candidate pairs, and the full distance is checked last.
"""

import itertools
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.llm.frames import (
    Materializer,
    broadcast_if_small,
    encode_texts,
    workspace,
)
from gradyield.llm.union_find import find_roots, replace_with_root
from gradyield.operators.joins import attach
from gradyield.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET_SIZE = 256

_BUCKET_KEY = ["start", "fixed", "key"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the component.

    Null text and text without words get fingerprint zero and are matched like any other. Rows with
    a null id are dropped, and the rest are deduplicated by id.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` of the bits set in over half the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted,
    and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _simhash(text.as_py(), shingle_words) for text in batch["bytes"]
            ]
            columns = [batch["doc_id"], pa.array(fingerprints, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "fingerprint"])

    return encode_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to rows that have a unique ``doc_id`` and a ``fingerprint``.

    Identical fingerprints are deduplicated first. Buckets with more than ``max_bucket_size`` distinct
    fingerprints are split without losing any pairs, so that parameter does not affect the result.
    """
    with workspace(fingerprints.sparkSession) as store:
        fingerprints = store(fingerprints)
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
        )
        roots = find_roots(
            _find_similar_pairs(
                distinct_fingerprints, max_distance, max_bucket_size, store
            ),
            store,
        )
        components = replace_with_root(
            distinct_fingerprints, roots, "id"
        ).withColumnRenamed("id", "component_id")
        return materialize(
            attach(fingerprints, components, ["fingerprint"]), "near-duplicates"
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    byte_values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(byte_values.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_TO_BITS
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _num_ring_segments(max_distance: int) -> int:
    """Return the segment count at which chains of up to three segments must match exactly."""
    return 3 * max_distance + 1


def _build_chain_masks(fixed_mask: int, chain_length: int, max_distance: int) -> Column:
    """Return one bitmask per starting segment: ``fixed_mask`` plus a chain over the remaining bits."""
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_segments = _num_ring_segments(max_distance)
    masks = [
        fixed_mask
        | sum(
            1 << bit
            for n, bit in enumerate(free_bits)
            if (n - start) % num_segments < chain_length
        )
        for start in range(num_segments)
    ]
    return F.array(
        *(F.lit((mask + 2**63) % 2**64 - 2**63).cast("long") for mask in masks)
    )


def _find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    store: Materializer,
) -> DataFrame:
    """Return the id pairs of distinct ``fingerprints`` within Hamming distance ``max_distance``.

    Members of a bucket differ only outside its ``fixed`` bits. The pigeonring principle also holds
    for the remaining bits, so oversized buckets are split repeatedly using a new ring over them.
    """
    members = fingerprints.select(
        "*",
        F.posexplode(_build_chain_masks(0, 3, max_distance)).alias("start", "fixed"),
    )
    can_split = F.bit_count(F.bitwise_not("fixed")) >= _num_ring_segments(max_distance)
    pair_dfs = []
    while True:
        members = members.withColumn("key", F.expr("fingerprint & fixed"))
        bucket_sizes = members.groupBy(*_BUCKET_KEY).count()
        oversized = store(
            bucket_sizes.filter((F.col("count") > max_bucket_size) & can_split).drop(
                "count"
            )
        )
        masks = [mask for (mask,) in oversized.select("fixed").distinct().collect()]
        if not masks:
            return reduce(
                DataFrame.union, pair_dfs, _find_pairs_in_buckets(members, max_distance)
            )
        oversized = broadcast_if_small(oversized)
        pair_dfs.append(
            _find_pairs_in_buckets(
                members.join(oversized, _BUCKET_KEY, "left_anti"), max_distance
            )
        )
        refined_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.array(*(_build_chain_masks(x, 3, max_distance) for x in masks)),
        )
        members = store(members.join(oversized, _BUCKET_KEY, "left_semi"))
        members = members.withColumn("fixed", F.explode(refined_masks[F.col("fixed")]))


def _find_pairs_in_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    num_segments = _num_ring_segments(max_distance)
    others = members.selectExpr(*_BUCKET_KEY, "id AS other_id", "fingerprint AS other")
    diff_bits = F.expr("fingerprint ^ other")
    chain_filters = [
        F.bit_count(
            diff_bits.bitwiseAND(
                _build_chain_masks(0, chain_length, max_distance)[F.col("start")]
            )
        )
        <= chain_length * max_distance // num_segments
        for chain_length in range(4, num_segments)
    ]
    predicates = [
        F.expr("id < other_id"),
        *chain_filters,
        F.bit_count(diff_bits) <= max_distance,
    ]
    return (
        members.join(others, _BUCKET_KEY)
        .filter(reduce(and_, predicates))
        .select("id", "other_id")
    )
