"""Find repeated substrings within a shard using its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward extension (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the minimum
repeat length, so its cost does not depend on how long the repeats are.
"""

import numpy as np

from gradyield.llm.arrays import concat_ranges

_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions in ``data`` whose next ``length`` bytes also occur at an earlier one.

    ``offsets`` delimit the texts in ``data``. Matches never cross a text boundary.
    """
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _TERMINATOR
    suffix_array = build_suffix_array(symbols)
    lcp = compute_lcp_array(symbols[suffix_array - 1], length)

    group_starts = np.flatnonzero(lcp < length)
    first_positions = np.minimum.reduceat(suffix_array, group_starts)
    is_repeat = suffix_array != np.repeat(
        first_positions, np.diff(group_starts, append=len(symbols))
    )
    starts = np.sort(suffix_array[is_repeat])
    text_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    starts -= text_indices
    return starts[starts + length <= offsets[text_indices + 1]]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end in a unique zero terminator."""
    size, depth = len(symbols), 4
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = sum(
        padded[i : i + size] << _SYMBOL_BITS * (depth - 1 - i) for i in range(depth)
    )
    rank = np.empty(size, np.int32)
    while True:
        keys, order = _sort_with_indices(keys)
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        rank[order[0]], rank[order[1:]] = 0, np.cumsum(is_new_key, dtype=np.int32)
        keys = rank.astype(np.int64) << size.bit_length()
        keys[:-depth] |= rank[depth:]
        depth *= 2


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix with its predecessor, capped at ``max_lcp``.

    Level n holds the suffix array intervals of substrings of length n. Prepending each symbol that
    occurs in an interval of the BWT gives the intervals of the next level. If the LCP value at a
    new interval's end is still unset, the suffixes on either side of that boundary share exactly n
    symbols. Only those intervals need to be extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    prev_occurrence = np.append(
        np.int32(-1), np.where(same_symbol, symbol_order[:-1], -1)
    )[lf_mapping]
    next_occurrence = np.append(
        np.where(same_symbol, symbol_order[1:], size), np.int32(size)
    )[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        mapped_rows = lf_mapping[rows]
        starts = np.sort(mapped_rows[prev_occurrence[rows] < np.repeat(starts, widths)])
        ends = (
            np.sort(mapped_rows[next_occurrence[rows] >= np.repeat(ends, widths)]) + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = level
    return lcp[:size]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits of
    the keys when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1
