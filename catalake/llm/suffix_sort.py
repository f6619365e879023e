"""Suffix sorting by mergesort with logarithmic-time comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. A hash collision can only overestimate
the LCP. The sorted order is therefore verified against the raw bytes, falling back to exact comparisons if
verification fails. The comparisons in each sort step are vectorised.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from catalake.llm.arrays import ragged_indices, concat_ranges, find_true_runs

HASH_BASE = 0x9E3779B97F4A7C15
RADIX_BYTES = 5

# Takes two arrays of suffix start positions and returns the LCP length of each pair, in bytes.
LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial rolling hashes, modulo 2**64, for any substring of a byte array. The base must be odd."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers(base, len(data)), out=self._sums[1:])
        self._to_origin = self._powers(pow(base, -1, 2**64), len(data))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings given by ``starts`` and ``lengths``."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._to_origin[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._to_origin[
            : len(self._sums) - length
        ]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated per-bucket suffix arrays and a mask of entries that equal their predecessor.

    Each suffix in ``starts`` must have at least ``depth`` bytes, and only those bytes are compared. The sort is
    stable and orders by the id in ``buckets``, which must be below 2**24, and then lexicographically.
    """
    radix_keys = buckets.astype(np.uint64)
    for offset in range(min(RADIX_BYTES, depth)):
        radix_keys = (radix_keys << 8) | data[starts + offset]
    radix_order = np.argsort(radix_keys, kind="stable")
    is_tied = np.diff(radix_keys[radix_order]) == 0
    run_starts, run_ends = find_true_runs(is_tied)

    for lcp_fn in (
        partial(_hashed_lcp, PrefixHashes(data, base), depth),
        partial(_exact_lcp, data, depth),
    ):
        order = starts[radix_order]
        _mergesort(
            order,
            run_starts,
            run_ends - run_starts + 1,
            partial(_precedes, data, depth, lcp_fn),
        )
        left = order[:-1][is_tied]
        right = order[1:][is_tied]
        lcp = lcp_fn(left, right)
        if _verify_suffix_order(data, depth, left, right, lcp):
            break
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:][is_tied] = lcp == depth
    return order, is_duplicate


def _hashed_lcp(
    hashes: PrefixHashes, depth: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    lcp = np.full(len(a), depth)
    mismatch_idx = np.flatnonzero(hashes.of(a, depth) != hashes.of(b, depth))
    if len(mismatch_idx):
        a = a[mismatch_idx]
        b = b[mismatch_idx]
        matched_length = np.zeros(len(mismatch_idx), np.int64)
        for bit in reversed(range(depth.bit_length())):
            probe = np.minimum(matched_length + (1 << bit), depth)
            matched_length = np.where(
                hashes.of(a, probe) == hashes.of(b, probe), probe, matched_length
            )
        lcp[mismatch_idx] = matched_length
    return lcp


def _exact_lcp(
    data: np.ndarray, depth: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(data, depth)
    lcp = np.empty(len(a), np.int64)
    batch_size = max(1, 2**20 // depth)
    for start in range(0, len(a), batch_size):
        is_mismatch = (
            windows[a[start : start + batch_size]]
            != windows[b[start : start + batch_size]]
        )
        lcp[start : start + batch_size] = np.where(
            is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), depth
        )
    return lcp


def _precedes(
    data: np.ndarray, depth: int, extension: LcpFunction, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    compare_offset = np.minimum(extension(a, b), depth - 1)
    return data[a + compare_offset] < data[b + compare_offset]


def _mergesort(
    order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, precedes: Callable
) -> None:
    """Sort the segments of ``order`` given by ``starts`` and ``lengths`` in place, using bottom-up mergesort."""
    width = 1
    while (is_unsorted := lengths > width).any():
        starts = starts[is_unsorted]
        lengths = lengths[is_unsorted]
        segment_idx, pair_idx = ragged_indices((lengths + width - 1) // (2 * width))
        mid = starts[segment_idx] + (2 * pair_idx + 1) * width
        end = np.minimum(mid + width, (starts + lengths)[segment_idx])
        needs_merge = precedes(order[mid], order[mid - 1])
        if needs_merge.any():
            _merge(
                order,
                mid[needs_merge] - width,
                mid[needs_merge],
                end[needs_merge],
                precedes,
            )
        width *= 2


def _merge(
    order: np.ndarray,
    start: np.ndarray,
    mid: np.ndarray,
    end: np.ndarray,
    precedes: Callable,
) -> None:
    """Merge pairs of sorted runs, placing right-run entries by binary search and left-run entries in the other slots."""
    pair_idx, offset = ragged_indices(end - mid)
    right_entries = order[mid[pair_idx] + offset]
    low, high = start[pair_idx], mid[pair_idx]
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) // 2
        is_before = precedes(right_entries[active], order[probe])
        high[active[is_before]] = probe[is_before]
        low[active[~is_before]] = probe[~is_before] + 1
    # Hash collisions can make comparisons inconsistent. Forcing non-decreasing ranks keeps every output position
    # unique, so that the sort can still reach the verification step.
    low = np.maximum.accumulate(low)
    is_left_slot = np.zeros(len(order), bool)
    is_left_slot[concat_ranges(start, end - start)] = True
    is_left_slot[low + offset] = False
    order[is_left_slot] = order[concat_ranges(start, mid - start)]
    order[low + offset] = right_entries


def _verify_suffix_order(
    data: np.ndarray, depth: int, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check against the raw bytes that adjacent suffixes are in order and that their ``lcp`` lengths are correct."""
    has_mismatch = lcp < depth
    if (data[(left + lcp)[has_mismatch]] >= data[(right + lcp)[has_mismatch]]).any():
        return False
    if (data[left + lcp - 1] != data[right + lcp - 1]).any():
        return False
    # Within a duplicated span, the pair starting one byte earlier covers every byte except the last, checked above.
    implied_right = np.full(len(data) + 1, -1)
    implied_lcp = np.zeros(len(data) + 1, np.int64)
    implied_right[left + 1], implied_lcp[left + 1] = right + 1, lcp - 1
    needs_check = (implied_right[left] != right) | (implied_lcp[left] < lcp - 1)
    return np.array_equal(
        _exact_lcp(data, depth, left[needs_check], right[needs_check]), lcp[needs_check]
    )
