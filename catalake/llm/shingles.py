"""Word shingle hashing, Chosen Path tree traversal and exact Jaccard comparison of shingle sets."""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

from catalake.llm.arrays import splitmix64_mix, ragged_indices

MINWISE_TOKENS = 128
LEVELS_PER_STEP = 4

_TILE_SETS = 512
_TILE_SHINGLES = 2048


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. Shorter texts form a single shingle.

    Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    shingles = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingles = shingles[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
    shingles.sort()
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def compute_branching_factor(threshold: float, level: int) -> float:
    """Return the expected number of tokens that a node samples at ``level``.

    With exactly ``1 / threshold``, two sets at the similarity threshold would share one node per level in expectation,
    and their shared paths would eventually die out. A small margin that decays with depth lets them survive to any depth.
    """
    return (1 + 2 / (level + 16)) / threshold


def compute_num_trees(threshold: float, recall: float) -> int:
    """Return the tree count needed for two sets at ``threshold`` to collide at every level with probability ``recall``."""
    miss_prob = 0.0
    for level in reversed(range(1000)):
        extra_child_prob, min_children = math.modf(
            compute_branching_factor(threshold, level)
        )
        child_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1


class TreeDescentStep:
    """A traversal step that descends ``LEVELS_PER_STEP`` tree levels. Each step uses its own MinHash functions."""

    def __init__(self, threshold: float, step: int):
        seeds = splitmix64_mix(
            np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64) + step * MINWISE_TOKENS
        )
        self._factors = (seeds | 1).astype(np.uint32)[:, None]
        self._branching = [
            compute_branching_factor(threshold, step * LEVELS_PER_STEP + level)
            for level in range(LEVELS_PER_STEP)
        ]

    def nodes_below(self, nodes: Sequence[int], shingles: np.ndarray) -> np.ndarray:
        """Return the descendants of ``nodes`` reached by the set ``shingles``, which must be non-empty."""
        tokens = self._minwise_tokens(shingles)
        nodes = np.array(nodes, np.int64).view(np.uint64)
        for branching_factor in self._branching:
            # Sampling depends only on the node id, so every set at a node uses the same signature positions.
            node_hashes = splitmix64_mix(~nodes)
            parent_idx, child_idx = ragged_indices(
                (branching_factor + (node_hashes >> 40) / 2**24).astype(np.int64)
            )
            low_bits = node_hashes.view(np.int64)[parent_idx] & 0xFFFFFFFF
            nodes = (
                node_hashes[parent_idx]
                ^ tokens[(low_bits + child_idx * (low_bits >> 16 | 1)) % MINWISE_TOKENS]
            )
        return nodes.view(np.int64)

    def _minwise_tokens(self, shingles: np.ndarray) -> np.ndarray:
        high_bits = (shingles >> 32).astype(np.uint32)
        block_starts = range(0, len(high_bits), 512)
        min_hashes = np.min(
            [
                (self._factors * high_bits[i : i + 512]).min(axis=1)
                for i in block_starts
            ],
            axis=0,
        )
        return splitmix64_mix(
            np.arange(MINWISE_TOKENS, dtype=np.uint64) << 32 | min_hashes
        )


def find_spanning_edges(
    sets: Sequence[np.ndarray], threshold: float
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over all pairs of ``sets`` whose Jaccard similarity meets ``threshold``."""
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    sizes = np.array([len(shingles) for shingles in sets])
    component = np.arange(len(sets))
    tiles = np.array_split(np.arange(len(sets)), math.ceil(len(sets) / _TILE_SETS))
    edges = []
    for rows, columns in itertools.combinations_with_replacement(tiles, 2):
        set_ids = np.union1d(rows, columns)
        if (component[set_ids] == component[set_ids[0]]).all():
            continue
        intersection = _count_shared_shingles(
            [sets[set_id] for set_id in set_ids], len(rows), len(columns)
        )
        union = sizes[rows, None] + sizes[columns] - intersection
        for row, is_similar in zip(
            rows,
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator,
            strict=True,
        ):
            for column in columns[is_similar & (component[columns] != component[row])]:
                if component[column] != component[row]:
                    component[component == component[column]] = component[row]
                    edges.append((row, column))
    return edges


def _count_shared_shingles(
    sets: list[np.ndarray], num_rows: int, num_columns: int
) -> np.ndarray:
    """Return the intersection sizes between the first ``num_rows`` sets and the last ``num_columns`` sets.

    Shingles that occur in only one set are skipped, so the count for a set paired with itself is not meaningful.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_duplicate = np.r_[False, np.diff(shingles[order]) == 0]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((num_rows, num_columns), np.int64)
    for start in range(0, shingle_ids.max(initial=-1) + 1, _TILE_SHINGLES):
        tile = slice(*np.searchsorted(shingle_ids, [start, start + _TILE_SHINGLES]))
        incidence = np.zeros((len(sets), shingle_ids[tile][-1] - start + 1), np.float32)
        incidence[set_ids[tile], shingle_ids[tile] - start] = 1
        counts += (incidence[:num_rows] @ incidence[-num_columns:].T).astype(np.int64)
    return counts
