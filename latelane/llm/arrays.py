"""NumPy idioms that tasks share: ragged arrays, 64-bit keys and small graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
# The golden ratio as an odd 64-bit fraction.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each part, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each of the consecutive parts that cover `values`; 0 for an empty part."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def iter_slices(total: int, size: int) -> Iterator[slice]:
    """Consecutive slices of at most `size` items, and at least one, that cover `total` items."""
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, total, size))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The parts of `values` as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys one to one."""
    keys = keys.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(multiplier)
    return keys ^ (keys >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for each ordered pair of keys."""
    return mix_hash(
        first.astype(np.uint64, copy=False) * np.uint64(GOLDEN_RATIO_64)
        + second.astype(np.uint64, copy=False)
    )


class KeyIndex:
    """Finds 64-bit keys among given ones. A bitmap turns most absent keys away before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        bits = min(len(keys).bit_length() + 5, 26)
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(1 << bits, bool)
        self._taken[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(GOLDEN_RATIO_64)) >> self._shift).view(np.int64)

    def matches(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in `wanted` and in the indexed keys of all equal pairs."""
        likely = np.flatnonzero(self._taken[self._slots(wanted)])
        first = np.searchsorted(self._keys, wanted[likely])
        counts = np.searchsorted(self._keys, wanted[likely], "right") - first
        return np.repeat(likely, counts), self._order[concat_ranges(first, counts)]


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect the same nodes: each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))
