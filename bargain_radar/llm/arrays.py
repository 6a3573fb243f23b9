"""Vectorized NumPy helpers for batches of variable-length sequences.

Sequences are stored as segments of one flat array. As in Arrow list arrays, `offsets` holds the
start of each segment, followed by the end of the last one.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The odd 64-bit constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of each segment's first maximum. Segments must be non-empty."""
    segment_max = np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[np.searchsorted(max_indices, offsets[:-1])]


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`.

    An element that exceeds the limit gets its own slice.
    """
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of length `size` starting at each position, zero-padding the end."""
    padded = np.concatenate(
        (symbols.astype(np.uint64, copy=False), np.zeros(size, np.uint64))
    )
    hashes, window_size = padded, 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-window_size] * pow(GOLDEN_RATIO_64, window_size, 1 << 64)
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[window_size:]
            window_size += 1
    return mix64(hashes[: len(symbols)])


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(GOLDEN_RATIO_64), count))


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of each span from differences of prefix sums."""
    powers = _hash_base_powers(1 << max(len(symbols).bit_length(), 20))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers[: len(symbols)] * symbols, out=prefix_sums[1:])
    aligned_hashes = (prefix_sums[ends] - prefix_sums[starts]) * powers[
        len(symbols) - starts
    ]
    return mix64(aligned_hashes * pow(GOLDEN_RATIO_64, -len(symbols), 1 << 64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values starting at each position, truncated at the end."""
    minima, window_size = values.copy(), 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return minima


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest that maps each node to its component's smallest node."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


class InvertedIndex:
    """Maps 64-bit hash keys to the indices of the entries with that key."""

    def __init__(self, keys: np.ndarray) -> None:
        self._entries = np.argsort(keys, kind="stable")
        self._keys = keys[self._entries]
        slot_bits = min(len(keys).bit_length() + 4, 23)
        self._shift = 64 - slot_bits
        counts = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << slot_bits
        )
        self._is_used = counts > 0
        self._offsets = lengths_to_offsets(counts).astype(np.int32)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as (indices into `keys`, entry indices), in the order of `keys`."""
        slots = (keys >> self._shift).view(np.int64)
        query_indices = np.flatnonzero(self._is_used.take(slots))
        slots = slots[query_indices]
        starts = self._offsets.take(slots)
        counts = self._offsets[1:].take(slots) - starts
        query_indices = np.repeat(query_indices, counts)
        candidates = concat_ranges(starts, counts)
        is_match = self._keys.take(candidates) == keys.take(query_indices)
        return query_indices[is_match], self._entries.take(candidates[is_match])


def build_list_array(
    count: int, parent_indices: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into `count` Arrow lists by `parent_indices`, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of numeric Arrow lists. Null lists count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
