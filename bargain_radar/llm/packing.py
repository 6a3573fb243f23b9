"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.llm import arrays
from bargain_radar.llm.batches import (
    doc_id,
    map_batches,
    repartition_small_corpus,
    sanitize_text,
)
from bargain_radar.llm.tokens import (
    END_OF_DOCUMENT,
    ID_TYPE,
    TokenizedDocuments,
    ids_as_binary,
    broadcast_tokenizer,
    tokenize_in_chunks,
)

_WINDOWS_SCHEMA = """
    n_tokens bigint,
    pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>,
    token_ids binary
"""


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    pool_tokens: int = 2_000_000,
    max_padding: float = 0.015,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into windows of `capacity` tokens.

    Returns one row per window: a unique `sequence_id`, `n_tokens`, `token_ids` as little-endian
    unsigned 32-bit integers, and its `pieces` in order. Each piece is a slice of `length` tokens
    beginning at `start` in a document of `doc_tokens` tokens, placed at `offset` in the window.

    Each task packs its own input in pools of about `pool_tokens`, so no shuffle is required, but
    which documents share a window depends on the input partitioning. A document longer than a
    window is split into full windows and a remainder. Other documents are split only if the pool's
    padding would otherwise exceed the `max_padding` fraction plus one window.

    A null or empty text produces only `end_id`. Every row is packed, including duplicates and rows
    with a null `doc_id`. Pieces of equal length are processed in input order. Empty input produces
    no windows.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError("need capacity >= 1 and 0 <= max_padding < 1")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in tokenize_in_chunks(batches, tokenizer.value, end_id, pool_tokens):
            yield _pack_pool(pool, capacity, max_padding)

    windows = map_batches(
        repartition_small_corpus(docs.select(doc_id(), sanitize_text().alias("text"))),
        pack_batches,
        _WINDOWS_SCHEMA,
    )
    return windows.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def pad_windows(windows: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """Right-pad `token_ids` to `capacity`, except in windows whose length is a power of two."""
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_bytes = (padded_length * ID_TYPE.itemsize).cast("int")
    return windows.withColumn("token_ids", F.rpad("token_ids", padded_bytes, padding))


def bin_pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into a small number of balanced windows and return each window's item indices.

    Sizes must be between 1 and `capacity`. Items are first balanced across the minimum number of
    windows for their total size, then across one more if any window overflows. If that also
    overflows, the windows that fit in the first attempt are kept and the remaining items are
    repacked, so windows are added only where needed.
    """
    windows, pending = [], list(range(len(sizes)))
    while pending:
        pending_sizes = [sizes[item] for item in pending]
        min_windows = -(-sum(pending_sizes) // capacity)
        subsets = partition_balanced(pending_sizes, min_windows)
        if max(subsets)[0] > capacity:
            retry_subsets = partition_balanced(pending_sizes, min_windows + 1)
            subsets = retry_subsets if max(retry_subsets)[0] <= capacity else subsets
        assignments = [
            (load, [pending[member] for member in members]) for load, members in subsets
        ]
        windows += [items for load, items in assignments if load <= capacity]
        pending = [
            item for load, items in assignments if load > capacity for item in items
        ]
    return windows


def partition_balanced(
    sizes: Sequence[int], max_subsets: int
) -> list[tuple[int, list[int]]]:
    """Split items into at most `max_subsets` (load, indices) subsets by largest differencing.

    Each item starts in its own partition. The two partitions with the largest difference between
    their maximum and minimum loads are merged repeatedly, pairing the heaviest subset of one with
    the lightest of the other so that the imbalances cancel. Each partition is a heap of only its
    non-empty subsets, so the cost of a merge scales with the size of the smaller partition.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        lightest_subsets = [
            (0, []) for _ in range(min(max_subsets - len(larger), len(smaller)))
        ]
        while len(lightest_subsets) < len(smaller):
            lightest_subsets.append(heapq.heappop(larger))
        for (load, items), (other_load, other_items) in zip(
            lightest_subsets, sorted(smaller, reverse=True)
        ):
            items += other_items
            heapq.heappush(larger, (load + other_load, items))
            max_load = max(max_load, other_max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == max_subsets else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, larger))
    return partitions[0][-1] if partitions else []


def _plan_pieces(doc_lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Split documents into pieces and assign each piece to a window.

    Returns one column per piece, with rows for window index, document index, start and length.
    """
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)

    window_idx = np.cumsum(lengths == capacity) - 1
    partial_idx = np.flatnonzero(lengths < capacity)
    packed_windows = bin_pack_windows(lengths[partial_idx].tolist(), capacity)
    for window_id, items in enumerate(packed_windows, len(lengths) - len(partial_idx)):
        window_idx[partial_idx[items]] = window_id
    return np.array((window_idx, doc_idx, starts, lengths))


def _compact_windows(pieces: np.ndarray, capacity: int, max_windows: int) -> np.ndarray:
    """Keep the `max_windows` fullest windows and split the other pieces across the largest gaps."""
    loads = np.bincount(pieces[0], pieces[3]).astype(np.int64)
    windows_by_load = np.argsort(loads, kind="stable")
    dropped_windows = windows_by_load[:-max_windows]
    kept_windows = windows_by_load[-max_windows:]
    is_moved = np.isin(pieces[0], dropped_windows)
    _, doc_idx, starts, lengths = pieces[:, is_moved]

    piece_offsets = arrays.lengths_to_offsets(lengths)
    gap_offsets = arrays.lengths_to_offsets(capacity - loads[kept_windows])
    split_points = np.union1d(
        piece_offsets, gap_offsets[gap_offsets < piece_offsets[-1]]
    )
    piece_idx = np.searchsorted(piece_offsets, split_points[:-1], "right") - 1
    target_windows = kept_windows[
        np.searchsorted(gap_offsets, split_points[:-1], "right") - 1
    ]
    fragments = (
        target_windows,
        doc_idx[piece_idx],
        starts[piece_idx] + split_points[:-1] - piece_offsets[piece_idx],
        np.diff(split_points),
    )
    return np.hstack((pieces[:, ~is_moved], fragments))


def _pack_pool(
    pool: TokenizedDocuments, capacity: int, max_padding: float
) -> pa.RecordBatch:
    max_windows = math.ceil(len(pool.ids) / capacity / (1 - max_padding))
    assignments = _compact_windows(
        _plan_pieces(pool.lengths, capacity), capacity, max_windows
    )
    window_ids, doc_idx, starts, lengths = assignments[
        :, np.argsort(assignments[0], kind="stable")
    ]

    piece_offsets = arrays.find_run_offsets(window_ids)
    window_idx = arrays.offsets_to_segment_ids(piece_offsets)
    token_offsets = arrays.lengths_to_offsets(lengths)
    window_offsets = token_offsets[piece_offsets]
    pieces = arrays.build_struct_array(
        doc_id=pool.doc_ids.take(doc_idx),
        start=starts,
        length=lengths,
        doc_tokens=pool.lengths[doc_idx],
        offset=token_offsets[:-1] - window_offsets[window_idx],
    )
    source_starts = arrays.lengths_to_offsets(pool.lengths)[doc_idx] + starts
    token_ids = np.concatenate(
        [
            pool.ids[start:end]
            for start, end in zip(source_starts, source_starts + lengths)
        ]
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(window_offsets),
            "pieces": arrays.build_list_array(
                len(piece_offsets) - 1, window_idx, pieces
            ),
            "token_ids": ids_as_binary(token_ids, window_offsets),
        }
    )
