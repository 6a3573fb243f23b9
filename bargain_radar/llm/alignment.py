"""Vectorized banded edit-distance alignment of many patterns, each near a diagonal of a text.

A diagonal is a text position minus a pattern position. Only insertions and deletions move an
alignment to another diagonal, so an alignment with few edits stays within a narrow band.
"""

from bisect import bisect_left
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np

from bargain_radar.llm.arrays import chunk_by_weight

MAX_PATTERN_LENGTH = 1 << 18

_CELLS_PER_BATCH = 32_768

# Each DP cell packs three bit fields, so a single minimum ranks by fewest edits, then fewest
# unmatched pattern symbols, then latest start.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_INSERTION_COST = 1 << (2 * _FIELD_BITS)
_MISMATCH_COST = _INSERTION_COST + (1 << _FIELD_BITS)


@dataclass(frozen=True)
class Bands:
    """Each band's pattern and text offsets in the flat symbol arrays, and its diagonal range."""

    pattern_start: np.ndarray
    pattern_length: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray
    first_diagonal: np.ndarray
    width: np.ndarray

    def take(self, indices: np.ndarray) -> "Bands":
        return Bands(*(getattr(self, field.name)[indices] for field in fields(self)))


@dataclass(frozen=True)
class Alignments:
    """Each band's edit distance, number of matched pattern symbols, and aligned text span."""

    edits: np.ndarray
    matched: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(patterns: np.ndarray, texts: np.ndarray, bands: Bands) -> Alignments:
    """Find the text span in each band with the minimum edit distance to the full pattern.

    A pattern prefix or suffix that is missing entirely does not need to fit within the band.
    """
    results = np.zeros((4, len(bands.width)), np.int64)
    order = np.argsort(bands.pattern_length)
    width_buckets = np.frexp(bands.width[order])[1]
    for bucket in np.unique(width_buckets):
        indices = order[width_buckets == bucket]
        for batch in chunk_by_weight(bands.width[indices], _CELLS_PER_BATCH):
            results[:, indices[batch]] = _align_batch(
                patterns, texts, bands.take(indices[batch])
            )
    return Alignments(*results)


def _align_batch(
    patterns: np.ndarray, texts: np.ndarray, bands: Bands
) -> list[np.ndarray]:
    diagonals = np.arange(bands.width.max())
    is_in_band = diagonals < bands.width[:, None]
    start = (bands.text_start - bands.first_diagonal)[:, None]
    end = (bands.text_end - bands.first_diagonal)[:, None]
    rows = np.arange(len(start))
    cells = np.tile(_FIELD_MASK - diagonals, (len(rows), 1))
    best_cost = bands.pattern_length * _MISMATCH_COST + _FIELD_MASK
    best_end = np.zeros(len(rows), np.int64)
    for prefix_length in range(1, bands.pattern_length.max() + 1):
        text_pos = diagonals + (prefix_length - 1)
        pattern_symbols = patterns.take(
            bands.pattern_start + (prefix_length - 1), mode="clip"
        )
        text_symbols = texts.take(bands.first_diagonal[:, None] + text_pos, mode="clip")
        is_match = (
            (text_symbols == pattern_symbols[:, None])
            & is_in_band
            & (start <= text_pos)
            & (text_pos < end)
        )
        deletion_costs = cells[:, 1:] + _MISMATCH_COST
        cells = np.where(is_match, cells, cells + _MISMATCH_COST)
        np.minimum(cells[:, :-1], deletion_costs, out=cells[:, :-1])
        np.minimum(
            cells,
            prefix_length * _MISMATCH_COST + _FIELD_MASK - (text_pos + 1),
            out=cells,
        )
        cells = (
            np.minimum.accumulate(cells - diagonals * _INSERTION_COST, axis=1)
            + diagonals * _INSERTION_COST
        )

        best_diagonal = (cells >> _FIELD_BITS).argmin(axis=1)
        suffix_length = bands.pattern_length - prefix_length
        candidate_cost = cells[rows, best_diagonal] + suffix_length * _MISMATCH_COST
        is_better = (suffix_length >= 0) & (
            candidate_cost >> _FIELD_BITS < best_cost >> _FIELD_BITS
        )
        best_cost = np.where(is_better, candidate_cost, best_cost)
        best_end = np.where(is_better, best_diagonal + prefix_length, best_end)
    return [
        best_cost // _INSERTION_COST,
        bands.pattern_length - (best_cost >> _FIELD_BITS & _FIELD_MASK),
        bands.first_diagonal + _FIELD_MASK - (best_cost & _FIELD_MASK),
        bands.first_diagonal + best_end,
    ]


def select_best_alignments(
    alignments: Alignments, candidates: np.ndarray, rivals: np.ndarray
) -> np.ndarray:
    """Greedily select the best non-overlapping `candidates` per group, with `rivals` as group key.

    Alignments are ranked by matched symbols minus edits, with ties broken by their order in
    `candidates`. Returns the selected indices in text order.
    """
    spans_by_group: dict[int, list[tuple[int, int, int]]] = {}
    for row in candidates[
        np.argsort((alignments.edits - alignments.matched)[candidates], kind="stable")
    ]:
        spans = spans_by_group.setdefault(rivals[row], [])
        insert_pos = bisect_left(spans, (alignments.end[row],))
        if not insert_pos or spans[insert_pos - 1][1] <= alignments.start[row]:
            spans.insert(insert_pos, (alignments.start[row], alignments.end[row], row))
    return np.array(
        [row for _, _, row in sorted(chain(*spans_by_group.values()))], np.intp
    )
