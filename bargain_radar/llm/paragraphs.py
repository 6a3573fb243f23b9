"""Executor-side paragraph extraction and MinHash banding for `repeats`.

There are two kinds of paragraph. A *line* paragraph is a line of at least `min_words` words. A
*floating* paragraph is any sliding window of `min_words` words, which catches passages that were
pasted into the middle of a line or span several short lines. Floating paragraphs must match
exactly to count as duplicates, so a single band with one MinHash value gives full recall. Adjacent
windows usually share the same MinHash value, so only about one in sixteen needs a row.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from bargain_radar.llm import arrays
from bargain_radar.llm.banding import Banding
from bargain_radar.llm.text import Words

SKETCH_SCHEMA = """struct<
    whole: array<struct<item: bigint, start: int, end: int>>,
    lines: array<struct<item: bigint, start: int, end: int, keys: array<bigint>>>,
    floating: array<struct<key: bigint, first: int>>>
"""
EVIDENCE_SCHEMA = """struct<
    lines: array<struct<item: bigint, elements: array<bigint>>>,
    floating: array<struct<item: bigint, start: int, end: int>>>
"""


@dataclass(frozen=True)
class DedupRule:
    """Criteria for duplicate paragraphs. Words are split on whitespace and lowercased.

    Two lines are duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is
    at least `similarity`. A pair exactly at the threshold is detected with probability `recall`,
    more similar pairs with higher probability, and identical pairs always.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("need 1 <= shingle_words <= min_words")
        if not (0.1 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("need 0.1 <= similarity <= 1 and 0 < recall < 1")


def sketch(rule: DedupRule, texts: pa.Array) -> pa.Array:
    """Return each text's LSH bucket keys, and its full-text hash if it has at least `min_words`."""
    paragraphs = _Paragraphs(Words.of(texts, keep_marks=True), rule)
    text_spans = paragraphs.long_enough(paragraphs.words.offsets)
    line_spans = paragraphs.lines
    banding = Banding.tuned(rule.similarity, rule.recall)
    keys = banding.keys(*paragraphs.shingles(*line_spans))
    key_lists = pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, banding.bands), keys.ravel()
    )
    run_starts, _, min_hashes = paragraphs.floating_runs()
    relative_starts = (
        run_starts - paragraphs.words.offsets[paragraphs.words.owners[run_starts]]
    )
    return arrays.build_struct_array(
        whole=paragraphs.per_text(text_spans[0], **paragraphs.describe(*text_spans)),
        lines=paragraphs.per_text(
            line_spans[0], **paragraphs.describe(*line_spans), keys=key_lists
        ),
        floating=paragraphs.per_text(
            run_starts, key=min_hashes, first=relative_starts.astype(np.int32)
        ),
    )


def evidence(
    rule: DedupRule, texts: pa.Array, items: pa.Array, firsts: pa.Array
) -> pa.Array:
    """Return the data needed to verify LSH bucket collisions.

    For each line whose hash is in `items`, returns its distinct shingles. For each floating run
    whose start position is in `firsts`, returns the full hash of every paragraph in the run.
    """
    paragraphs = _Paragraphs(Words.of(texts, keep_marks=True), rule)
    return arrays.build_struct_array(
        lines=_build_line_evidence(paragraphs, items),
        floating=_build_floating_evidence(paragraphs, firsts),
    )


def _build_line_evidence(paragraphs: "_Paragraphs", items: pa.Array) -> pa.Array:
    starts, ends = paragraphs.lines
    requested_hashes, request_offsets = arrays.unpack_lists(items)
    line_keys = paragraphs.hashes(starts, ends) + paragraphs.words.owners[starts]
    requested_keys = requested_hashes + arrays.offsets_to_segment_ids(request_offsets)
    matched_idx = np.sort(
        np.intersect1d(line_keys, requested_keys, return_indices=True)[1]
    )
    starts = starts[matched_idx]
    ends = ends[matched_idx]

    shingles, offsets = paragraphs.shingles(starts, ends)
    line_idx = arrays.offsets_to_segment_ids(offsets)
    shingles = shingles[np.lexsort((shingles, line_idx))].view(np.int64)
    is_first_occurrence = arrays.mark_run_starts(line_idx, shingles)
    shingle_sets = arrays.build_list_array(
        len(starts), line_idx[is_first_occurrence], shingles[is_first_occurrence]
    )
    return paragraphs.per_text(
        starts, item=paragraphs.hashes(starts, ends), elements=shingle_sets
    )


def _build_floating_evidence(paragraphs: "_Paragraphs", firsts: pa.Array) -> pa.Array:
    run_starts, run_lengths, _ = paragraphs.floating_runs()
    relative_starts, request_offsets = arrays.unpack_lists(firsts)
    requested_starts = (
        relative_starts
        + paragraphs.words.offsets[arrays.offsets_to_segment_ids(request_offsets)]
    )
    is_requested = np.isin(run_starts, requested_starts)
    starts = arrays.concat_ranges(run_starts[is_requested], run_lengths[is_requested])
    ends = starts + paragraphs.rule.min_words
    return paragraphs.per_text(starts, **paragraphs.describe(starts, ends))


@dataclass(frozen=True)
class _Paragraphs:
    """Paragraphs in a batch of texts, represented as [start, end) ranges of word positions."""

    words: Words
    rule: DedupRule

    def long_enough(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        has_min_words = np.diff(offsets) >= self.rule.min_words
        return offsets[:-1][has_min_words], offsets[1:][has_min_words]

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        return self.long_enough(self.words.line_offsets())

    def floating_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group consecutive floating paragraphs with the same MinHash value into runs.

        Returns each run's start position, paragraph count and MinHash value.
        """
        window_size = self.rule.min_words
        ngram_size = max(window_size * 2 // 5, 1)
        min_hashes = arrays.sliding_min(
            arrays.hash_ngrams(self.words.hashes, ngram_size),
            window_size - ngram_size + 1,
        )
        has_full_window = self.words.remaining() >= window_size
        offsets = arrays.find_run_offsets(
            min_hashes, has_full_window, self.words.owners
        )
        is_valid_run = has_full_window[offsets[:-1]]
        run_starts = offsets[:-1][is_valid_run]
        return (
            run_starts,
            np.diff(offsets)[is_valid_run],
            min_hashes[run_starts].view(np.int64),
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = ends - starts - self.rule.shingle_words + 1
        hashes = arrays.hash_ngrams(self.words.hashes, self.rule.shingle_words)
        return hashes[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(
            counts
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return arrays.hash_spans(self.words.hashes, starts, ends).view(np.int64)

    def describe(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        char_starts, char_ends = (
            bounds.astype(np.int32) for bounds in self.words.span_in_text(starts, ends)
        )
        return {
            "item": self.hashes(starts, ends),
            "start": char_starts,
            "end": char_ends,
        }

    def per_text(
        self, positions: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        text_idx = self.words.owners[positions]
        return arrays.build_list_array(
            len(self.words.offsets) - 1, text_idx, arrays.build_struct_array(**fields)
        )
