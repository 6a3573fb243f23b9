"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing: the minimum hash in each sliding window of word shingles
is added to an inverted index. Every shingle of a document is looked up, so any run of six words
shared with a template is guaranteed to produce a hit. Hits on nearby diagonals form a candidate,
and a banded word-level alignment determines the template coverage and the match location.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from bargain_radar.llm import arrays
from bargain_radar.llm.alignment import (
    MAX_PATTERN_LENGTH,
    Bands,
    align,
    select_best_alignments,
)
from bargain_radar.llm.batches import doc_id, apply_text_udf, repartition_small_corpus
from bargain_radar.llm.license_templates import (
    LicenseTemplate,
    build_standard_templates,
)
from bargain_radar.llm.text import Words

SHINGLE_WORDS = 3
WINNOWING_WINDOW = 4
MAX_TEMPLATE_WORDS = 2_000_000

# Templates shorter than this must match exactly, since changing one word can change the license.
NOTICE_WORDS = 16

_STRIDE_WORDS = 16
_MATCHES_SCHEMA = """array<struct<
    license: string, coverage: double, matched_words: bigint, start: bigint, end: bigint>>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return each row's `doc_id` and license `matches`, in text order.

    Matching ignores case, punctuation and whitespace. Each match contains the `license`, the number
    of `matched_words`, the fraction of the template matched (`coverage`), and the character range
    [`start`, `end`) in the document. Among overlapping matches, the one with the highest matched
    word count minus edits is kept, with ties going to the earlier template. Null and empty texts
    have no matches. Rows are scanned independently, including duplicates and rows with a null id.

    No shuffle is required. The templates, limited to `MAX_TEMPLATE_WORDS` in total, are broadcast.
    """
    spark = docs.sparkSession
    templates = build_standard_templates() if templates is None else templates
    index = spark.sparkContext.broadcast(TemplateIndex(templates, min_coverage))
    matches = apply_text_udf(
        spark, lambda texts: index.value.search(texts), _MATCHES_SCHEMA
    )
    return repartition_small_corpus(docs.select(doc_id(), "text")).select(
        "doc_id", matches.alias("matches")
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window.

    A sequence shorter than `window_size` is treated as a single window.
    """
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class TemplateIndex:
    """Inverted index of winnowed license template fingerprints."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        words = Words.of(
            pa.array([text for _, text in templates], pa.string()), keep_marks=False
        )
        self._licenses = pa.array([name for name, _ in templates], pa.string())
        self._words = words.hashes
        self._starts = words.offsets[:-1]
        self._lengths = lengths = np.diff(words.offsets)
        if (
            len(words.hashes) > MAX_TEMPLATE_WORDS
            or (lengths > MAX_PATTERN_LENGTH).any()
        ):
            raise ValueError("the templates are too long to be sent to every executor")
        if (lengths < SHINGLE_WORDS).any() or not 0 < min_coverage <= 1:
            raise ValueError(
                f"need {SHINGLE_WORDS} words per template and 0 < min_coverage <= 1"
            )
        self._needed = np.where(
            lengths < NOTICE_WORDS, lengths, np.ceil(min_coverage * lengths)
        )

        shingles = arrays.hash_ngrams(words.hashes, SHINGLE_WORDS)
        positions_by_template = [
            start
            + winnow(
                shingles[start : start + length - SHINGLE_WORDS + 1], WINNOWING_WINDOW
            )
            for start, length in zip(self._starts, lengths)
        ]
        positions = np.concatenate([np.arange(0), *positions_by_template])
        self._index = arrays.InvertedIndex(shingles[positions])
        self._templates = words.owners[positions]
        self._positions = positions - self._starts[self._templates]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        words = Words.of(texts, keep_marks=False)
        template_idx, text_idx, bands = self._candidates(words)
        alignments = align(self._words, words.hashes, bands)
        edits_allowed = (alignments.edits == 0) | (bands.pattern_length >= NOTICE_WORDS)
        valid_idx = np.flatnonzero(
            (alignments.matched >= self._needed[template_idx]) & edits_allowed
        )
        best_idx = select_best_alignments(alignments, valid_idx, rivals=text_idx)
        start, end = words.span_in_text(
            alignments.start[best_idx], alignments.end[best_idx]
        )
        matches = arrays.build_struct_array(
            license=self._licenses.take(template_idx[best_idx]),
            coverage=alignments.matched[best_idx] / bands.pattern_length[best_idx],
            matched_words=alignments.matched[best_idx],
            start=start,
            end=end,
        )
        return arrays.build_list_array(len(texts), text_idx[best_idx], matches)

    def _candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray, Bands]:
        """Build an alignment band for each (template, text, diagonal bucket) with an index hit."""
        hit_positions, entry_idx = self._index.look_up(
            arrays.hash_ngrams(words.hashes, SHINGLE_WORDS)
        )
        text_idx = np.searchsorted(words.offsets, hit_positions, "right") - 1
        bucket = (
            hit_positions - words.offsets[text_idx] - self._positions[entry_idx]
        ) // _STRIDE_WORDS
        template_idx, text_idx, bucket = np.unique(
            (self._templates[entry_idx], text_idx, bucket), axis=1
        )
        margin = np.maximum(self._lengths[template_idx] // 4, _STRIDE_WORDS)
        bands = Bands(
            pattern_start=self._starts[template_idx],
            pattern_length=self._lengths[template_idx],
            text_start=words.offsets[text_idx],
            text_end=words.offsets[text_idx + 1],
            first_diagonal=words.offsets[text_idx] + bucket * _STRIDE_WORDS - margin,
            width=_STRIDE_WORDS + 2 * margin,
        )
        return template_idx, text_idx, bands
