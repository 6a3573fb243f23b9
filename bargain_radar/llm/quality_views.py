"""Feature extraction for the two document views used by the quality classifiers.

The content view captures vocabulary and word shapes, but not document size or layout. The page view
captures crawl metadata and page statistics, but not the words themselves. Both are quantized to
byte vectors for compact storage.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from bargain_radar.llm import arrays
from bargain_radar.llm.text import Words

VIEWS = ("content", "page")
VIEWS_SCHEMA = "struct<content: binary, page: binary>"

_WORD_BINS = 256
_SHAPE_BINS = 128
_METADATA_BINS = 64
_LENGTH_BIN_EDGES = np.array([1, 3, 6, 12, 24])
_STEPS_PER_DOUBLING = 16


def both_views(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    words = Words.of(texts, keep_marks=True)
    views = (
        _extract_content_features(words),
        _extract_page_features(texts, words, metadata),
    )
    packed = (
        pa.array(map(bytes, view.astype(np.uint8)), pa.binary()) for view in views
    )
    return arrays.build_struct_array(**dict(zip(VIEWS, packed)))


def unpack_features(view: str, packed: pa.Array) -> np.ndarray:
    """Decode a view's packed bytes into the feature matrix for its linear model."""
    values = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(
        len(packed), -1
    )
    values = values.astype(np.float32)
    if view == "content":
        return values / 255
    # Both extremes of a statistic can indicate low quality, so expand each into overlapping ramps
    # (a piecewise-linear encoding).
    log_stats = values[:, _METADATA_BINS:, None] / _STEPS_PER_DOUBLING
    ramps = np.clip(log_stats - np.arange(0, 16, 0.5, np.float32), 0, 1)
    return np.hstack((values[:, :_METADATA_BINS] / 4, ramps.reshape(len(packed), -1)))


def _extract_content_features(words: Words) -> np.ndarray:
    """Return the square roots of hashed word and word-shape frequencies, scaled to 0-255."""
    first_chars, last_chars, lengths = words.outlines()
    repeats_previous = ~arrays.mark_run_starts(words.hashes, words.owners)
    shapes = (
        _classify_characters(first_chars) * 5 + _classify_characters(last_chars)
    ) * 2 + repeats_previous
    shapes = shapes * 6 + np.searchsorted(_LENGTH_BIN_EDGES, lengths)
    word_counts = np.diff(words.offsets)

    def compute_sqrt_frequencies(hashes: np.ndarray, num_bins: int) -> np.ndarray:
        flat_idx = words.owners * num_bins + (hashes % num_bins).view(np.int64)
        counts = np.bincount(flat_idx, minlength=len(word_counts) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(counts / np.maximum(word_counts, 1)[:, None])

    shape_features = compute_sqrt_frequencies(arrays.mix64(shapes), _SHAPE_BINS)
    return 255 * np.hstack(
        (compute_sqrt_frequencies(words.hashes, _WORD_BINS), shape_features)
    )


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Map code points to classes: 0 uppercase, 1 other letter, 2 digit, 3 one of `.,;:`, 4 other."""
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    predicates = (np.strings.isupper, np.strings.isalpha, np.strings.isdigit)
    class_masks = [
        *(predicate(alphabet) for predicate in predicates),
        np.isin(alphabet, list(".,;:")),
    ]
    return np.select(class_masks, range(4), 4)[code_points]


def _extract_page_features(
    texts: pa.Array, words: Words, metadata: tuple[pa.Array, ...]
) -> np.ndarray:
    """Return indicator features for hashed metadata values, and log-scaled page statistics."""
    indicators = np.zeros((len(texts), _METADATA_BINS))
    for seed, column in enumerate(metadata):
        for row, value in enumerate(column.to_pylist()):
            if value is not None:
                indicators[row, zlib.crc32(value, seed) % _METADATA_BINS] = 1

    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(text)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    byte_sizes = pc.binary_length(texts).to_numpy()
    word_counts = np.diff(words.offsets)
    line_counts = np.diff(np.searchsorted(words.line_offsets(), words.offsets))
    char_counts = pc.utf8_length(texts).to_numpy()
    log_stats = np.column_stack(
        (
            np.log2(1 + byte_sizes) / 2,
            np.log2(1 + line_counts),
            np.log2(1 + word_counts / np.maximum(line_counts, 1)),
            3 * np.log2(1 + char_counts / np.maximum(word_counts, 1)),
            3 * np.log2(1 + byte_sizes / compressed_sizes),
        )
    )
    return np.hstack((indicators, np.minimum(_STEPS_PER_DOUBLING * log_stats, 255)))
