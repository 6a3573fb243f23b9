"""Gap-weighted subsequence kernel on words, and its Nyström approximation.

Each word is represented by its length-3 character subsequences, including start and end markers.
A subsequence has weight `DECAY` to the power of its gap count, so "id-iot" and "idxiot" still
share most of their weight with "idiot". Subsequences with more than `MAX_GAPS` gaps have negligible
weight and are pruned, which makes the cost linear in word length.
"""

from collections.abc import Iterator
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bargain_radar.llm import arrays
from bargain_radar.llm.text import to_code_points

DECAY = 0.5
MAX_GAPS = 3

# Exponent applied to the cosine similarity, so words that only share a syllable score near zero.
KERNEL_DEGREE = 3

_WORDS_PER_CHUNK = 512
_GAP_BITS, _KEY_BITS = 2, 44


class Landmarks:
    """Landmark words used to represent any other word by its kernel similarity to them."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        landmark_ids, keys, weights = _subsequence_vectors(words)
        self._index = arrays.InvertedIndex(keys)
        self._landmarks = landmark_ids
        self._weights = weights

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix: 1 for identical words, 0 for no overlap."""
        return np.concatenate(list(self._kernel_blocks(words)))

    def project(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ coefficients` in bounded memory with batch-invariant rounding."""
        weights = coefficients.astype(np.float32)
        blocks = self._kernel_blocks(words)
        return np.concatenate([(block * weights).sum(axis=1) for block in blocks])

    def _kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        n_cols = len(self.words)
        for start in range(0, max(len(words), 1), _WORDS_PER_CHUNK):
            chunk = words[start : start + _WORDS_PER_CHUNK]
            rows, keys, weights = _subsequence_vectors(chunk)
            query_idx, match_idx = self._index.look_up(keys)
            flat_idx = (rows * n_cols)[query_idx] + self._landmarks[match_idx]
            cosines = np.bincount(
                flat_idx,
                weights[query_idx] * self._weights[match_idx],
                len(chunk) * n_cols,
            )
            yield prod([cosines.astype(np.float32)] * KERNEL_DEGREE).reshape(
                len(chunk), n_cols
            )

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel rows to vectors whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def _subsequence_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as sparse unit vectors in COO form: (word index, subsequence hash, weight)."""
    code_points, offsets = to_code_points(pc.binary_join_element_wise("", words, " "))
    word_ids = arrays.offsets_to_segment_ids(offsets).astype(np.uint64)
    first, second, third = (
        arrays.mix64(code_points + (position << 21)) for position in (1, 2, 3)
    )
    entries = []
    for gap1, gap2 in product(range(MAX_GAPS + 1), repeat=2):
        if (gaps := gap1 + gap2) <= MAX_GAPS:
            starts = np.flatnonzero(word_ids[: -gaps - 2] == word_ids[gaps + 2 :])
            keys = (
                first[starts] + second[starts + gap1 + 1] + third[starts + gaps + 2]
            ) >> (64 - _KEY_BITS)
            entries.append(((word_ids[starts] << _KEY_BITS | keys) << _GAP_BITS) | gaps)
    entries = np.sort(np.concatenate(entries))
    is_run_start = arrays.mark_run_starts(entries >> _GAP_BITS)
    decays = DECAY ** np.arange(MAX_GAPS + 1)
    weights = np.bincount(
        is_run_start.cumsum() - 1, decays[entries & (2**_GAP_BITS - 1)]
    )
    unique_entries = entries[is_run_start] >> _GAP_BITS
    rows = (unique_entries >> _KEY_BITS).astype(np.intp)
    norms = np.sqrt(np.bincount(rows, weights**2))
    return rows, unique_entries << (64 - _KEY_BITS), weights / norms[rows]
