"""Memoization of expensive per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Cache of per-word results, stored in Arrow arrays that use a fifth of the memory of a dict.

    Entries are never evicted: once `capacity_bytes` is reached, uncached words are recomputed on
    every call. Frequent words tend to appear early, so they are the ones that get cached.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], capacity_bytes: int = 32 << 20
    ):
        self._compute = compute_fn
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._results = compute_fn(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(words.cast(pa.string()))
        dictionary_idx = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dictionary_idx >= 0)
        result_idx = np.full(len(encoded.dictionary), -1)
        result_idx[dictionary_idx[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(result_idx < 0)
        result_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if (
            self._words.nbytes + new_words.nbytes + results.nbytes
            <= self._capacity_bytes
        ):
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_idx[encoded.indices.to_numpy()])
