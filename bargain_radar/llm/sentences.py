"""Split texts into sentences of normalized words, reversing common word obfuscations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bargain_radar.llm import arrays
from bargain_radar.llm.text import split_words

MAX_SENTENCE_WORDS = 24
MAX_WORD_LETTERS = 32

_MIN_SPELLED_OUT_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences for a batch of texts.

    `words` holds indices into `vocabulary`, `offsets` marks the sentence boundaries in `words`, and
    `texts` holds the index of each sentence's source text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split on whitespace, lowercase, strip non-alphanumerics, and merge spelled-out words.

        Consecutive duplicate words are collapsed, and sentences over `MAX_SENTENCE_WORDS` are split.
        """
        tokens, text_offsets = split_words(texts.cast(pa.string()))
        encoded = pc.dictionary_encode(tokens)
        token_ids = encoded.indices.to_numpy()
        text_ids = arrays.offsets_to_segment_ids(text_offsets)
        ends_sentence = pc.match_substring_regex(encoded.dictionary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        starts_sentence = arrays.mark_run_starts(text_ids)
        starts_sentence[1:] |= ends_sentence[token_ids[:-1]]

        normalized = pc.dictionary_encode(_strip_punctuation(encoded.dictionary))
        words = normalized.indices.to_numpy()[token_ids]
        word_lengths = pc.utf8_length(normalized.dictionary).to_numpy()[words]
        non_empty = np.flatnonzero(word_lengths)
        vocabulary, words = _merge_spelled_out_words(
            normalized.dictionary,
            words[non_empty],
            word_lengths[non_empty] == 1,
            text_ids[non_empty],
        )
        sentence_ids = starts_sentence.cumsum()[non_empty]
        keep_mask = (words >= 0) & arrays.mark_run_starts(words, sentence_ids)
        offsets = _split_long_sentences(
            arrays.find_run_offsets(sentence_ids[keep_mask])
        )
        return cls(
            vocabulary,
            words[keep_mask],
            offsets,
            text_ids[non_empty[keep_mask][offsets[:-1]]],
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per vocabulary entry, over each sentence."""
        return np.add.reduceat(word_values[self.words], self.offsets[:-1])

    def peaks(self, word_values: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the highest-valued word in each sentence."""
        return self.words[arrays.segment_argmax(word_values[self.words], self.offsets)]

    def best(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued sentence for each text that has sentences."""
        return arrays.segment_argmax(
            sentence_values, arrays.find_run_offsets(self.texts)
        )

    def spell(self, sentence_ids: np.ndarray) -> pa.Array:
        """Decode the given sentences to strings for training, truncating long words."""
        lengths = np.diff(self.offsets)[sentence_ids]
        words = self.vocabulary.take(
            self.words[arrays.concat_ranges(self.offsets[sentence_ids], lengths)]
        )
        truncated = pc.utf8_slice_codeunits(words, 0, MAX_WORD_LETTERS)
        return pc.binary_join(
            pa.ListArray.from_arrays(arrays.lengths_to_offsets(lengths), truncated), " "
        )


def _strip_punctuation(tokens: pa.Array) -> pa.Array:
    trimmed = pc.ascii_rtrim(pc.utf8_lower(tokens), ".,")
    has_punctuation = pc.invert(pc.utf8_is_alnum(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(has_punctuation), r"[^\pL\pN]+", ""
    )
    return pc.replace_with_mask(trimmed, has_punctuation, cleaned)


def _merge_spelled_out_words(
    vocabulary: pa.Array, words: np.ndarray, is_letter: np.ndarray, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs of single letters into new words, setting all but each run's first slot to -1."""
    run_offsets = arrays.find_run_offsets(is_letter, text_ids)
    is_spelled_out = is_letter[run_offsets[:-1]] & (
        np.diff(run_offsets) >= _MIN_SPELLED_OUT_LETTERS
    )
    starts = run_offsets[:-1][is_spelled_out]
    lengths = np.diff(run_offsets)[is_spelled_out]
    positions = arrays.concat_ranges(starts, lengths)
    letters = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths), vocabulary.take(words[positions])
    )
    words[positions] = -1
    words[starts] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, pc.binary_join(letters, "")]), words


def _split_long_sentences(offsets: np.ndarray) -> np.ndarray:
    chunk_counts = -(-np.diff(offsets) // MAX_SENTENCE_WORDS)
    chunk_offsets = (
        arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        * MAX_SENTENCE_WORDS
    )
    return np.append(np.repeat(offsets[:-1], chunk_counts) + chunk_offsets, offsets[-1])
