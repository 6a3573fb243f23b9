"""Character- and word-level array views of a text batch, with offsets into the original texts."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bargain_radar.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_spans,
)

SPACE = ord(" ")
_NEWLINE = ord("\n")

# Unicode has no uppercase letters or separators beyond its first two planes.
_CASED_CODE_POINTS = 0x20000
_ALL_CODE_POINTS = 0x110000


@cache
def _build_case_fold_table(keep_marks: bool) -> np.ndarray:
    """Build a lookup table mapping code points to lowercase and word separators to a space."""
    table = np.arange(_ALL_CODE_POINTS, dtype=np.uint32)
    cased = table[:_CASED_CODE_POINTS]
    characters = cased.view("U1")
    is_separator = (
        np.strings.isspace(characters)
        if keep_marks
        else ~np.strings.isalnum(characters)
    )
    uppercase = np.flatnonzero(np.strings.isupper(characters))
    cased[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    cased[is_separator] = SPACE
    return table


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and per-text offsets, with a newline after each text."""
    strings = texts.to_pylist()
    joined = "\n".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


@dataclass(frozen=True)
class Letters:
    """Lowercased texts with each run of non-alphanumeric characters collapsed to one space."""

    symbols: np.ndarray
    offsets: np.ndarray
    _sources: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Letters":
        code_points, text_starts = to_code_points(texts)
        folded = _build_case_fold_table(False).take(code_points)
        keep_mask = folded != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_indices = np.flatnonzero(keep_mask)
        offsets = np.searchsorted(source_indices, text_starts)
        return cls(folded.take(source_indices), offsets, source_indices, text_starts)

    def place_in_text(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map symbol `positions` to character offsets in the original texts at `text_ids`."""
        return self._sources[positions] - self._text_starts[text_ids]


@dataclass(frozen=True)
class Words:
    """Texts represented as 64-bit hashes of their lowercased words."""

    hashes: np.ndarray
    offsets: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _characters: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, keep_marks: bool) -> "Words":
        """Split on whitespace and, unless `keep_marks` is set, on punctuation and symbols."""
        code_points, text_starts = to_code_points(texts)
        folded = _build_case_fold_table(keep_marks).take(code_points)
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        offsets = np.searchsorted(starts, text_starts)
        hashes = hash_spans(folded, starts, ends)
        return cls(hashes, offsets, starts, ends, code_points, text_starts)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets of the lines that contain at least one word."""
        line_breaks = np.flatnonzero(self._characters == _NEWLINE)
        return np.unique(np.append(0, np.searchsorted(self._starts, line_breaks)))

    def outlines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's first and last character, in their original case, and its length."""
        first = self._characters[self._starts]
        last = self._characters[self._ends - 1]
        return first, last, self._ends - self._starts

    def span_in_text(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map word ranges [`start`, `end`) to character ranges in the original texts."""
        text_start = self._text_starts[
            np.searchsorted(self.offsets, start, "right") - 1
        ]
        return self._starts[start] - text_start, self._ends[end - 1] - text_start
