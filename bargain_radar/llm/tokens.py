"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

Nearly all words in a corpus are repeats. If the tokenizer encodes each word independently, each
distinct word is encoded once and its ids are cached, which produces the same ids about ten times
as fast. Other tokenizers fall back to encoding whole texts.
"""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bargain_radar.llm.arrays import lengths_to_offsets, unpack_lists
from bargain_radar.llm.batches import iter_text_slices
from bargain_radar.llm.memo import WordCache
from bargain_radar.llm.text import split_words

END_OF_DOCUMENT = 1
ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXT_BYTES_PER_CHUNK = 7 * 1024 * 1024

# Latin-1 letters, which Unicode normalization never composes with one another.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = '.,;:!?")*#$%&'
_PROBE_TEXT = "The  Straße, été.\nIt's 12.5% (or so)...\t¿Qué tal?\r\nlowercase UPPER a,b 中文 end."


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents, defaulting to the word BPE in `$TOKENIZER_DIR`."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def ids_as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each id sequence as little-endian unsigned 32-bit integers."""
    data_buffer = pa.py_buffer(
        ids[offsets[0] : offsets[-1]].astype(ID_TYPE, copy=False)
    )
    byte_offsets = pa.array((offsets - offsets[0]) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], data_buffer]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Encoder:
    """Batch encoder producing the same ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        letters = filter(re.compile(_LETTER_PATTERN).match, map(chr, range(256)))
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in letters
        }
        self._ids_of = WordCache(self._encode_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self._is_word_wise = self._by_word(probe).equals(self._by_text(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return unpack_lists(
            self._by_word(texts) if self._is_word_wise else self._by_text(texts)
        )

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array([encode(text).ids for text in texts.to_pylist()], _ID_LIST_TYPE)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = split_words(texts)
        dict_encoded = pc.dictionary_encode(words)
        pieces = _split_trailing_punctuation(dict_encoded.dictionary)
        if self._spelling[ord("A")] == self._spelling[ord("a")]:
            pieces = pc.if_else(
                pc.utf8_is_alpha(pieces), pc.ascii_lower(pieces), pieces
            )
        ids, piece_offsets = unpack_lists(self._ids_of(pieces))
        ids_per_word = pa.ListArray.from_arrays(piece_offsets[::2], ids)
        ids, offsets = unpack_lists(ids_per_word.take(dict_encoded.indices))
        return pa.ListArray.from_arrays(offsets[word_offsets], ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing Latin-1 letter-only ones directly to the model as single pre-tokens."""
        is_alpha = pc.match_substring_regex(words, f"^{_LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        alpha_words = words.filter(is_alpha).to_pylist()
        normalized = (
            "\n".join(alpha_words)
            .translate(self._spelling)
            .split("\n")[: len(alpha_words)]
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        alpha_ids = pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))
        all_ids = pa.concat_arrays([alpha_ids, self._by_text(words.filter(~is_alpha))])
        input_order = (
            np.where(
                is_alpha, is_alpha.cumsum(), len(alpha_words) + (~is_alpha).cumsum()
            )
            - 1
        )
        return all_ids.take(input_order)

    def _as_model_input(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a prefix and the (possibly empty) punctuation after its last letter."""
    has_suffix = pc.match_substring_regex(words, f"{_LETTER_PATTERN}[{_PUNCTUATION}]+$")
    lengths = pc.binary_length(words)
    prefix_lengths = pc.if_else(
        has_suffix, pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)), lengths
    )
    offsets = lengths_to_offsets(
        np.column_stack((prefix_lengths, pc.subtract(lengths, prefix_lengths))).ravel()
    )
    data_buffer = words.buffers()[2] or pa.py_buffer(b"")
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer
    )


get_encoder = lru_cache(maxsize=1)(Encoder)


@dataclass(frozen=True)
class TokenizedDocuments:
    """Concatenated documents: document `i` has `lengths[i]` entries in `ids`, including its end id."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def tokenize_in_chunks(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    chunk_tokens: int,
) -> Iterator[TokenizedDocuments]:
    """Tokenize (`doc_id`, `text`) batches in order and yield chunks of whole documents.

    Each chunk has about `chunk_tokens` ids. The last has up to twice as many, to avoid a tiny chunk.
    """
    pending: list[TokenizedDocuments] = []

    def flush(count: int) -> TokenizedDocuments:
        parts, pending[:count] = pending[:count], []
        # Arrow would otherwise retain its unused memory while NumPy allocates the chunk.
        pa.default_memory_pool().release_unused()
        return TokenizedDocuments(
            pa.concat_arrays([part.doc_ids for part in parts]),
            np.concatenate([part.lengths for part in parts]),
            np.concatenate([part.ids for part in parts]),
        )

    for batch in batches:
        for rows in iter_text_slices(
            batch["text"], min(_TEXT_BYTES_PER_CHUNK, 3 * chunk_tokens)
        ):
            ids, offsets = get_encoder(tokenizer_json).encode(batch["text"][rows])
            doc_ids = pa.concat_arrays([batch["doc_id"][rows]])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            pending.append(
                TokenizedDocuments(doc_ids, np.diff(offsets) + 1, terminated_ids)
            )
            cumulative_tokens = np.cumsum([len(part.ids) for part in pending])
            if cumulative_tokens[-1] >= 2 * chunk_tokens:
                yield flush(np.searchsorted(cumulative_tokens, chunk_tokens) + 1)
    if pending:
        yield flush(len(pending))
