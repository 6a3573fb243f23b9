"""Detect benchmark contamination using approximate string matching with a q-gram filter.

By the q-gram lemma, a passage of `m` characters that matches with at most `k` edits shares at least
`m + 1 - q * (k + 1)` of its q-grams with the match, all within `k + 1` adjacent diagonals. Shared
q-grams are counted in overlapping bands of that width, one starting at each hit, and only bands
that reach the threshold are aligned. The filter therefore has no false negatives.

The benchmark is broadcast in blocks of bounded size, so q-grams are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.llm import arrays
from bargain_radar.llm.alignment import Bands, align, select_best_alignments
from bargain_radar.llm.batches import (
    get_quoted_columns,
    doc_id,
    apply_text_udf,
    repartition_small_corpus,
    sanitize_text,
)
from bargain_radar.llm.text import Letters
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.sources.scratch import materialize

_LEAKS_SCHEMA = """array<struct<
    item_id: bigint, passage: bigint, passages: bigint, start: bigint, end: bigint, edits: bigint>>
"""
_MAX_QGRAM_SIZE = 8
_CHARS_PER_BATCH = 64 * 1024
_BAND_BITS = 32


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Matching ignores case, punctuation and whitespace.

    Each item is split into equal passages of at least `passage_chars` so that excerpts are also
    detected. A passage leaks if it occurs with at most `edit_percent` edits per 100 characters. If
    a whole item matches, at least one of its passages does too. Items shorter than `min_chars` are
    skipped because they are too short to indicate contamination.
    """

    edit_percent: int = 10
    passage_chars: int = 100
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50 and 1 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "need 0 <= edit_percent < 50 and 1 <= min_chars <= passage_chars"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return each row's `doc_id` and its `leaks` of the (`item_id`, `text`) rows in `benchmark`.

    Each leak has the `item_id`, the `passage` index, the item's number of `passages`, the number of
    `edits`, and the character range [`start`, `end`) in the document. Among overlapping matches of
    a passage, the best is kept, with ties broken by earliest position. Null and empty texts never
    match, on either side. Results depend only on the text, even for duplicate rows or null ids.
    About `block_chars` characters of the benchmark are collected and indexed at a time.
    """
    texts = repartition_small_corpus(docs.select(doc_id(), "text"))
    return _with_leaks(texts, benchmark, rule, block_chars).select(
        "row.doc_id", "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks."""
    annotated_df = _with_leaks(docs, benchmark, rule, block_chars)
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> DataFrame:
    """Return each input row as a `row` struct, along with its sorted `leaks`."""
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    blocks = map(spark.sparkContext.broadcast, _iter_item_blocks(items, block_chars))
    leak_columns = [
        apply_text_udf(spark, _LazyBlockIndex(block, rule), _LEAKS_SCHEMA)
        for block in blocks
    ]
    row = F.struct(*get_quoted_columns(docs)).alias("row")
    if len(leak_columns) == 1:
        return docs.select(row, F.sort_array(leak_columns[0]).alias("leaks"))

    # Scan the documents once per block so that no task holds more than one block in memory.
    digest = F.md5(sanitize_text()).alias("digest")
    block_dfs = (
        docs.select(digest, F.explode(column).alias("leak")) for column in leak_columns
    )
    by_digest = reduce(DataFrame.union, block_dfs).groupBy("digest")
    leaks_df = materialize(
        by_digest.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    annotated_df = lookup_join(
        docs.select(row, doc_id(), digest), leaks_df, ["digest"], ["doc_id"], "left"
    )
    return annotated_df.select("row", F.coalesce("leaks", F.array()).alias("leaks"))


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    block, num_chars = [], 0
    for item_id, text in items.toLocalIterator():
        if block and num_chars + len(text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    yield block


@dataclass
class _LazyBlockIndex:
    """Builds a block's index on first use and caches it for the lifetime of the task."""

    block: Broadcast
    rule: LeakRule

    @cached_property
    def _index(self) -> "PassageIndex":
        return PassageIndex(self.block.value, self.rule)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._index.search(texts)


class PassageIndex:
    """A q-gram index over the passages of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], rule: LeakRule) -> None:
        letters = Letters.of(pa.array([text for _, text in items], pa.string()))
        lengths = np.diff(letters.offsets) - 1
        counts = np.maximum(lengths // rule.passage_chars, lengths >= rule.min_chars)
        item_idx = np.repeat(np.arange(len(items)), counts)
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64()).take(
            item_idx
        )
        self._numbers = arrays.concat_ranges(np.zeros_like(counts), counts)
        self._counts = counts[item_idx]
        start, end = (
            lengths[item_idx] * (self._numbers + step) // self._counts
            for step in (0, 1)
        )

        self._symbols = letters.symbols
        self._starts = letters.offsets[item_idx] + start
        self._lengths = end - start
        self._budgets = self._lengths * rule.edit_percent // 100
        q_sizes = np.minimum(self._lengths // (self._budgets + 1), _MAX_QGRAM_SIZE)
        self._needed = self._lengths + 1 - q_sizes * (self._budgets + 1)
        self._stride_bits = int(self._budgets.max(initial=0)).bit_length()
        self._indexes = {
            int(q): self._index(np.flatnonzero(q_sizes == q), q) for q in set(q_sizes)
        }

    def _index(
        self, passages: np.ndarray, q: int
    ) -> tuple[arrays.InvertedIndex, np.ndarray]:
        """Build an inverted index of the q-grams in `passages`, with a base value per entry.

        Adding a text position to a base value gives a packed (passage, diagonal) pair.
        """
        counts = self._lengths[passages] - q + 1
        passage_idx = np.repeat(passages, counts)
        positions = arrays.concat_ranges(np.zeros_like(counts), counts)
        keys = _hash_qgrams(self._symbols, q)[self._starts[passage_idx] + positions]
        passage_base = (2 * passage_idx + 1) << (_BAND_BITS + self._stride_bits - 1)
        return arrays.InvertedIndex(keys), passage_base - positions

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        letters = Letters.of(texts)
        passage_idx, text_idx, bands = self._bands(letters)
        alignments = align(self._symbols, letters.symbols, bands)
        within_budget = np.flatnonzero(alignments.edits <= self._budgets[passage_idx])
        best_idx = select_best_alignments(alignments, within_budget, rivals=passage_idx)
        passage_idx = passage_idx[best_idx]
        text_idx = text_idx[best_idx]
        leaks = arrays.build_struct_array(
            item_id=self._item_ids.take(passage_idx),
            passage=self._numbers[passage_idx],
            passages=self._counts[passage_idx],
            start=letters.place_in_text(text_idx, alignments.start[best_idx]),
            end=letters.place_in_text(text_idx, alignments.end[best_idx] - 1) + 1,
            edits=alignments.edits[best_idx],
        )
        return arrays.build_list_array(len(texts), text_idx, leaks)

    def _bands(self, letters: Letters) -> tuple[np.ndarray, np.ndarray, Bands]:
        """Return the bands that pass the q-gram filter, once for each text they overlap."""
        stride = 1 << self._stride_bits
        overlap = int(self._lengths.max(initial=0)) + 2 * stride
        candidates = [
            self._filter(
                letters.symbols[start : start + _CHARS_PER_BATCH + overlap], start, q
            )
            for start in range(0, len(letters.symbols), _CHARS_PER_BATCH)
            for q in self._indexes
        ]
        unique_candidates = np.unique(np.concatenate([np.arange(0), *candidates]))
        passage_idx, band = np.divmod(unique_candidates, 1 << _BAND_BITS)
        # Edits can shift the alignment to diagonals before the stride of the first shared q-gram.
        diagonal = (band - (1 << (_BAND_BITS - 1))) * stride - self._budgets[
            passage_idx
        ]
        first_text = np.searchsorted(letters.offsets[1:], diagonal, "right")
        band_end = diagonal + 3 * stride + self._lengths[passage_idx]
        text_counts = np.searchsorted(letters.offsets[:-1], band_end) - first_text
        text_idx = arrays.concat_ranges(first_text, text_counts)
        passage_idx = np.repeat(passage_idx, text_counts)
        bands = Bands(
            pattern_start=self._starts[passage_idx],
            pattern_length=self._lengths[passage_idx],
            text_start=letters.offsets[text_idx],
            text_end=letters.offsets[text_idx + 1],
            first_diagonal=np.repeat(diagonal, text_counts),
            width=2 * stride + self._budgets[passage_idx],
        )
        return passage_idx, text_idx, bands

    def _filter(self, symbols: np.ndarray, offset: int, q: int) -> np.ndarray:
        """Return the diagonal strides in which a band with enough shared q-grams starts."""
        index, entry_bases = self._indexes[q]
        positions, entries = index.look_up(_hash_qgrams(symbols, q))
        hits = np.sort(entry_bases[entries] + positions + offset)
        passage_idx = hits >> (_BAND_BITS + self._stride_bits)
        last_hit_idx = np.arange(-1, len(hits) - 1) + self._needed.take(passage_idx)
        is_within_band = hits.take(
            last_hit_idx, mode="clip"
        ) - hits <= self._budgets.take(passage_idx)
        strides = hits[is_within_band & (last_hit_idx < len(hits))] >> self._stride_bits
        return strides[arrays.mark_run_starts(strides)]


def _hash_qgrams(symbols: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram starting at each position. Hash collisions only add extra candidates."""
    low_bytes = np.pad(symbols.astype(np.uint8), (0, _MAX_QGRAM_SIZE))
    byte_windows = np.ndarray(len(symbols), "<u8", low_bytes, strides=1)
    return (byte_windows << 8 * int(_MAX_QGRAM_SIZE - q)) * arrays.GOLDEN_RATIO_64
