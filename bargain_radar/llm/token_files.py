"""Read and write a corpus as a single stream of token ids in range-coded blocks.

A corpus directory holds two Parquet tables, so it works on any storage and is committed like any
other table. `segments` has one row per run of whole documents, sorted by `doc_id` across its
files, with their `doc_ids`, `lengths` and the `blocks` compressed by `range_coder`. `index` is
written last and stores each segment's start offset in the stream.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bargain_radar.llm.arrays import chunk_by_weight, lengths_to_offsets
from bargain_radar.llm.batches import doc_id, map_batches, sanitize_text
from bargain_radar.llm.range_coder import (
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from bargain_radar.llm.tokens import (
    END_OF_DOCUMENT,
    TokenizedDocuments,
    ids_as_binary,
    broadcast_tokenizer,
    tokenize_in_chunks,
)
from bargain_radar.sources.scratch import is_small

_SEGMENT_SCHEMA = "n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
_INDEX_SCHEMA = "segment_id bigint, start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

# Blocks are already compressed, and a single row is large enough to fill a Parquet page.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_TOKENS_PER_BATCH = 256 * 1024


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    segment_tokens: int = 4_000_000,
) -> None:
    """Write each document's token ids, terminated by `end_id`, to the new directory `path`.

    A null or empty text is encoded as just `end_id`, and a text may span any number of blocks.
    Every row is written: null `doc_id`s sort first, and duplicate `doc_id`s are ordered by text
    hash. Empty input produces an empty corpus. Each task buffers up to twice `segment_tokens`.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _encode_segment,
            tokenize_in_chunks(batches, tokenizer.value, end_id, segment_tokens),
        )

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments = map_batches(
        texts.withColumn("text", sanitize_text()), encode_partition, _SEGMENT_SCHEMA
    )
    segments_with_ids = segments.withColumns(
        {"part": F.spark_partition_id(), "segment_id": F.monotonically_increasing_id()}
    )
    segments_with_ids.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    _compute_segment_offsets(_read_segments(spark, path)).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in a corpus directory. A corrupt block raises `CorruptBlockError`.

    Returns `doc_id`, `start` (the document's token offset in the stream), `n_tokens`, and
    `token_ids` as little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    index = F.broadcast(index) if is_small(index) else index
    return map_batches(
        _read_segments(spark, path).join(index, "segment_id"),
        _decode_segments,
        _DOCUMENT_SCHEMA,
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    schema = f"part int, segment_id bigint, {_SEGMENT_SCHEMA}"
    return spark.read.schema(schema).parquet(f"{path}/segments")


def _compute_segment_offsets(segments: DataFrame) -> DataFrame:
    """Compute offsets with a two-level prefix sum, so the global window has one row per write task."""
    n_tokens = F.col("n_tokens")
    partition_totals = segments.groupBy("part").agg(F.sum(n_tokens).alias("n_tokens"))
    partition_offset = F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("part").orderBy("segment_id"))
        - n_tokens
    )
    joined = segments.join(
        partition_totals.select("part", partition_offset.alias("before")), "part"
    )
    return joined.select("segment_id", (F.col("before") + local_offset).alias("start"))


def _encode_segment(pool: TokenizedDocuments) -> pa.RecordBatch:
    def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "n_tokens": [len(pool.ids)],
            "doc_ids": to_single_row_list(pool.doc_ids),
            "lengths": to_single_row_list(pool.lengths),
            "blocks": to_single_row_list(
                pa.array(encode_blocks(pool.ids), pa.binary())
            ),
        }
    )


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            ids = decode_blocks(segment["blocks"].values.to_pylist())
            lengths = segment["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the blocks of a segment do not add up to its documents"
                )
            for rows in chunk_by_weight(lengths, _TOKENS_PER_BATCH):
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"].values[rows],
                        "start": segment["start"].as_py() + offsets[rows],
                        "n_tokens": lengths[rows],
                        "token_ids": ids_as_binary(
                            ids, offsets[rows.start : rows.stop + 1]
                        ),
                    }
                )
