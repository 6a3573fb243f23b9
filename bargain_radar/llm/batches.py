"""Helpers for running vectorized code on executors over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.llm.arrays import chunk_by_weight, find_run_offsets
from bargain_radar.shipping import ship_package
from bargain_radar.sources.inputs import estimate_parallelism
from bargain_radar.sources.scratch import is_small

# Vectorized code uses tens of bytes per character and is fastest when that fits in the CPU cache.
TEXT_BYTES_PER_BATCH = 512 * 1024


def sanitize_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus by `doc_id` if its files are too small to be split across the cores."""
    num_partitions = estimate_parallelism(docs)
    if not 1 < num_partitions <= docs.sparkSession.sparkContext.defaultParallelism:
        return docs
    return docs.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table on `doc_id`.

    A small table is broadcast to avoid shuffling the document text.
    """
    return docs.join(
        F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df, "doc_id", how
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names with special characters resolve."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[slice]:
    """Yield slices of about `slice_bytes` bytes of text. A longer text gets its own slice."""
    row_overhead = 64
    return chunk_by_weight(
        pc.binary_length(texts).to_numpy().astype("int64") + row_overhead, slice_bytes
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
    slice_bytes: int = TEXT_BYTES_PER_BATCH,
) -> Column:
    """Apply `func` as an Arrow UDF to batches of whole texts and any `extra_columns`."""
    ship_package(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_to_slices, return_type)(sanitize_text(), *extra_columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer column `key`.

    Unlike a grouped UDF, this processes many groups per call. The caller must bound the group size.
    """

    def apply_to_complete_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_complete_groups, schema
    )
