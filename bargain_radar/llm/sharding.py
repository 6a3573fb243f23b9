"""Size-bounded sharding by extendible hashing, using only built-in Spark functions.

A row's address is a 64-bit hash, and a shard holds the rows whose addresses share a prefix. The
whole table starts as one shard with the empty prefix, and only oversized shards are split on their
next bit. As a table grows, shards that still fit therefore keep their prefix.

The directory has one level per address byte, like a page table, so a few deep shards do not double
its size. Each level has entries only for prefixes that were still oversized at the previous level,
and needs one aggregation over addresses and sizes, never over the full rows.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bargain_radar.llm.batches import get_quoted_columns, make_unique_column_name
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.sources.scratch import materialize, materialize_measuring

SHARD_COLUMN = "shard"

_ADDRESS_BITS = 64
_LEVEL_BITS = 8
_CONTENT_BITS = 24


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    size: Column,
    limit_bytes: int,
    shard_col: str = SHARD_COLUMN,
) -> DataFrame:
    """Add `shard_col` with each row's shard name: `s` followed by the shard's address prefix bits.

    `size` is the row size in bytes; null or negative sizes count as zero. The first 40 address bits
    are hashed from `keys`, with null treated as a regular value, and the rest from the whole row.
    Rows with the same key therefore stay together unless they alone exceed the limit. A shard
    exceeds `limit_bytes` only if it cannot be split: one oversized row, or duplicates of one row.

    An existing `shard_col` column is replaced. Empty input produces no shards.
    """
    if limit_bytes < 1:
        raise ValueError("limit_bytes must be positive")
    df = df.drop(shard_col)
    content_mask = (1 << _CONTENT_BITS) - 1
    key_bits = F.xxhash64(*keys).bitwiseAND(~content_mask)
    address = key_bits.bitwiseOR(
        F.xxhash64(*_get_hashable_columns(df)).bitwiseAND(content_mask)
    )
    row_bytes = F.greatest(size.cast("bigint"), F.lit(0))
    sizes = materialize(df.select(address.alias("address"), row_bytes.alias("bytes")))

    assigned = df.select(
        F.struct(*get_quoted_columns(df)).alias("row"),
        address.alias("address"),
        F.lit(None).cast("string").alias("found"),
    )
    for depth, entries in _iter_directory_levels(sizes, limit_bytes):
        with_prefix = assigned.withColumn("prefix", _address_prefix(depth))
        joined = lookup_join(with_prefix, entries, ["prefix"], ["address"], "left")
        assigned = joined.select(
            "row", "address", F.coalesce("found", SHARD_COLUMN).alias("found")
        )
    return assigned.select("row.*", F.col("found").alias(shard_col))


def write_shards(
    df: DataFrame, path: str, keys: Sequence[str], size: Column, limit_bytes: int
) -> StructType:
    """Write each shard from `assign_shards` as one Parquet file under the new directory `path`.

    Returns the schema for reading the shards back. Its last column is the partition column `shard`,
    with underscores appended as needed to avoid a name collision with the columns of `df`.
    """
    shard_col = make_unique_column_name(df, SHARD_COLUMN)
    sharded = assign_shards(df, keys, size, limit_bytes, shard_col)
    sharded.repartition(shard_col).write.partitionBy(shard_col).parquet(path)
    return sharded.schema


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all shards. Filtering on the shard column prunes the scan to the matching files."""
    return spark.read.schema(schema).parquet(path)


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting the map and variant types that Spark cannot hash to string."""
    return [
        column.cast("string") if "map<" in dtype or "variant" in dtype else column
        for column, (_, dtype) in zip(get_quoted_columns(df), df.dtypes)
    ]


def _address_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("address", _ADDRESS_BITS - depth)


def _iter_directory_levels(
    sizes: DataFrame, limit_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's depth and its entries, which map a `prefix` of that many bits to a shard."""
    is_unassigned = F.col(SHARD_COLUMN).isNull()
    for depth in range(_LEVEL_BITS, _ADDRESS_BITS + 1, _LEVEL_BITS):
        sizes = sizes.withColumn("prefix", _address_prefix(depth))
        entries, unassigned_count = materialize_measuring(
            _split_buckets(sizes, depth, limit_bytes), F.count_if(is_unassigned)
        )
        yield depth, entries.filter(~is_unassigned)
        if not unassigned_count:
            return
        oversized_prefixes = entries.filter(is_unassigned).select("prefix")
        sizes = materialize(
            lookup_join(sizes, oversized_prefixes, ["prefix"], ["address"])
        )


def _split_buckets(sizes: DataFrame, depth: int, limit_bytes: int) -> DataFrame:
    """Map each `depth`-bit `prefix` to the largest enclosing bucket that needs no split, or null."""
    prefix_stats = sizes.groupBy("prefix").agg(
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    prefix_bits = F.lpad(F.bin("prefix"), depth, "0")
    level_depths = range(depth - _LEVEL_BITS, depth + 1)
    enclosing_buckets = F.array(
        *(F.concat(F.lit("s"), F.left(prefix_bits, F.lit(n))) for n in level_depths)
    )
    buckets = (
        prefix_stats.withColumn("bucket", F.explode(enclosing_buckets))
        .groupBy("bucket")
        .agg(
            ((F.sum("bytes") <= limit_bytes) | (F.min("low") == F.max("high"))).alias(
                "is_final"
            ),
            F.collect_list("prefix").alias("prefixes"),
        )
    )
    shortest_final = F.min(F.when(F.col("is_final"), F.col("bucket")))
    per_prefix = buckets.withColumn("prefix", F.explode("prefixes")).groupBy("prefix")
    return per_prefix.agg(shortest_final.alias(SHARD_COLUMN))
