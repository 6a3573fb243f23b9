"""Readers for the input tables. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bargain_radar import schemas
from bargain_radar.sources.scratch import estimate_input_bytes

# Approximate micro-batch size when draining a backlog. Limits reprocessing after a failure.
MAX_BATCH_BYTES = 1024 * 1024 * 1024

_MIN_TASK_BYTES = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

TABLE_SCHEMAS = {
    "listings": schemas.LISTINGS_SCHEMA,
    "feed_pages": schemas.FEED_PAGES_SCHEMA,
    "listing_records": schemas.RECORDS_SCHEMA,
    "enriched_records": schemas.RECORDS_SCHEMA,
    "stats_records": schemas.RECORDS_SCHEMA,
    "stored_items": schemas.ITEMS_SCHEMA,
    "stored_stats": schemas.STATS_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTIONS_SCHEMA,
    "subscription_spans": schemas.SUBSCRIPTION_SPANS_SCHEMA,
    "watched_listings": schemas.LISTINGS_SCHEMA,
    "seller_rulings": schemas.SELLER_RULINGS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from `<folder>/<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `path` and its subfolders, oldest file first."""
    return (
        _rate_limited_reader(spark, max_batch_bytes)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def _rate_limited_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    options = {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.options(**options)


def read_page_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a folder of `<cursor>.json` files as feed pages, one response per file.

    `fetched_at` is the file's modification time. `fetch_id` is a hash of the cursor and that time,
    so it is stable across runs.
    """
    reader = _rate_limited_reader(spark, max_batch_bytes) if streaming else spark.read
    files_df = reader.text(path, wholetext=True, pathGlobFilter="*.json")
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    cursor = F.regexp_replace(F.url_decode(encoded_name), r"\.json\z", "")
    modified_at = F.col("_metadata.file_modification_time")
    return files_df.select(
        F.xxhash64(cursor, modified_at).alias("fetch_id"),
        cursor.alias("change_id"),
        modified_at.alias("fetched_at"),
        F.col("value").alias("page_text"),
    )


def estimate_parallelism(df: DataFrame) -> int:
    """Estimate a task count for `df`: one per core, fewer for tiny inputs, more for large ones."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    return max(
        min(input_bytes // _MIN_TASK_BYTES + 1, num_cores),
        input_bytes // _MIN_SPLIT_BYTES,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing if it has too few splits to use all cores."""
    num_partitions = estimate_parallelism(df)
    should_repartition = (
        1 < num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions) if should_repartition else df
