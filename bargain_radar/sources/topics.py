"""Topics of JSON records, backed by Kafka or by a folder.

Records follow `schemas.RECORDS_SCHEMA`. Publishing requires `msg_value`; `msg_key` is optional.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.sources.tables import AppendTable

_KAFKA_SCHEME = "kafka://"
_ESTIMATED_RECORD_BYTES = 512


class Topic(Protocol):
    """The interface that jobs use to consume from and publish to a topic."""

    def read_stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream published records in micro-batches of up to roughly `max_batch_bytes`."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Publish one batch of records."""


class FolderTopic(AppendTable):
    """A Parquet-backed topic that preserves the record positions assigned by the producer.

    Batches replayed after a failure are skipped, so delivery is exactly-once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.RECORDS_SCHEMA
    ) -> None:
        super().__init__(spark, path, schema)


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Needs Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read_stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "startingOffsets", "latest"
        )
        if max_batch_bytes is not None:
            max_offsets = max_batch_bytes // _ESTIMATED_RECORD_BYTES + 1
            reader = reader.option("maxOffsetsPerTrigger", max_offsets)
        return from_kafka_rows(
            reader.options(subscribe=self.name, **self.options).load()
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        writer = to_kafka_rows(df).write.format("kafka").mode("append")
        writer.options(topic=self.name, **self.options).save()


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""
    fields = [
        field for field in ("key", "value") if f"msg_{field}" in records_df.columns
    ]
    return records_df.select(*(F.col(f"msg_{field}").alias(field) for field in fields))


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://<servers>/<name>`, or else a `FolderTopic` at `uri`."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, uri)
    bootstrap_servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"expected kafka://<servers>/<name>, not {uri}")
    return KafkaTopic(spark, bootstrap_servers, name)
