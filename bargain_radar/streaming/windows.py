"""Streaming jobs that incrementally maintain sliding-window counts and statistics.

Each batch merges its rows into the stored aggregates of their windows, however late they arrive.
There is no other state, so a closed window is simply a row that no longer receives updates. A
window's count increases monotonically, so it also serves as the version column for upserts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.functions.moments import Moments
from bargain_radar.operators.statistics import (
    merge_price_stats,
    price_stats,
    type_counts,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.sources.scratch import materialize
from bargain_radar.sources.tables import UpsertTable
from bargain_radar.streaming.job import StreamJob

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"


class _WindowTable(UpsertTable):
    """Per-window aggregates. Each batch adds new windows, so upserts soon outgrow the base version."""

    def read(
        self, keys_of: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        versions = self._live_versions(before)
        # Separating out unchanged rows scans everything twice, which only pays off for few updates.
        if keys_of is None and self._size(versions[1:]) > self._size(versions[:1]):
            return self.latest(self._scan(versions))
        return super().read(keys_of, before)


def type_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the latest count per item type and window."""
    schema = f"type_line string, {_WINDOW_SCHEMA}, type_count bigint"
    return UpsertTable(
        spark, path, ["type_line", "window_start"], ["type_count"], schema
    )


def price_stats_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the latest price statistics per item name and window."""
    stats_fields = "n bigint, avg_price double, std_price double, threshold double"
    schema = f"clean_name string, {_WINDOW_SCHEMA}, {stats_fields}"
    return _WindowTable(spark, path, ["clean_name", "window_start"], ["n"], schema)


def maintain_type_counts(
    job: StreamJob, market: DataFrame, table: UpsertTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Maintain counts of cleaned listings per raw item type and window."""

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        partials = _merge_with_stored_windows(
            type_counts(batch_df, rules).drop("last_seq"), table, batch_id
        )
        total_count = F.sum("type_count").alias("type_count")
        table.upsert(
            partials.groupBy(*table.keys, "window_end").agg(total_count), batch_id
        )

    job.for_each_batch(
        "type_counts", market.select("seq", "ts", "type_line"), upsert_batch
    )


def maintain_price_stats(
    job: StreamJob, market: DataFrame, table: UpsertTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Maintain the price mean, standard deviation and threshold per item name and window."""

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        partials = _merge_with_stored_windows(
            price_stats(batch_df, rules), table, batch_id
        )
        moments = Moments(F.col("n"), F.col("avg_price"), F.col("std_price")).pack()
        table.upsert(
            merge_price_stats(partials.withColumn("moments", moments), rules), batch_id
        )

    priced = market.filter("is_priced").select("ts", "clean_name", "price")
    # No copy is needed: only `price_stats` reads the batch, and its result is materialized before use.
    job.for_each_batch("price_stats", priced, upsert_batch, copy=False)


def _merge_with_stored_windows(
    aggregates: DataFrame, table: UpsertTable, batch_id: str
) -> DataFrame:
    """Union a batch's per-window aggregates with those stored for the same keys before the batch."""
    aggregates = materialize(aggregates)
    return aggregates.unionByName(table.read(keys_of=aggregates, before=batch_id))
