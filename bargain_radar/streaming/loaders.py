"""Streaming jobs that upsert the enriched and statistics topics into the item and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from bargain_radar.operators.changes import compute_item_changes
from bargain_radar.operators.records import decode_items, decode_stats
from bargain_radar.operators.validation import filter_accepted
from bargain_radar.schemas import (
    ITEM_COLUMNS,
    ITEMS_SCHEMA,
    RECORD_ORDER,
    RECORD_POSITION_SCHEMA,
    STATS_COLUMNS,
)
from bargain_radar.sources.tables import AppendTable, UpsertTable
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.repeats import for_each_record_batch


def change_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the item table's changelog, with the full row before and after each change."""
    item_fields = f"old_item struct<{ITEMS_SCHEMA}>, new_item struct<{ITEMS_SCHEMA}>"
    schema = (
        f"item_id string, {RECORD_POSITION_SCHEMA}, change_kind string, {item_fields}"
    )
    return AppendTable(spark, path, schema)


def load_items(
    job: StreamJob,
    records: DataFrame,
    items: UpsertTable,
    changes: AppendTable | None = None,
) -> None:
    """Upsert the latest listing for each item, and append every change to `changes` if given."""

    def upsert_batch(decoded: DataFrame, batch_id: str) -> None:
        updates = filter_accepted(decoded).select(*ITEM_COLUMNS, *RECORD_ORDER)
        if changes is not None:
            changes.append(
                compute_item_changes(updates.distinct(), items.read(keys_of=updates)),
                batch_id,
            )
        items.upsert(updates)

    for_each_record_batch(job, "enriched_records", decode_items(records), upsert_batch)


def load_stats(job: StreamJob, records: DataFrame, lookup: UpsertTable) -> None:
    """Upsert the latest statistics for each item name."""

    def upsert_batch(decoded: DataFrame, batch_id: str) -> None:
        lookup.upsert(filter_accepted(decoded).select(*STATS_COLUMNS, *RECORD_ORDER))

    for_each_record_batch(job, "stats_records", decode_stats(records), upsert_batch)
