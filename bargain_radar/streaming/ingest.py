"""Streaming jobs that ingest feed pages as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from bargain_radar.operators import feed
from bargain_radar.operators.changes import (
    extract_snapshot_items,
    extract_stash_snapshots,
)
from bargain_radar.operators.validation import (
    filter_invalid_listings,
    filter_valid_listings,
)
from bargain_radar.schemas import LISTING_RECORD_FIELDS, RECORD_SEQ_TYPE, SNAPSHOT_ORDER
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.tables import AppendTable, UpsertTable
from bargain_radar.sources.topics import Topic
from bargain_radar.streaming.job import StreamJob

_SNAPSHOT_SCHEMA = f"""
    fetched_at timestamp, fetch_id bigint, stash_pos int, account_name string, stash_id string,
    stash_name string, items array<{feed.ITEM_STRUCT_TYPE}>
"""


def ingest_feed(job: StreamJob, pages: DataFrame, listing_topic: Topic) -> None:
    """Publish one keyed record per listed item and quarantine invalid pages."""
    quarantine = job.quarantine("pages")

    def publish_batch(parsed_pages: DataFrame, batch_id: str) -> None:
        run_in_parallel(
            lambda: listing_topic.append(
                feed.build_item_records(parsed_pages), batch_id
            ),
            lambda: quarantine.append(feed.get_invalid_pages(parsed_pages), batch_id),
        )

    job.for_each_batch(
        "ingest", feed.parse_pages(pages, feed.ITEM_TEXT_TYPE), publish_batch
    )


def listing_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of valid listings extracted from feed pages."""
    fields = ", ".join(
        f"{name} {data_type}" for name, (_, data_type) in LISTING_RECORD_FIELDS.items()
    )
    return AppendTable(spark, path, f"seq {RECORD_SEQ_TYPE}, ts timestamp, {fields}")


def flatten_feed(job: StreamJob, pages: DataFrame, listings: AppendTable) -> None:
    """Flatten feed pages into typed listings and quarantine invalid pages and items."""

    def flatten_batch(parsed_pages: DataFrame, batch_id: str) -> None:
        items = feed.extract_listings(parsed_pages)
        run_in_parallel(
            lambda: listings.append(filter_valid_listings(items), batch_id),
            lambda: job.quarantine("listings").append(
                filter_invalid_listings(items), batch_id
            ),
            lambda: job.quarantine("pages").append(
                feed.get_invalid_pages(parsed_pages), batch_id
            ),
        )

    job.for_each_batch("flatten", feed.parse_pages(pages), flatten_batch)


def inventory_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the latest snapshot of each stash.

    Each stash is one row, so a single upsert adds, updates and removes its items atomically. An
    emptied stash keeps its row as a tombstone, so an older snapshot cannot restore its items.
    """
    return UpsertTable(spark, path, ["stash_id"], SNAPSHOT_ORDER, _SNAPSHOT_SCHEMA)


def maintain_inventory(
    job: StreamJob, pages: DataFrame, inventory: UpsertTable
) -> None:
    """Upsert stash snapshots into the inventory and quarantine invalid pages."""
    quarantine = job.quarantine("pages")

    def upsert_batch(parsed_pages: DataFrame, batch_id: str) -> None:
        run_in_parallel(
            lambda: inventory.upsert(extract_stash_snapshots(parsed_pages)),
            lambda: quarantine.append(feed.get_invalid_pages(parsed_pages), batch_id),
        )

    job.for_each_batch("inventory", feed.parse_pages(pages), upsert_batch)


def explode_inventory_items(inventory: UpsertTable) -> DataFrame:
    """Return one row per item in the inventory."""
    return extract_snapshot_items(inventory.read())
