"""Queries that produce to, decode and consume the listing, enriched and statistics topics.

Streaming queries replay their input in event-time order and return the job's output.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions.json_text import field_count
from bargain_radar.jobs import backfill, cursor_ingest
from bargain_radar.operators import cursors, feed, records
from bargain_radar.operators.records import RECORD_KEY
from bargain_radar.plans.shared import read_listings, read_pages, read_subscriptions
from bargain_radar.sources.inputs import read_table, repartition_small_scan
from bargain_radar.sources.scratch import create_scratch_folder
from bargain_radar.sources.tables import UpsertTable, item_table, lookup_table
from bargain_radar.sources.topics import FolderTopic
from bargain_radar.streaming import analysis, ingest, loaders, serving
from bargain_radar.streaming.replay import TableReplay, replayed_job

_LISTING_FIELDS = (
    *("item_id", "account_name", "stash_id", "stash_name", "item_name", "type_line"),
    *("note", "league", "x", "y", "icon"),
)

_log = logging.getLogger(__name__)


def _create_scratch_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, create_scratch_folder(spark, "topic"))


def _replay_topic(spark: SparkSession, folder: str, name: str) -> TableReplay:
    return TableReplay(read_table(spark, folder, name))


def _copy_item_table(spark: SparkSession, folder: str) -> UpsertTable:
    items = item_table(spark, create_scratch_folder(spark, "items"))
    items.upsert(read_table(spark, folder, "stored_items"))
    return items


def _copy_stats_table(spark: SparkSession, folder: str) -> UpsertTable:
    lookup = lookup_table(spark, create_scratch_folder(spark, "lookup"))
    lookup.upsert(read_table(spark, folder, "stored_stats"))
    return lookup


def _with_origin(table: UpsertTable, stored_df: DataFrame) -> DataFrame:
    """Label each table row's `origin` as `kept`, `replaced` or `inserted` relative to `stored_df`."""
    stored_keys = stored_df.select(*table.keys, F.lit(True).alias("was_stored"))
    origin = F.when(F.col("ts").isNull(), "kept").when(F.col("was_stored"), "replaced")
    joined = table.read().join(stored_keys, table.keys, "left")
    return joined.select(
        *stored_df.columns, origin.otherwise("inserted").alias("origin")
    )


def _new_and_old_columns(*names: str) -> list[Column]:
    new_cols = [F.col("new_item")[name].alias(name) for name in names]
    return new_cols + [F.col("old_item")[name].alias(f"old_{name}") for name in names]


def _read_payloads(alert_topic: FolderTopic) -> DataFrame:
    alert_cols = (
        "sub_id",
        "item_id",
        "ts",
        "clean_name",
        "price",
        "avg_price",
        "std_price",
    )
    return alert_topic.read().select(*alert_cols, F.col("msg_value").alias("payload"))


def ingest_feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all feed pages and return the listing topic with selected fields decoded."""
    pages = TableReplay(read_pages(spark, folder), "fetched_at")
    topic = _create_scratch_topic(spark)
    with replayed_job(pages) as job:
        ingest.ingest_feed(job, pages.stream, topic)
    return records.decode_listings(topic.read()).select(
        *feed.decode_feed_position(F.col("msg_partition"), F.col("msg_offset")),
        *("msg_key", "msg_value", "item_id", "account_name", "stash_id", "stash_name"),
        field_count(F.col("msg_value")).alias("field_count"),
    )


def ingest_from_cursor(
    spark: SparkSession,
    folder: str,
    start: str = cursors.INITIAL_CURSOR,
    page_budget: int = cursors.MAX_PAGES,
) -> DataFrame:
    """Ingest the feed from the `start` cursor, log the resume cursor and return the listing topic."""
    topic = FolderTopic(
        spark,
        create_scratch_folder(spark, "topic"),
        cursor_ingest.NUMBERED_RECORDS_SCHEMA,
    )
    pages = repartition_small_scan(read_pages(spark, folder))
    job_folder = create_scratch_folder(spark, "job")
    resume_cursor = cursor_ingest.ingest_from_cursor(
        pages, topic, job_folder, start, page_budget
    )
    _log.info("go on from cursor %s", resume_cursor)
    return records.decode_listings(topic.read()).select(
        *(F.col("msg_offset").alias("record_no"), "step_no", "change_id"),
        *("fetch_id", "stash_pos", "item_pos", "msg_key", "msg_value"),
        *("item_id", "account_name", "stash_id"),
        field_count(F.col("msg_value")).alias("field_count"),
    )


def replay_listings_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a listing topic from stored listings and return it with selected fields decoded."""
    topic = _create_scratch_topic(spark)
    topic.append(
        records.encode_listings(repartition_small_scan(read_listings(spark, folder))),
        "refill",
    )
    return records.decode_listings(topic.read()).select(
        *(F.col("msg_offset").alias("seq"), "ts", "msg_value"),
        field_count(F.col("msg_value")).alias("field_count"),
        *("item_id", "stash_name", "note"),
    )


def decode_listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all listing records into typed columns, both accepted and quarantined."""
    output_path = create_scratch_folder(spark, "decoded")
    outputs = backfill.decode_listing_topic(
        read_table(spark, folder, "listing_records"), output_path
    )
    rejected = records.decode_listings(outputs["rejected_records"])
    decoded = outputs["listings"].unionByName(rejected, allowMissingColumns=True)
    return decoded.select(*RECORD_KEY, "ts", *_LISTING_FIELDS, "reject_reason")


def analyze_listing_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Join the enriched and statistics records produced for each new offer on the listing topic."""
    source = _replay_topic(spark, folder, "listing_records")
    enriched_topic = _create_scratch_topic(spark)
    stats_topic = _create_scratch_topic(spark)
    with replayed_job(source) as job:
        analysis.analyze_listings(job, source.stream, enriched_topic, stats_topic)
    # Decode the price as a string so that, unlike the loader, this query keeps infinite prices.
    field_mapping = {**schemas.ENRICHED_RECORD_FIELDS, "price": ("price", "string")}
    enriched = records.decode_records(
        enriched_topic.read(), field_mapping, ["item_id"]
    ).select(
        *(*RECORD_KEY, "ts", "item_id", "clean_name", F.col("price").cast("double")),
        *("type_count", "private_message"),
    )
    stats = records.decode_stats(stats_topic.read())
    price_stats = stats.select(*RECORD_KEY, "avg_price", "std_price", "threshold")
    return enriched.join(price_stats, list(RECORD_KEY), "left")


def load_item_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the enriched topic into a copy of the stored item table and return the result."""
    source = _replay_topic(spark, folder, "enriched_records")
    items = _copy_item_table(spark, folder)
    with replayed_job(source) as job:
        loaders.load_items(job, source.stream, items)
    return _with_origin(items, read_table(spark, folder, "stored_items"))


def load_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the statistics topic into a copy of the stored lookup table and return the result."""
    source = _replay_topic(spark, folder, "stats_records")
    lookup = _copy_stats_table(spark, folder)
    with replayed_job(source) as job:
        loaders.load_stats(job, source.stream, lookup)
    return _with_origin(lookup, read_table(spark, folder, "stored_stats"))


def item_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the item table's change feed from the enriched topic, compacted per second."""
    outputs = backfill.derive_change_feed(
        repartition_small_scan(read_table(spark, folder, "enriched_records")),
        read_table(spark, folder, "stored_items"),
        create_scratch_folder(spark, "changes"),
    )
    return outputs["changes"].select(
        *("item_id", "ts", "change_kind", "new_item.clean_name"),
        *_new_and_old_columns("price", "note", "type_count"),
    )


def stream_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change the item loader applies to the item table, without compaction."""
    source = _replay_topic(spark, folder, "enriched_records")
    change_sink = loaders.change_table(spark, create_scratch_folder(spark, "changes"))
    with replayed_job(source) as job:
        loaders.load_items(
            job, source.stream, _copy_item_table(spark, folder), change_sink
        )
    return change_sink.read().select(
        *RECORD_KEY,
        "ts",
        "item_id",
        "change_kind",
        *_new_and_old_columns("price", "type_count"),
    )


def stream_items_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Join each enriched record to the latest statistics for its item name."""
    enriched = _replay_topic(spark, folder, "enriched_records")
    stats = _replay_topic(spark, folder, "stats_records")
    joined_sink = serving.records_with_stats_table(
        spark, create_scratch_folder(spark, "paired")
    )
    with replayed_job(enriched, stats) as job:
        serving.pair_items_with_stats(job, enriched.stream, stats.stream, joined_sink)
    return joined_sink.read().select(
        *RECORD_KEY,
        "ts",
        "item_id",
        "clean_name",
        "price",
        "stats_ts",
        "avg_price",
        "std_price",
    )


def serve_subscription_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert payloads emitted while loading the enriched and statistics topics."""
    enriched = _replay_topic(spark, folder, "enriched_records")
    stats = _replay_topic(spark, folder, "stats_records")
    tables = _copy_item_table(spark, folder), _copy_stats_table(spark, folder)
    alert_topic = FolderTopic(
        spark, create_scratch_folder(spark, "alerts"), serving.ALERT_RECORD_SCHEMA
    )
    inputs = enriched.stream, stats.stream, read_subscriptions(spark, folder)
    with replayed_job(enriched, stats) as job:
        serving.serve_subscriptions(job, *inputs, *tables, alert_topic)
    return _read_payloads(alert_topic)


def topics_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run feed pages end to end through all jobs and topics and return the alert payloads."""
    pages = TableReplay(read_pages(spark, folder), "fetched_at")
    listings, enriched, stats = (_create_scratch_topic(spark) for _ in range(3))
    items = item_table(spark, create_scratch_folder(spark, "items"))
    lookup = lookup_table(spark, create_scratch_folder(spark, "lookup"))
    alert_topic = FolderTopic(
        spark, create_scratch_folder(spark, "alerts"), serving.ALERT_RECORD_SCHEMA
    )
    inputs = (
        enriched.read_stream(),
        stats.read_stream(),
        read_subscriptions(spark, folder),
    )
    with replayed_job(pages) as job:
        ingest.ingest_feed(job, pages.stream, listings)
        analysis.analyze_listings(job, listings.read_stream(), enriched, stats)
        serving.serve_subscriptions(job, *inputs, items, lookup, alert_topic)
    return _read_payloads(alert_topic)
