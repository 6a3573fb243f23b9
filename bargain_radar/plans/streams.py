"""Queries that run a streaming job over the stored listings or pages and return its output.

The input is replayed in micro-batches, in event-time order unless a query specifies otherwise.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.operators.alerts import ALERT_COLUMNS
from bargain_radar.operators.feed import decode_feed_position
from bargain_radar.plans.shared import (
    MARKET_RESULT_COLUMNS,
    PER_WINDOW_RESULT_COLUMNS,
    read_listings,
    read_pages,
    read_subscriptions,
)
from bargain_radar.sources.inputs import read_table
from bargain_radar.sources.scratch import create_scratch_folder
from bargain_radar.sources.tables import AppendTable, item_table, lookup_table
from bargain_radar.streaming import alerts, cleaning, ingest, reconciliation, windows
from bargain_radar.streaming.replay import TableReplay, replayed_job

_ALERT_VALUE_COLUMNS = ALERT_COLUMNS[2:]


def _replay_listings(spark: SparkSession, folder: str) -> TableReplay:
    return TableReplay(read_listings(spark, folder).select(*schemas.OFFER_COLUMNS))


def stream_market_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming cleaning job and return the cleaned listing table."""
    listings = _replay_listings(spark, folder)
    market = cleaning.market_table(spark, create_scratch_folder(spark, "market"))
    with replayed_job(listings) as job:
        cleaning.clean_listings(job, listings.stream, market)
    return market.read().select(*MARKET_RESULT_COLUMNS)


def stream_dedup_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first sighting of each offer per dedup window."""
    listings = _replay_listings(spark, folder)
    dedup_sink = cleaning.first_sighting_table(
        spark, create_scratch_folder(spark, "passed")
    )
    with replayed_job(listings) as job:
        cleaning.dedup_per_window(job, listings.stream, dedup_sink)
    return dedup_sink.read().select(*PER_WINDOW_RESULT_COLUMNS)


def stream_late_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay listings in arrival order and return those routed to the late-data table."""
    listings = TableReplay(read_listings(spark, folder), "seq")
    on_time_sink = AppendTable(spark, create_scratch_folder(spark, "on-time"))
    late_sink = cleaning.late_table(spark, create_scratch_folder(spark, "late"))
    with replayed_job(listings) as job:
        cleaning.divert_late_listings(job, listings.stream, on_time_sink, late_sink)
    return late_sink.read().select("seq", "ts", "item_id", "newest_ts", "late_seconds")


def stream_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest offer count per item type and six-hour window."""
    listings = _replay_listings(spark, folder)
    market = cleaning.market_table(spark, create_scratch_folder(spark, "market"))
    counts = windows.type_count_table(spark, create_scratch_folder(spark, "counts"))
    with replayed_job(listings) as job:
        cleaning.clean_listings(job, listings.stream, market)
        windows.maintain_type_counts(job, market.read_stream(), counts)
    return counts.read()


def stream_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price statistics per item name and six-hour window."""
    listings = _replay_listings(spark, folder)
    market = cleaning.market_table(spark, create_scratch_folder(spark, "market"))
    stats = windows.price_stats_table(spark, create_scratch_folder(spark, "stats"))
    with replayed_job(listings) as job:
        cleaning.clean_listings(job, listings.stream, market)
        windows.maintain_price_stats(job, market.read_stream(), stats)
    return stats.read()


def stream_deal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all alerts emitted while streaming the listings."""
    listings = _replay_listings(spark, folder)
    alert_sink = alerts.alert_table(spark, create_scratch_folder(spark, "alerts"))
    subscriptions = read_subscriptions(spark, folder)
    with replayed_job(listings) as job:
        alerts.alert_on_listings(job, listings.stream, subscriptions, alert_sink)
    return alert_sink.read()


def stream_changing_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts emitted for each subscription between its open and close times."""
    listings = _replay_listings(spark, folder)
    alert_sink = alerts.alert_table(spark, create_scratch_folder(spark, "alerts"))
    load_subscriptions = partial(read_table, spark, folder, "subscription_spans")
    with replayed_job(listings) as job:
        alerts.alert_on_listings(
            job, listings.stream, load_subscriptions, alert_sink, only_while_open=True
        )
    return alert_sink.read()


def reconcile_live_bargains(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the bargains emitted on arrival, reporting confirmed, retracted and missed ones."""
    listings = TableReplay(read_table(spark, folder, "watched_listings"), "seq")
    bargain_sink = reconciliation.bargain_table(
        spark, create_scratch_folder(spark, "bargains")
    )
    corrections = reconciliation.correction_table(
        spark, create_scratch_folder(spark, "corrections")
    )
    with replayed_job(listings) as job:
        reconciliation.send_and_reconcile(
            job, listings.stream, bargain_sink, corrections
        )
    return reconciliation.get_bargain_outcomes(bargain_sink.read(), corrections.read())


def stream_recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent alerts per subscription after all listings are processed."""
    listings = _replay_listings(spark, folder)
    alert_pages = alerts.page_table(spark, create_scratch_folder(spark, "pages"))
    subscriptions = read_subscriptions(spark, folder)
    with replayed_job(listings) as job:
        alerts.maintain_recent_alerts(job, listings.stream, subscriptions, alert_pages)
    return alert_pages.read()


def stream_wall_clock_alerts(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Return alerts for the listing topic, with `ts` set to each record's processing time.

    Records are evaluated against the statistics at the end of their micro-batch, so the result
    depends on the number of `batches` the topic is replayed in.
    """
    source = TableReplay(read_table(spark, folder, "listing_records"), batches=batches)
    lookup = lookup_table(spark, create_scratch_folder(spark, "lookup"))
    alert_sink = alerts.alert_table(
        spark, create_scratch_folder(spark, "alerts"), schemas.RECORD_SEQ_TYPE
    )
    subscriptions = read_subscriptions(spark, folder)
    with replayed_job(source) as job:
        alerts.alert_on_arrival(job, source.stream, subscriptions, lookup, alert_sink)
    return alert_sink.read().select("sub_id", "seq.*", *_ALERT_VALUE_COLUMNS)


def feed_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline on raw feed pages and return its alerts."""
    pages = TableReplay(read_pages(spark, folder), "fetched_at")
    items = item_table(spark, create_scratch_folder(spark, "items"))
    lookup = lookup_table(spark, create_scratch_folder(spark, "lookup"))
    alert_sink = alerts.alert_table(
        spark, create_scratch_folder(spark, "alerts"), schemas.RECORD_SEQ_TYPE
    )
    subscriptions = read_subscriptions(spark, folder)
    with replayed_job(pages) as job:
        alerts.alert_on_feed(
            job, pages.stream, subscriptions, items, lookup, alert_sink
        )
    position_cols = decode_feed_position(
        F.col("seq.msg_partition"), F.col("seq.msg_offset")
    )
    return alert_sink.read().select("sub_id", *position_cols, *_ALERT_VALUE_COLUMNS)


def merge_live_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current inventory after all feed pages are merged."""
    pages = TableReplay(read_pages(spark, folder), "fetch_id")
    inventory = ingest.inventory_table(spark, create_scratch_folder(spark, "inventory"))
    with replayed_job(pages) as job:
        ingest.maintain_inventory(job, pages.stream, inventory)
    return ingest.explode_inventory_items(inventory).select(
        *("stash_id", "item_id", "fetch_id", "fetched_at"),
        *("account_name", "league", "type_line", "note"),
    )
