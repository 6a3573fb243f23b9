"""End-to-end streaming jobs that turn incoming listings or feed pages into alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.functions.prices import is_finite
from bargain_radar.operators import alerts, records
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_market_listings,
    build_priced_listings,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import ITEM_COLUMNS, STASH_LOCATION_COLUMNS, STATS_COLUMNS
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import materialize
from bargain_radar.sources.tables import AppendTable, SnapshotTable, UpsertTable
from bargain_radar.streaming.cleaning import for_each_listing_batch
from bargain_radar.streaming.ingest import flatten_feed, listing_table
from bargain_radar.streaming.job import BatchHandler, StreamJob
from bargain_radar.streaming.repeats import SeenOfferState, for_each_record_batch
from bargain_radar.streaming.running import (
    create_enrichment_aggregator,
    create_price_aggregator,
)
from bargain_radar.streaming.subscribers import Subscriptions, make_index_provider

_PAGE_SCHEMA = """
    sub_id bigint, alert_rank int, seq bigint, ts timestamp, clean_name string, price double,
    private_message string, icon string
"""


def alert_table(
    spark: SparkSession, path: str, seq_type: str = "bigint"
) -> AppendTable:
    """Return the sent alerts table. Use `RECORD_SEQ_TYPE` for listings from pages or records."""
    listing_fields = (
        f"seq {seq_type}, ts timestamp, item_id string, clean_name string, price double"
    )
    alert_fields = "avg_price double, std_price double, private_message string"
    return AppendTable(spark, path, f"sub_id bigint, {listing_fields}, {alert_fields}")


def alert_on_listings(
    job: StreamJob,
    listings: DataFrame,
    subscriptions: Subscriptions,
    sent: AppendTable,
    rules: Rules = DEFAULT_RULES,
    only_while_open: bool = False,
) -> None:
    """Append one alert per matching pair of bargain and subscription.

    With `only_while_open`, the listing's event time must fall between the subscription's open and
    close times, regardless of when the listing arrives.
    """
    get_index = make_index_provider(job, subscriptions)

    def write_alerts(bargains_df: DataFrame, batch_id: str) -> None:
        alerts_df = alerts.deal_alerts(bargains_df, get_index(), only_while_open)
        sent.append(alerts_df.select(*alerts.ALERT_COLUMNS), batch_id)

    _for_each_bargain_batch(job, listings, rules, write_alerts)


def page_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of alerts shown on each subscriber's page."""
    return SnapshotTable(spark, path, _PAGE_SCHEMA)


def maintain_recent_alerts(
    job: StreamJob,
    listings: DataFrame,
    subscriptions: Subscriptions,
    pages: SnapshotTable,
    rules: Rules = DEFAULT_RULES,
    count: int = alerts.PAGE_SIZE,
) -> None:
    """Maintain the latest `count` alerts per subscriber, by event time rather than arrival."""
    get_index = make_index_provider(job, subscriptions)

    def update_pages(bargains_df: DataFrame, batch_id: str) -> None:
        current_df = pages.read().drop("alert_rank")
        candidates_df = alerts.get_page_candidates(
            bargains_df, get_index(), count
        ).unionByName(current_df)
        pages.replace(alerts.get_latest_alerts(candidates_df, count), batch_id)

    _for_each_bargain_batch(job, listings, rules, update_pages, "icon")


def _for_each_bargain_batch(
    job: StreamJob,
    listings: DataFrame,
    rules: Rules,
    handler: BatchHandler,
    *extra_columns: str,
) -> None:
    dedup_state = SeenOfferState(job, rules)
    price_aggregator = create_price_aggregator(job, rules)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with dedup_state.dedup(batch_id) as dedup:
            priced_df = build_priced_listings(
                select_cleaning_columns(
                    batch_df, *STASH_LOCATION_COLUMNS, *extra_columns
                ),
                rules,
                dedup,
            )
            priced_df = materialize(
                priced_df.select(*alerts.ALERT_INPUT_COLUMNS, *extra_columns)
            )
        is_bargain = alerts.is_bargain(rules)
        price_aggregator.process(
            priced_df,
            batch_id,
            lambda stats_df: handler(stats_df.filter(is_bargain), batch_id),
        )

    for_each_listing_batch(job, "alerts", listings, process_batch)


def alert_on_feed(
    job: StreamJob,
    pages: DataFrame,
    subscriptions: Subscriptions,
    items: UpsertTable,
    lookup: UpsertTable,
    sent: AppendTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Process feed pages into the item, lookup and alert tables without intermediate topics."""
    get_index = make_index_provider(job, subscriptions)
    dedup_state = SeenOfferState(job, rules)
    enrichment_aggregator = create_enrichment_aggregator(job, rules)
    price_aggregator = create_price_aggregator(job, rules)

    def upsert_items(enriched_df: DataFrame) -> None:
        valid_df = enriched_df.filter(is_finite(F.col("price")))
        items.upsert(valid_df.select(*ITEM_COLUMNS, "ts", "seq.*"))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        def write_stats_and_alerts(stats_df: DataFrame) -> None:
            materialized_df = materialize(stats_df)
            alerts_df = alerts.deal_alerts(
                materialized_df.filter(alerts.is_bargain(rules)), get_index()
            )
            run_in_parallel(
                lambda: lookup.upsert(
                    materialized_df.select(*STATS_COLUMNS, "ts", "seq.*")
                ),
                lambda: sent.append(alerts_df.select(*alerts.ALERT_COLUMNS), batch_id),
            )

        with dedup_state.dedup(batch_id) as dedup:
            market_df = materialize(build_market_listings(batch_df, rules, dedup))
        priced_df = market_df.filter("is_priced").select(*alerts.ALERT_INPUT_COLUMNS)
        run_in_parallel(
            lambda: enrichment_aggregator.process(market_df, batch_id, upsert_items),
            lambda: price_aggregator.process(
                priced_df, batch_id, write_stats_and_alerts
            ),
        )

    listings = listing_table(job.spark, f"{job.folder}/listings")
    flatten_feed(job, pages, listings)
    job.for_each_batch("alerts", listings.read_stream(), process_batch)


def alert_on_arrival(
    job: StreamJob,
    listing_records: DataFrame,
    subscriptions: Subscriptions,
    lookup: UpsertTable,
    sent: AppendTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Generate alerts using processing time, for records with unreliable event times.

    Each record's `ts` is replaced by its micro-batch's processing time. The batch's statistics are
    upserted into the lookup table, and its listings are then evaluated against that table. Alerts
    therefore depend on arrival time and are not deterministic across runs.
    """
    get_index = make_index_provider(job, subscriptions)
    dedup_state = SeenOfferState(job, rules)
    price_aggregator = create_price_aggregator(job, rules)

    def process_batch(decoded_df: DataFrame, batch_id: str) -> None:
        listings_df = records.records_to_listings(decoded_df).withColumn(
            "ts", F.col("taken_up_at")
        )
        with dedup_state.dedup(batch_id) as dedup:
            priced_df = build_priced_listings(
                select_cleaning_columns(listings_df, *STASH_LOCATION_COLUMNS),
                rules,
                dedup,
            )
            priced_df = materialize(priced_df.select(*alerts.ALERT_INPUT_COLUMNS))

        def write_stats_and_alerts(stats_df: DataFrame) -> None:
            lookup.upsert(stats_df.select(*STATS_COLUMNS, "ts", "seq.*"))
            deals_df = alerts.find_current_deals(
                priced_df, lookup.read(keys_of=priced_df), rules
            )
            sent.append(
                alerts.deal_alerts(deals_df, get_index()).select(*alerts.ALERT_COLUMNS),
                batch_id,
            )

        price_aggregator.process(priced_df, batch_id, write_stats_and_alerts)

    timestamped_df = listing_records.withColumn("taken_up_at", F.current_timestamp())
    for_each_record_batch(
        job, "listing_records", records.decode_listings(timestamped_df), process_batch
    )
