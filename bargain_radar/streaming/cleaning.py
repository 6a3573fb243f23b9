"""Streaming jobs that deduplicate raw listings and separate late rows from on-time rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions.times import shift_timestamp
from bargain_radar.operators.market import build_market_listings
from bargain_radar.operators.ordered import max_before, scan_table
from bargain_radar.operators.validation import (
    filter_invalid_listings,
    filter_valid_listings,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import materialize
from bargain_radar.sources.tables import AppendTable
from bargain_radar.streaming.job import BatchHandler, StreamJob, is_parquet_scan
from bargain_radar.streaming.repeats import SeenOfferState


def for_each_listing_batch(
    job: StreamJob, name: str, listings: DataFrame, handle: BatchHandler
) -> None:
    """Start a query that passes each batch to `handle` and copies invalid listings to quarantine."""
    quarantine = job.quarantine("listings")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        run_in_parallel(
            lambda: handle(batch_df, batch_id),
            lambda: quarantine.append(filter_invalid_listings(batch_df), batch_id),
        )

    job.for_each_batch(
        name, listings, process_batch, copy=not is_parquet_scan(listings)
    )


def market_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of cleaned listings, which downstream jobs can read as a stream."""
    return AppendTable(spark, path, schemas.MARKET_SCHEMA)


def clean_listings(
    job: StreamJob,
    listings: DataFrame,
    market: AppendTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append each new offer to the market table and quarantine invalid listings."""
    seen_offers = SeenOfferState(job, rules)

    def clean_batch(batch_df: DataFrame, batch_id: str) -> None:
        with seen_offers.dedup(batch_id) as dedup:
            cleaned = build_market_listings(
                batch_df.select(*schemas.OFFER_COLUMNS), rules, dedup
            )
            market.append(cleaned.select(*schemas.MARKET_COLUMNS), batch_id)

    for_each_listing_batch(job, "clean", listings, clean_batch)


def first_sighting_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table holding the first occurrence of each offer per window."""
    offer_fields = "account_name string, item_id string, note string"
    return AppendTable(
        spark, path, f"seq bigint, ts timestamp, {offer_fields}, window_start timestamp"
    )


def dedup_per_window(
    job: StreamJob,
    listings: DataFrame,
    passed: AppendTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append the first occurrence of each offer per window and quarantine invalid listings."""
    seen_offers = SeenOfferState(job, rules)

    def dedup_batch(batch_df: DataFrame, batch_id: str) -> None:
        offers = filter_valid_listings(batch_df).select(
            "seq", "ts", "account_name", "item_id", "note"
        )
        deduped = seen_offers.first_per_window(offers, batch_id)
        run_in_parallel(
            lambda: passed.append(deduped, batch_id),
            lambda: seen_offers.add(offers, batch_id),
        )

    for_each_listing_batch(job, "dedup", listings, dedup_batch)


def late_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of late listings and their delays."""
    return AppendTable(
        spark,
        path,
        f"{schemas.LISTINGS_SCHEMA}, newest_ts timestamp, late_seconds bigint",
    )


def divert_late_listings(
    job: StreamJob,
    listings: DataFrame,
    on_time: AppendTable,
    late: AppendTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Route listings to the `on_time` or `late` table.

    A listing is late if it lags the maximum event time of earlier arrivals by more than one dedup
    window. Late rows get that maximum as `newest_ts` and the lag as `late_seconds`. Spark's
    watermark only advances between batches, so it would make the result depend on batch boundaries.
    """
    max_ts_state = job.state("newest_time", "ts timestamp")
    is_late = F.col("newest_ts") > shift_timestamp("ts", rules.dedup_window.size)
    late_seconds = F.expr("(unix_micros(newest_ts) - unix_micros(ts)) div 1000000")

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        previous_max_ts = (
            max_ts_state.read(before=batch_id).select(F.max("ts")).scalar()
        )
        running_max = scan_table(
            batch_df.select("seq", "ts"), "seq", {"newest_ts": max_before(F.col("ts"))}
        )
        delays = materialize(
            running_max.withColumn(
                "newest_ts", F.greatest("newest_ts", previous_max_ts)
            )
            .filter(is_late)
            .select("seq", "newest_ts", late_seconds.alias("late_seconds"))
        )
        new_max_ts = batch_df.select(F.max("ts").alias("ts")).select(
            F.greatest("ts", previous_max_ts)
        )
        run_in_parallel(
            lambda: on_time.append(batch_df.join(delays, "seq", "left_anti"), batch_id),
            lambda: late.append(batch_df.join(delays, "seq"), batch_id),
            lambda: max_ts_state.replace(new_max_ts.toDF("ts"), batch_id),
        )

    job.for_each_batch("divert", listings, route_batch)
