"""Reporting queries on prices, items, sellers and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.analytics import items, prices, quality, sellers, sketches
from bargain_radar.operators import dedup, feed, records
from bargain_radar.operators.subscriptions import with_status
from bargain_radar.operators.validation import validate_listings
from bargain_radar.plans.shared import read_listings, read_priced, read_sightings
from bargain_radar.sources.inputs import read_table, repartition_small_scan


def hourly_price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open, high, low, close and median price per item name and hour."""
    return prices.hourly_candles(read_priced(spark, folder))


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of price change for each item name."""
    return prices.price_trends(read_priced(spark, folder))


def implied_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the daily exchange rates implied by listing prices with the fixed rates."""
    return prices.implied_rates(read_priced(spark, folder))


def clipped_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price mean and standard deviation per item name, excluding outliers."""
    return prices.clipped_stats(read_priced(spark, folder))


def item_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per period in which an item's seller and price were unchanged."""
    return items.build_price_history(read_priced(spark, folder))


def listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each offer's sightings, returning the time range and count per session."""
    offer_cols = ("seq", "account_name", "item_id", "note")
    sessions = dedup.sessionize_offers(
        read_sightings(spark, folder).select(*offer_cols, "ts")
    )
    first_ts = F.col("ts").alias("first_ts")
    return sessions.select(
        *offer_cols, first_ts, "last_seq", "last_ts", "sighting_count"
    )


def cheapest_live_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five cheapest active offers per league and item name."""
    return items.cheapest_live_offers(read_sightings(spark, folder))


def seller_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each seller's listings, market offers and bargains."""
    return sellers.summarize_seller_activity(read_listings(spark, folder))


def seller_trade_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts connected by item transfers."""
    return sellers.find_trade_groups(read_sightings(spark, folder))


def listing_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly drop-off at each stage of the listing-to-alert funnel."""
    return quality.listing_funnel(read_listings(spark, folder))


def dedup_inflation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much per-window deduplication would inflate counts and shift means."""
    return quality.measure_dedup_inflation(read_listings(spark, folder))


def unpriced_note_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the note patterns that cannot be parsed into a price."""
    return quality.summarize_unpriced_notes(read_listings(spark, folder))


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find cases where name normalization merges distinct items or splits a single item."""
    return quality.name_collisions(read_listings(spark, folder))


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each partition of the three topics for lost, redelivered and out-of-order records."""
    topic_names = ("listing_records", "enriched_records", "stats_records")
    return quality.audit_delivery(
        {name: read_table(spark, folder, name) for name in topic_names}
    )


def record_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and data types in the listing records."""
    return quality.profile_fields(read_table(spark, folder, "listing_records"))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the jobs would reject per input, day and reason, ignoring redeliveries."""

    def read_deduplicated(table_name: str) -> DataFrame:
        return records.deduplicate_records(read_table(spark, folder, table_name))

    def select_reject_reason(validated_df: DataFrame, ts_col: str) -> DataFrame:
        reason = F.nullif("status", F.lit("ok")).alias("reject_reason")
        return validated_df.select(F.col(ts_col).alias("ts"), reason)

    pages = feed.parse_pages(
        repartition_small_scan(read_table(spark, folder, "feed_pages"))
    )
    subscriptions = with_status(read_table(spark, folder, "subscriptions"))
    return quality.rejection_summary(
        {
            "feed_pages": select_reject_reason(pages, "fetched_at"),
            "subscriptions": select_reject_reason(subscriptions, "opened_at"),
            "listings": validate_listings(read_listings(spark, folder)),
            "listing_records": records.decode_listings(
                read_deduplicated("listing_records")
            ),
            "enriched_records": records.decode_items(
                read_deduplicated("enriched_records")
            ),
            "stats_records": records.decode_stats(read_deduplicated("stats_records")),
        }
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per item name and six-hour window."""
    return sketches.estimate_price_quantiles(read_priced(spark, folder))


def approx_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct seller, item and name counts per league and six-hour window."""
    return sketches.estimate_market_breadth(read_sightings(spark, folder))


def approx_hot_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find the item names that account for at least 1% of a day's sightings."""
    return sketches.find_frequent_names(read_sightings(spark, folder))
