"""Queries on the `listings` table: name and price parsing, deduplication, counts and statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.functions.names import format_purchase_message
from bargain_radar.functions.prices import is_finite
from bargain_radar.jobs import backfill
from bargain_radar.jobs.daily_prices import DailyPriceTable
from bargain_radar.operators import dedup, market, running, statistics
from bargain_radar.plans.shared import (
    MARKET_RESULT_COLUMNS,
    PER_WINDOW_RESULT_COLUMNS,
    read_cleaning_columns,
    read_listings,
    read_priced,
    read_running_stats,
    read_sightings,
)
from bargain_radar.schemas import ITEM_COLUMNS, STASH_LOCATION_COLUMNS
from bargain_radar.sources.scratch import materialize_if_large, create_scratch_folder


def clean_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized display name of each listing."""
    return market.with_clean_name(read_listings(spark, folder)).select(
        "seq", "clean_name"
    )


def note_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each listing's note into amount, currency and price."""
    priced = market.with_price(read_listings(spark, folder))
    return priced.select("seq", "amount", "currency", "price")


def purchase_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the purchase message to send to each listing's seller."""
    listings = market.with_clean_name(read_listings(spark, folder))
    return listings.select("seq", format_purchase_message().alias("private_message"))


def dedup_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sightings, keeping only new offers."""
    output_cols = ("seq", "ts", "account_name", "item_id", "note", "league")
    return dedup.new_offers(read_sightings(spark, folder).select(*output_cols))


def dedup_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first sighting of each offer per dedup window."""
    return dedup.first_per_window(read_sightings(spark, folder)).select(
        *PER_WINDOW_RESULT_COLUMNS
    )


def sighting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count sightings per offer and dedup window."""
    return dedup.sighting_counts(read_sightings(spark, folder))


def market_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the market backfill and return the cleaned listing table."""
    output_path = create_scratch_folder(spark, "market")
    outputs = backfill.build_market_table(read_listings(spark, folder), output_path)
    return outputs["market"].select(*MARKET_RESULT_COLUMNS)


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count new offers per item type and six-hour window."""
    return statistics.type_counts(
        market.filter_market_offers(read_cleaning_columns(spark, folder))
    )


def price_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, sum and sum of squares of prices per item name and six-hour window."""
    return statistics.price_moments(read_priced(spark, folder))


def price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation and low-price threshold per name and six-hour window."""
    return statistics.price_stats(read_priced(spark, folder))


def running_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new offer with the running count of recent offers of the same item type."""
    offers = market.filter_market_offers(read_cleaning_columns(spark, folder)).select(
        "seq", "ts", "type_line"
    )
    return running.with_running_type_counts(materialize_if_large(offers))


def enriched_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every item table row version: new offers with type count and purchase message."""
    cleaned = market.build_market_listings(
        read_cleaning_columns(spark, folder, *STASH_LOCATION_COLUMNS, "icon")
    )
    enriched = running.enrich_listings(materialize_if_large(cleaned)).filter(
        is_finite(F.col("price"))
    )
    return enriched.select("seq", "ts", *ITEM_COLUMNS)


def running_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced offer with the point-in-time statistics for its item name."""
    return read_running_stats(spark, folder)


def running_values_all_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running count and statistics for each new offer in each of its six windows."""
    cleaned = market.build_market_listings(read_cleaning_columns(spark, folder))
    return running.running_values_all_windows(cleaned)


def rebuild_item_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the item table from the listing history and return it."""
    output_path = create_scratch_folder(spark, "items")
    return backfill.rebuild_items(read_listings(spark, folder), output_path)["items"]


def rebuild_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the price lookup table from the listing history and return it."""
    output_path = create_scratch_folder(spark, "lookup")
    return backfill.rebuild_lookup(read_listings(spark, folder), output_path)["lookup"]


def refresh_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily price table after loading the listing history in three increments."""
    listings = read_listings(spark, folder)
    table = DailyPriceTable(spark, create_scratch_folder(spark, "daily"))
    for last_seq in listings.approxQuantile("seq", [1 / 3, 2 / 3], 0.01):
        table.refresh(listings.filter(F.col("seq") <= int(last_seq)))
    table.refresh(listings)
    return table.read().drop("loaded_through")
