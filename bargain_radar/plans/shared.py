"""Input readers and result columns shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from bargain_radar.operators import market, running
from bargain_radar.operators.validation import filter_valid_listings
from bargain_radar.sources.inputs import read_table
from bargain_radar.sources.scratch import materialize_if_large

MARKET_RESULT_COLUMNS = (
    *("seq", "ts", "item_id", "account_name", "league", "type_line", "note"),
    *("clean_name", "currency", "price", "is_priced"),
)
PER_WINDOW_RESULT_COLUMNS = (
    "seq",
    "window_start",
    "ts",
    "account_name",
    "item_id",
    "note",
)


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def read_cleaning_columns(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    """Read listings, selecting only the columns required for cleaning plus `extra_cols`."""
    return market.select_cleaning_columns(read_listings(spark, folder), *extra_cols)


def read_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid listings from all leagues, including duplicates."""
    return filter_valid_listings(read_listings(spark, folder))


def read_priced(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read new offers that have a valid price."""
    return market.build_priced_listings(
        read_cleaning_columns(spark, folder, *extra_cols)
    )


def read_running_stats(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read priced offers with point-in-time statistics for their item name, plus `extra_cols`."""
    priced = read_priced(spark, folder).select(
        "seq", "ts", "clean_name", "price", *extra_cols
    )
    return running.running_price_stats(materialize_if_large(priced))


def read_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriptions")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")
