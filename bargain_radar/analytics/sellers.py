"""Reports on seller activity and trading relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.operators.alerts import bargain_listings
from bargain_radar.operators.graph import connected_components
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_market_listings,
)
from bargain_radar.operators.ordered import scan, sum_of_others
from bargain_radar.operators.validation import filter_valid_listings
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import LISTING_ORDER
from bargain_radar.sources.scratch import materialize_if_large


def summarize_seller_activity(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count valid listings, cleaned market listings and bargains per seller."""
    seller_stats = (
        filter_valid_listings(listings)
        .groupBy("account_name")
        .agg(
            F.count("*").alias("sighting_count"),
            F.count_distinct("item_id").alias("item_count"),
            F.count_distinct("stash_id").alias("stash_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    required_cols = (*LISTING_ORDER, "account_name", "clean_name", "price", "is_priced")
    market_df = materialize_if_large(
        build_market_listings(select_cleaning_columns(listings), rules).select(
            *required_cols
        )
    )
    bargains = bargain_listings(market_df.filter("is_priced"), rules)
    for count_col, df in (("market_count", market_df), ("bargain_count", bargains)):
        counts = df.groupBy("account_name").agg(F.count("*").alias(count_col))
        seller_stats = seller_stats.join(counts, "account_name", "left").fillna(
            0, count_col
        )
    return seller_stats.select(
        *("account_name", "sighting_count", "item_count", "stash_count"),
        *("market_count", "bargain_count", "first_ts", "last_ts"),
    )


def find_trade_groups(listings: DataFrame) -> DataFrame:
    """Group accounts into connected components, linking those that have held the same item.

    Each holder of an item gets a single edge, to the holder whose name sorts first. This yields
    the same components as adding an edge for every pair of holders.
    """
    holdings = materialize_if_large(
        listings.select("item_id", "account_name").distinct()
    )
    shared_items = (
        holdings.groupBy("item_id")
        .agg(F.min("account_name").alias("b"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(holdings, shared_items, ["item_id"], ["account_name"])
    components = connected_components(
        edges.select(F.col("account_name").alias("a"), "b")
    )
    members = (
        holdings.select("account_name")
        .distinct()
        .join(
            components.withColumnRenamed("node", "account_name"), "account_name", "left"
        )
        .select("account_name", F.coalesce("label", "account_name").alias("group_name"))
    )
    scan_aggs = {"group_size": sum_of_others(F.lit(1))}
    members_with_size = scan(
        materialize_if_large(members), ["group_name"], ["account_name"], scan_aggs
    )
    return members_with_size.withColumn("group_size", F.col("group_size") + 1)
