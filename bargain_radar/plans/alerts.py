"""Queries on bargains, subscriptions and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.analytics import alert_studies
from bargain_radar.functions.prices import is_in_alert_band
from bargain_radar.jobs import backfill
from bargain_radar.operators import alerts
from bargain_radar.operators.market import build_priced_listings
from bargain_radar.operators.subscriptions import SubscriptionIndex, with_status
from bargain_radar.plans.shared import (
    read_cleaning_columns,
    read_listings,
    read_priced,
    read_running_stats,
    read_subscriptions,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import STASH_LOCATION_COLUMNS
from bargain_radar.sources.inputs import read_table
from bargain_radar.sources.scratch import materialize_if_large, create_scratch_folder

_BARGAIN_STATS_COLUMNS = ("clean_name", "price", "n", "avg_price", "std_price")


def _find_stored_deals(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_table(spark, folder, "stored_items"), read_table(
        spark, folder, "stored_stats"
    )
    return alerts.find_current_deals(*tables)


def validate_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each subscription's name pattern."""
    return with_status(read_subscriptions(spark, folder)).select(
        "sub_id", "name_pattern", "status"
    )


def match_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Match each subscription's name pattern against the stored items in the alert price band."""
    items = read_table(spark, folder, "stored_items").select(
        "item_id", "clean_name", "price"
    )
    candidates = items.filter(is_in_alert_band(F.col("price"), DEFAULT_RULES))
    matches = SubscriptionIndex(read_subscriptions(spark, folder)).match(candidates)
    return matches.select("sub_id", *items.columns)


def stored_item_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored items that qualify as deals against the stored price statistics."""
    item_cols = ("item_id", "clean_name", "account_name", "price")
    return _find_stored_deals(spark, folder).select(
        *item_cols, "avg_price", "std_price", "below_threshold"
    )


def stored_deal_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Build an alert payload for each currently stored deal and matching subscription."""
    index = SubscriptionIndex(read_subscriptions(spark, folder))
    matches = index.match(_find_stored_deals(spark, folder))
    return matches.select("sub_id", "item_id", alerts.alert_payload().alias("payload"))


def bargain_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that were bargains against their item name's point-in-time statistics."""
    listings_with_stats = read_running_stats(spark, folder, "item_id", "account_name")
    bargains = listings_with_stats.filter(alerts.is_bargain())
    return bargains.select(
        "seq", "ts", "item_id", "account_name", *_BARGAIN_STATS_COLUMNS
    )


def league_bargains(spark: SparkSession, folder: str) -> DataFrame:
    """Return bargains across all leagues, using per-league price statistics."""
    listing_cols = ("seq", "ts", "league", "item_id")
    priced = build_priced_listings(
        read_cleaning_columns(spark, folder), Rules(league="")
    )
    priced = materialize_if_large(priced.select(*listing_cols, "clean_name", "price"))
    return alerts.bargain_listings(priced, keys=["league", "clean_name"]).select(
        *listing_cols, *_BARGAIN_STATS_COLUMNS
    )


def deal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert backfill and return one alert per bargain and matching subscription."""
    inputs = read_listings(spark, folder), read_subscriptions(spark, folder)
    outputs = backfill.replay_alerts(*inputs, create_scratch_folder(spark, "alerts"))
    return outputs["alerts"].select(*alerts.ALERT_COLUMNS)


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent alerts for each subscription."""
    priced = read_priced(spark, folder, *STASH_LOCATION_COLUMNS, "icon")
    priced = materialize_if_large(priced.select(*alerts.ALERT_INPUT_COLUMNS, "icon"))
    index = SubscriptionIndex(read_subscriptions(spark, folder))
    return alerts.get_latest_alerts(
        alerts.get_page_candidates(alerts.bargain_listings(priced), index)
    )


def subscription_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alerts per subscription and day, including the cheapest bargain."""
    index = SubscriptionIndex(read_subscriptions(spark, folder))
    return alert_studies.build_subscription_digest(
        bargain_listings(spark, folder), index
    )


def alert_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest stricter and looser alert rules against the listing history."""
    return alert_studies.backtest_rules(read_running_stats(spark, folder))


def alert_timing_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listing's alert outcome when the lookup table is stale, in sync or ahead."""
    return alert_studies.compare_stats_lookup_timing(read_running_stats(spark, folder))


def resold_bargains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bargains later relisted by another seller, with their resale prices."""
    listings_with_stats = read_running_stats(spark, folder, "item_id", "account_name")
    return alert_studies.resold_bargains(listings_with_stats)
