"""Backfill jobs that build tables from historical data.

Each job writes `SnapshotTable`s under its output directory and returns them by name. A table is
replaced only after all its rows are written, so an interrupted run leaves the previous snapshot
in place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions.names import format_purchase_message
from bargain_radar.functions.prices import is_finite
from bargain_radar.functions.times import utc_day
from bargain_radar.operators import alerts, records
from bargain_radar.operators.changes import (
    compute_item_changes,
    deduplicate_writes_per_second,
)
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_market_listings,
    build_priced_listings,
)
from bargain_radar.operators.ordered import latest_per_key
from bargain_radar.operators.running import with_running_type_counts
from bargain_radar.operators.statistics import compute_latest_price_stats
from bargain_radar.operators.subscriptions import SubscriptionIndex
from bargain_radar.operators.validation import filter_accepted, filter_invalid_listings
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import (
    materialize,
    materialize_if_large,
    scratch_scope,
)
from bargain_radar.sources.tables import write_snapshots


@scratch_scope()
def decode_listing_topic(
    listing_records: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Decode a topic into typed `listings`, and write invalid records to `rejected_records`."""
    decoded = materialize_if_large(
        records.decode_listings(records.deduplicate_records(listing_records))
    )
    return write_snapshots(
        output,
        listings=filter_accepted(decoded).drop("msg_value"),
        rejected_records=records.get_rejected_records(decoded),
    )


@scratch_scope()
def build_market_table(
    listings: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the cleaned listings to `market`, and the invalid ones to `rejected_listings`."""
    return write_snapshots(
        output,
        market=_prepare_market_listings(listings, rules).select("*", _utc_day_column()),
        rejected_listings=filter_invalid_listings(listings),
    )


@scratch_scope()
def replay_alerts(
    listings: DataFrame,
    subscriptions: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write the `alerts`, `rejected_listings` and `rejected_subscriptions` tables."""

    def find_bargains() -> DataFrame:
        priced = build_priced_listings(
            select_cleaning_columns(listings, *schemas.STASH_LOCATION_COLUMNS), rules
        )
        bargains = alerts.bargain_listings(
            materialize_if_large(priced.select(*alerts.ALERT_INPUT_COLUMNS)), rules
        )
        with_message = bargains.withColumn("private_message", format_purchase_message())
        return materialize(with_message.select(*alerts.ALERT_COLUMNS[1:]))

    bargains, index, snapshots = run_in_parallel(
        find_bargains,
        lambda: SubscriptionIndex(subscriptions),
        lambda: write_snapshots(
            output, rejected_listings=filter_invalid_listings(listings)
        ),
    )
    matched_alerts = index.match(bargains).select(
        *alerts.ALERT_COLUMNS, _utc_day_column()
    )
    return snapshots | write_snapshots(
        output, alerts=matched_alerts, rejected_subscriptions=index.rejected
    )


@scratch_scope()
def rebuild_items(
    listings: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the latest enriched listing for each item to `items`."""
    market = materialize_if_large(_prepare_market_listings(listings, rules))
    enriched = with_running_type_counts(market, rules).filter(is_finite(F.col("price")))
    latest = latest_per_key(enriched, ["item_id"], schemas.LISTING_ORDER)
    items = latest.withColumn("private_message", format_purchase_message())
    key_column, *value_columns = schemas.ITEM_COLUMNS
    return write_snapshots(
        output, items=items.select(key_column, "seq", "ts", *value_columns)
    )


@scratch_scope()
def rebuild_lookup(
    listings: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the latest price statistics for each item name to `lookup`."""
    stats = compute_latest_price_stats(
        build_priced_listings(select_cleaning_columns(listings), rules), rules
    )
    return write_snapshots(output, lookup=stats)


@scratch_scope()
def derive_change_feed(
    enriched_records: DataFrame, items: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write the `changes` that a topic makes to an item table, with full old and new row images.

    Changes to an item within the same clock second are collapsed into one.
    """
    writes = deduplicate_writes_per_second(
        filter_accepted(records.decode_items(enriched_records))
    )
    return write_snapshots(output, changes=compute_item_changes(writes, items))


def _prepare_market_listings(listings: DataFrame, rules: Rules) -> DataFrame:
    cleaned = build_market_listings(listings.select(*schemas.OFFER_COLUMNS), rules)
    return cleaned.select(*schemas.MARKET_COLUMNS)


def _utc_day_column() -> Column:
    return utc_day("ts").alias("utc_day")
