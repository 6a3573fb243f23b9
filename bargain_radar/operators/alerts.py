"""Detect bargain listings and build the alerts sent to subscribers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.json_text import encode_object, map_to_json_fields
from bargain_radar.functions.names import format_purchase_message
from bargain_radar.functions.prices import is_in_alert_band, is_at_most, is_deal
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.ordered import top_n_per_key
from bargain_radar.operators.running import running_price_stats
from bargain_radar.operators.subscriptions import SubscriptionIndex
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import (
    ALERT_ITEM_FIELDS,
    ITEM_COLUMNS,
    LISTING_ORDER,
    STATS_COLUMNS,
)
from bargain_radar.sources.scratch import materialize

# Priced listing columns required to build an alert, and the alert's output columns.
ALERT_INPUT_COLUMNS = (
    *("seq", "ts", "item_id", "clean_name", "price"),
    *("account_name", "note", "league", "stash_name", "x", "y"),
)
ALERT_COLUMNS = (
    *("sub_id", "seq", "ts", "item_id", "clean_name"),
    *("price", "avg_price", "std_price", "private_message"),
)

# Alert columns shown on a subscriber's page, and the number of alerts per page.
PAGE_COLUMNS = ("seq", "ts", "clean_name", "price", "private_message", "icon")
PAGE_SIZE = 10


def is_bargain(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the alert predicate for listings that have running price statistics."""
    return is_deal(rules) & (F.col("n") >= rules.min_count)


def bargain_listings(
    priced_listings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
    keys: Sequence[str] = ("clean_name",),
) -> DataFrame:
    """Return the listings that were bargains for their key when listed, with their statistics."""
    return running_price_stats(priced_listings, rules, history, keys).filter(
        is_bargain(rules)
    )


def deal_alerts(
    bargains: DataFrame, subscriptions: SubscriptionIndex, only_while_open: bool = False
) -> DataFrame:
    """Return one row per bargain and matching subscription, with the message to send the seller.

    With `only_while_open`, the subscription must also be open at the bargain's timestamp.
    """
    match = subscriptions.match_while_open if only_while_open else subscriptions.match
    with_message = bargains.withColumn("private_message", format_purchase_message())
    return match(materialize(with_message))


def get_latest_alerts(alerts: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return each subscriber's latest alerts, with `alert_rank` 1 for the most recent."""
    ranked = top_n_per_key(alerts, ["sub_id"], _newest_first(), limit, "alert_rank")
    return ranked.select("sub_id", "alert_rank", *PAGE_COLUMNS)


def get_page_candidates(
    bargains: DataFrame, subscriptions: SubscriptionIndex, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return alerts for the latest bargains per item name; only these can appear on a page."""
    latest_bargains = top_n_per_key(
        bargains, ["clean_name"], _newest_first(), limit, "name_rank"
    )
    return deal_alerts(latest_bargains, subscriptions).select("sub_id", *PAGE_COLUMNS)


def _newest_first() -> list[Column]:
    return [F.col(name).desc() for name in LISTING_ORDER]


def find_current_deals(
    items: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the items that are deals according to a lookup table of price statistics.

    `lookup` has one row per item name. `below_threshold` flags the items that are also priced at
    or below the stricter stored threshold.
    """
    candidates = items.filter(is_in_alert_band(F.col("price"), rules))
    return (
        lookup_join(
            candidates, lookup.select(*STATS_COLUMNS), ["clean_name"], ["item_id"]
        )
        .filter(is_deal(rules))
        .withColumn("below_threshold", is_at_most(F.col("price"), F.col("threshold")))
    )


def alert_payload() -> Column:
    """Build the JSON payload: the subscriber's `id`, and the item row as JSON text in `value`."""
    item_json = encode_object(map_to_json_fields(ALERT_ITEM_FIELDS, ITEM_COLUMNS))
    return encode_object({"id": F.col("sub_id").cast("string"), "value": item_json})
