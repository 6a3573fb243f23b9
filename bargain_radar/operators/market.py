"""Transform raw listings into the cleaned listings used by counts, statistics and alerts.

Every transform here passes unrecognized columns through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions import prices
from bargain_radar.functions.evaluation import with_column_no_pushdown
from bargain_radar.functions.names import clean_name
from bargain_radar.operators.dedup import new_offers
from bargain_radar.operators.validation import (
    REQUIRED_LISTING_COLUMNS,
    filter_valid_listings,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import LISTING_ORDER

# Deduplicates listings into new offers. Streams pass their own, which keeps state across batches.
DedupFn = Callable[[DataFrame, Rules], DataFrame]


def select_cleaning_columns(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed for cleaning plus `extra_columns`, to avoid shuffling unused ones."""
    columns = (*LISTING_ORDER, *REQUIRED_LISTING_COLUMNS, "note", *extra_columns)
    return listings.select(*dict.fromkeys(columns))


def with_clean_name(listings: DataFrame) -> DataFrame:
    """Add `clean_name`, the name shown to subscribers and used to group prices."""
    return listings.withColumn("clean_name", clean_name())


def with_price(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `amount` and `currency` parsed from the note, and `price` in the base currency.

    A note without a price yields a negative sentinel price; a null note yields nulls.
    """
    note_lower = F.lower("note")
    parsed_note = F.struct(
        prices.parse_note_amount("note").alias("amount"),
        prices.parse_note_currency(note_lower, rules.currencies).alias("currency"),
        prices.is_buyout(note_lower).alias("is_buyout"),
    )
    converted = prices.convert_to_chaos(
        F.col("_note.amount"), F.col("_note.currency"), rules.currencies
    )
    is_buyout = F.col("_note.is_buyout")
    price = F.when(~is_buyout, prices.NO_BUYOUT).when(
        is_buyout, F.coalesce(converted, F.lit(prices.UNKNOWN_CURRENCY))
    )
    return with_column_no_pushdown(listings, "_note", parsed_note).select(
        *listings.columns, "_note.amount", "_note.currency", price.alias("price")
    )


def has_known_currency(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the note contains a known currency (case-insensitive substring match)."""
    return prices.parse_note_currency(F.lower("note"), rules.currencies).isNotNull()


def in_league(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the league contains `rules.league` (case-sensitive)."""
    return F.col("league").contains(rules.league)


def filter_market_offers(
    listings: DataFrame, rules: Rules = DEFAULT_RULES, dedup_fn: DedupFn = new_offers
) -> DataFrame:
    """Return the deduplicated offers with a known currency in the configured leagues.

    The note is part of the deduplication key, so filters on it can run before the shuffle. The
    league is not: a listing in another league still makes the next one a duplicate.
    """
    candidates = filter_valid_listings(listings).filter(has_known_currency(rules))
    return dedup_fn(candidates, rules).filter(in_league(rules))


def build_market_listings(
    listings: DataFrame, rules: Rules = DEFAULT_RULES, dedup_fn: DedupFn = new_offers
) -> DataFrame:
    """Return the market offers with `clean_name`, `amount`, `currency`, `price` and `is_priced`."""
    priced = with_price(filter_market_offers(listings, rules, dedup_fn), rules)
    return with_clean_name(priced).withColumn(
        "is_priced", prices.is_priced(F.col("price"))
    )


def build_priced_listings(
    listings: DataFrame, rules: Rules = DEFAULT_RULES, dedup_fn: DedupFn = new_offers
) -> DataFrame:
    """Return the market listings with a finite, non-negative price."""
    buyouts = listings.filter(prices.is_buyout(F.lower("note")))
    return build_market_listings(buyouts, rules, dedup_fn).filter("is_priced")
