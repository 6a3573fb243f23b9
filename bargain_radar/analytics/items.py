"""Item-level reports: price history and live offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.prices import is_in_alert_band
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.market import with_clean_name, with_price
from bargain_radar.operators.ordered import (
    following,
    latest_per_key,
    previous,
    scan,
    sum_before,
    sum_of_others,
    top_n_per_key,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import LISTING_ORDER
from bargain_radar.sources.scratch import materialize_if_large


def build_price_history(priced_listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per item, with a new version on each seller or price change."""
    tracked_fields = F.struct("account_name", "price")
    is_new_version = ~tracked_fields.eqNullSafe(F.col("last_terms"))
    row_index, one = F.col("place"), F.lit(1)
    versions = scan(
        materialize_if_large(
            priced_listings.select("item_id", *LISTING_ORDER, "account_name", "price")
        ),
        ["item_id"],
        LISTING_ORDER,
        {
            "last_terms": previous(tracked_fields),
            "place": sum_before(one),
            "others": sum_of_others(one),
        },
        {
            "earlier_versions": sum_before(is_new_version.cast("int")),
            "next": following(F.when(is_new_version, F.struct("ts", row_index))),
        },
    )
    return versions.filter(is_new_version).select(
        "item_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *("seq", "account_name", "price"),
        F.col("last_terms.price").alias("previous_price"),
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        (F.coalesce("next.place", F.col("others") + 1) - row_index).alias(
            "listing_count"
        ),
    )


def cheapest_live_offers(
    listings: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` cheapest live offers per league and name.

    An offer is live if it appears in the latest snapshot of its stash.
    """
    latest_snapshots = listings.groupBy("stash_id").agg(F.max("ts").alias("ts"))
    latest_listings = with_price(
        latest_per_key(listings, ["item_id"], LISTING_ORDER), rules
    )
    offer_cols = ("seq", "item_id", "account_name", "price")
    group_keys = ["league", "clean_name"]
    offers = with_clean_name(
        latest_listings.filter(is_in_alert_band(F.col("price"), rules))
    )
    offers = materialize_if_large(
        offers.select(*group_keys, *offer_cols, "stash_id", "ts")
    )
    live_offers = materialize_if_large(
        lookup_join(offers, latest_snapshots, ["stash_id", "ts"], ["seq"])
    )
    offer_counts = live_offers.groupBy(group_keys).agg(
        F.count("*").alias("offer_count")
    )
    cheapest = top_n_per_key(
        live_offers, group_keys, ["price", *LISTING_ORDER], top_n, "offer_rank"
    )
    return cheapest.join(offer_counts, group_keys).select(
        *group_keys, "offer_rank", *offer_cols, "offer_count"
    )
