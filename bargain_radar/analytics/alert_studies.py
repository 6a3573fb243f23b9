"""Backtests of the alert rule and reports on the alerts it produces."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.prices import is_in_alert_band, is_cheap
from bargain_radar.functions.times import MINUTE, to_period_index, utc_day
from bargain_radar.operators.alerts import is_bargain
from bargain_radar.operators.ordered import following, previous, scan
from bargain_radar.operators.subscriptions import SubscriptionIndex
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import LISTING_ORDER
from bargain_radar.sources.scratch import materialize, materialize_if_large


def backtest_rules(
    listings_with_stats: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sigmas: Sequence[float] = (0.5, 1, 1.5, 2, 3),
    min_counts: Sequence[int] = (1, 2, 5, 10, 30),
) -> DataFrame:
    """Summarize the listings that would trigger an alert for each (sigmas, min_count) pair."""
    param_grid = F.array(
        *(
            F.struct(
                F.lit(float(sigma)).alias("sigmas"), F.lit(min_count).alias("min_count")
            )
            for sigma in sigmas
            for min_count in min_counts
        )
    )
    price, mean = F.col("price"), F.col("avg_price")
    is_hit = is_cheap(price, mean, F.col("std_price"), F.col("sigmas"))
    hits = (
        listings_with_stats.filter(is_in_alert_band(price, rules))
        .select("*", F.inline(param_grid))
        .filter(is_hit & (F.col("n") >= F.col("min_count")))
        .select(
            "sigmas",
            "min_count",
            "clean_name",
            F.try_divide(price, mean).alias("ratio"),
        )
    )
    grid_df = listings_with_stats.sparkSession.range(1, numPartitions=1).select(
        F.inline(param_grid)
    )
    return (
        hits.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("sigmas", "min_count")
        .agg(
            F.count("clean_name").alias("hit_count"),
            F.count_distinct("clean_name").alias("name_count"),
            F.avg("ratio").alias("mean_price_ratio"),
        )
    )


def compare_stats_lookup_timing(
    listings_with_stats: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each listing against lagging, current and look-ahead price statistics.

    `behind` uses the statistics as of the previous listing with the same name, `level` as of the
    listing itself, and `ahead` as of the end of the clock minute. A marker row at the start of
    each minute carries the end-of-minute statistics, so one scan resolves `behind` and `ahead`.
    """
    current_stats = F.struct("avg_price", "std_price").alias("level")
    listings = materialize(
        listings_with_stats.select("clean_name", *LISTING_ORDER, "price", current_stats)
    )
    minute = F.timestamp_seconds(to_period_index("ts", MINUTE) * MINUTE)
    minute_end_stats = listings.groupBy("clean_name", minute.alias("minute")).agg(
        F.max_by("level", F.struct(*LISTING_ORDER)).alias("ahead")
    )
    timeline = listings.unionByName(
        materialize_if_large(minute_end_stats).withColumnRenamed("minute", "ts"),
        allowMissingColumns=True,
    )
    scan_aggs = {"behind": previous(F.col("level")), "ahead": previous(F.col("ahead"))}

    def build_deal_flag(timing: str) -> Column:
        stats = F.col(timing)
        is_deal = is_cheap(
            F.col("price"), stats["avg_price"], stats["std_price"], rules.alert_sigmas
        )
        return is_deal.alias(f"deal_{timing}")

    return (
        scan(timeline, ["clean_name"], LISTING_ORDER, scan_aggs)
        .filter(is_in_alert_band(F.col("price"), rules))
        .select(
            "seq",
            "clean_name",
            "price",
            *map(build_deal_flag, ("behind", "level", "ahead")),
        )
    )


def resold_bargains(
    listings_with_stats: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each resold bargain with the first later listing of its item by another seller.

    The resale is the item's next listing where the seller changes, so no self-join is needed.
    """
    offer_cols = ("seq", "ts", "account_name", "price")
    bargain_flag = is_bargain(rules).alias("is_bargain")
    listings = listings_with_stats.select(
        *offer_cols, "item_id", "clean_name", bargain_flag
    )
    seller_changed = F.col("account_name") != F.col("last_seller")
    return (
        scan(
            materialize_if_large(listings),
            ["item_id"],
            LISTING_ORDER,
            {"last_seller": previous(F.col("account_name"))},
            {"resale": following(F.when(seller_changed, F.struct(*offer_cols)))},
        )
        .filter(F.col("is_bargain") & F.col("resale").isNotNull())
        .select(
            *("seq", "item_id", "clean_name", "price"),
            F.col("resale.seq").alias("resale_seq"),
            F.col("resale.ts").alias("resale_ts"),
            F.col("resale.account_name").alias("resale_account"),
            F.col("resale.price").alias("resale_price"),
            F.try_divide("resale.price", "price").alias("price_ratio"),
        )
    )


def build_subscription_digest(
    bargains: DataFrame, subscriptions: SubscriptionIndex
) -> DataFrame:
    """Return match counts and the cheapest bargain per subscription and UTC day.

    Aggregates are computed once per pattern, regardless of how many subscribers share it.
    """
    candidates = materialize(
        bargains.select(*LISTING_ORDER, "item_id", "clean_name", "price")
    )
    pattern_stats = (
        subscriptions.match_patterns(candidates)
        .groupBy("name_pattern", utc_day("ts").alias("utc_day"))
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("item_id").alias("item_count"),
            F.count_distinct("clean_name").alias("name_count"),
            F.min(F.struct("price", *LISTING_ORDER, "clean_name")).alias("cheapest"),
        )
    )
    return subscriptions.for_subscribers(pattern_stats, ["utc_day"]).select(
        *("sub_id", "utc_day", "alert_count", "item_count", "name_count"),
        F.col("cheapest.seq").alias("cheapest_seq"),
        F.col("cheapest.clean_name").alias("cheapest_name"),
        F.col("cheapest.price").alias("cheapest_price"),
    )
