"""Approximate aggregates using mergeable sketches, whose size is independent of row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.names import clean_name
from bargain_radar.functions.times import (
    to_pane_index,
    get_pane_start,
    assign_sliding_windows,
    utc_day,
)
from bargain_radar.rules import DEFAULT_RULES, Rules

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_DISTINCT_REGISTER_BITS = 14

_MERGE_BUCKETS_PER_DAY = 512


def estimate_price_quantiles(
    priced_listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per name and window."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        priced_listings.groupBy(
            "clean_name", assign_sliding_windows("ts", rules.stats_window)
        )
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "clean_name",
            F.col("window.start").alias("window_start"),
            "n",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def estimate_market_breadth(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct sellers, items and names per league and window.

    Listings are pre-aggregated into HyperLogLog sketches per pane, which are then merged per
    window. Values are hashed first because the sketch ignores empty strings.
    """
    window = rules.stats_window
    hashed_cols = {
        "seller_estimate": F.xxhash64("account_name"),
        "item_estimate": F.xxhash64("item_id"),
        "name_estimate": F.xxhash64(clean_name()),
    }
    pane_start = get_pane_start(to_pane_index("ts", window), window).alias("pane_start")
    pane_sketches = (
        listings.withColumns(hashed_cols)
        .groupBy("league", pane_start)
        .agg(
            F.count("*").alias("n"),
            *(
                F.hll_sketch_agg(name, _DISTINCT_REGISTER_BITS).alias(name)
                for name in hashed_cols
            ),
        )
    )
    return (
        pane_sketches.groupBy("league", assign_sliding_windows("pane_start", window))
        .agg(
            F.sum("n").alias("sighting_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_cols
            ),
        )
        .select(
            "league",
            F.col("window.start").alias("window_start"),
            "sighting_count",
            *hashed_cols,
        )
    )


def find_frequent_names(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: names that make up at least `min_share` of a UTC day's listings.

    False positives are possible, but none with a share below half of `min_share`. The sketch
    tracks enough names to keep its error below a tenth of `min_share`. Sketches are merged in two
    stages so that no single task has to merge all of a day's partial sketches.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(30 / min_share)
    merge_bucket = (F.spark_partition_id() % _MERGE_BUCKETS_PER_DAY).alias("merger")
    combine_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        listings.select(
            utc_day("ts").alias("utc_day"),
            merge_bucket,
            clean_name().alias("clean_name"),
        )
        .groupBy("utc_day", "merger")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(clean_name, {max_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("utc_day")
        .agg(
            F.sum("n").alias("day_total"),
            F.expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("top"),
        )
        .select(
            "utc_day",
            "day_total",
            F.inline("top").alias("clean_name", "count_estimate"),
        )
        .filter(F.col("count_estimate") >= 0.75 * min_share * F.col("day_total"))
        .select("utc_day", "clean_name", "day_total", "count_estimate")
    )
