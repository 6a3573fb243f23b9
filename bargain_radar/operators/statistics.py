"""Supply counts and price statistics per sliding window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar.functions.moments import Moments, merge_moments
from bargain_radar.functions.prices import low_price_threshold
from bargain_radar.functions.times import (
    get_oldest_window_start,
    to_pane_index,
    get_pane_start,
    assign_sliding_windows,
)
from bargain_radar.rules import DEFAULT_RULES, Rules, SlidingWindow
from bargain_radar.schemas import LISTING_ORDER


def window_bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    last: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Compute the row count `n`, the given sums and the latest row's struct `last` per key and window.

    Rows are pre-aggregated per pane, so even for a hot key only one row per pane is replicated
    into the overlapping windows.
    """
    sums = {"n": F.lit(1), **sums}
    pane_start = get_pane_start(to_pane_index("ts", window), window)
    pane_totals = df.groupBy(*keys, pane_start.alias("pane_start")).agg(
        F.max(F.struct(*LISTING_ORDER, *last)).alias("last"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    return (
        pane_totals.groupBy(*keys, assign_sliding_windows("pane_start", window))
        .agg(F.max("last").alias("last"), *(F.sum(name).alias(name) for name in sums))
        .select(*keys, *window_bounds(), *sums, "last")
    )


def type_counts(market: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count priced and unpriced listings per raw type and window, with the latest listing's `seq`."""
    return aggregate_by_window(market, ["type_line"], rules.stats_window).select(
        "type_line",
        "window_start",
        "window_end",
        F.col("n").alias("type_count"),
        F.col("last.seq").alias("last_seq"),
    )


def price_moments(priced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute price count, sum and sum of squares per name and window, with the latest listing."""
    price = F.col("price")
    totals = aggregate_by_window(
        priced,
        ["clean_name"],
        rules.stats_window,
        last=["item_id", "price"],
        sum_price=price,
        sum_squares=price * price,
    )
    latest_columns = [
        F.col("last")[name].alias(f"last_{name}")
        for name in ("seq", "item_id", "price")
    ]
    return totals.select(
        "clean_name", "window_start", "n", "sum_price", "sum_squares", *latest_columns
    )


def price_stats(priced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the mean, population standard deviation and low-price threshold per name and window.

    Only one summary per name and pane is replicated into the overlapping windows.
    """
    window = rules.stats_window
    pane_start = get_pane_start(to_pane_index("ts", window), window).alias("pane_start")
    pane_moments = priced.groupBy("clean_name", pane_start).agg(
        Moments.of("price").pack().alias("moments")
    )
    windowed = pane_moments.select("*", assign_sliding_windows("pane_start", window))
    return merge_price_stats(
        windowed.select("clean_name", *window_bounds(), "moments"), rules
    )


def merge_price_stats(partials: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge a small number of packed `moments` per name and window into `price_stats` output."""
    group_keys = ("clean_name", "window_start", "window_end")
    return (
        partials.groupBy(*group_keys)
        .agg(merge_moments(F.sort_array(F.collect_list("moments"))).alias("moments"))
        .select(*group_keys, *Moments.unpack(F.col("moments")).price_columns())
        .withColumn("threshold", low_price_threshold(rules))
    )


def compute_latest_price_stats(
    priced: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each name's statistics as of its latest listing, regardless of that listing's age.

    Pre-aggregates per name and pane to avoid sorting individual listings.
    """
    window = rules.stats_window
    last_pane = F.max("pane").over(Window.partitionBy("clean_name"))
    return (
        priced.groupBy("clean_name", to_pane_index("ts", window).alias("pane"))
        .agg(
            Moments.of("price").pack().alias("moments"),
            F.max(F.struct(*LISTING_ORDER)).alias("last"),
        )
        .withColumn("age", last_pane - F.col("pane"))
        .filter(F.col("age") < window.panes)
        .groupBy("clean_name")
        .agg(
            merge_moments(F.collect_list("moments")).alias("moments"),
            F.max("last").alias("last"),
        )
        .select(
            "clean_name",
            "last.seq",
            "last.ts",
            get_oldest_window_start("last.ts", window).alias("window_start"),
            *Moments.unpack(F.col("moments")).price_columns(),
        )
        .withColumn("threshold", low_price_threshold(rules))
    )
