"""Point-in-time counts and price statistics as of each listing.

A listing's current window is the oldest window that contains it. Aggregates include the listing
itself and exclude later ones. `history` holds the pane summaries of listings that precede the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.moments import Moments
from bargain_radar.functions.names import format_purchase_message
from bargain_radar.functions.prices import low_price_threshold
from bargain_radar.functions.times import (
    get_oldest_window_start,
    to_pane_index,
    get_pane_start,
)
from bargain_radar.operators.running_moments import RunningMoments
from bargain_radar.rules import DEFAULT_RULES, Rules, SlidingWindow
from bargain_radar.schemas import LISTING_ORDER
from bargain_radar.sources.scratch import materialize_if_large


def type_count_moments(rules: Rules) -> RunningMoments:
    return RunningMoments(("type_line",), None, rules.stats_window)


def name_price_moments(
    rules: Rules, keys: Sequence[str] = ("clean_name",)
) -> RunningMoments:
    return RunningMoments(keys, "price", rules.stats_window)


def with_running_type_counts(
    market: DataFrame, rules: Rules = DEFAULT_RULES, history: DataFrame | None = None
) -> DataFrame:
    """Add the current `window_start` and `type_count`, its running listing count per raw type."""
    window = rules.stats_window
    with_counts = type_count_moments(rules).add_to(
        market, "counts", [window.panes - 1], history
    )
    return with_counts.select(
        *market.columns,
        get_oldest_window_start("ts", window).alias("window_start"),
        F.col("counts")[0]["n"].alias("type_count"),
    )


def enrich_listings(
    market: DataFrame, rules: Rules = DEFAULT_RULES, history: DataFrame | None = None
) -> DataFrame:
    """Add the derived columns of the item table: `type_count` and `private_message`."""
    with_counts = with_running_type_counts(market, rules, history)
    return with_counts.withColumn("private_message", format_purchase_message())


def running_price_stats(
    priced: DataFrame,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
    keys: Sequence[str] = ("clean_name",),
) -> DataFrame:
    """Add the current `window_start` and its `n`, `avg_price`, `std_price` and `threshold`."""
    window = rules.stats_window
    with_moments = name_price_moments(rules, keys).add_to(
        priced, "prices", [window.panes - 1], history
    )
    return with_moments.select(
        *priced.columns,
        get_oldest_window_start("ts", window).alias("window_start"),
        *Moments.unpack(F.col("prices")[0]).price_columns(),
    ).withColumn("threshold", low_price_threshold(rules))


def window_price_moments(rules: Rules) -> RunningMoments:
    """Build the price moments for `explode_windows` output, where each window is a single pane."""
    slide = rules.stats_window.slide
    return RunningMoments(("clean_name",), "price", SlidingWindow(slide, slide))


def explode_windows(priced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Copy each listing to the last pane of each of its windows, so only `seq` determines order."""
    window = rules.stats_window
    panes_ahead = F.explode(F.sequence(F.lit(0), F.lit(window.panes - 1))).alias(
        "panes_ahead"
    )
    copies = priced.select("*", F.col("ts").alias("own_ts"), panes_ahead)
    last_pane = to_pane_index("ts", window) + F.col("panes_ahead")
    return copies.withColumn("ts", get_pane_start(last_pane, window))


def price_stats_on_arrival(
    copies: DataFrame, rules: Rules = DEFAULT_RULES, history: DataFrame | None = None
) -> DataFrame:
    """Return the listings from `explode_windows` with `n`, `avg_price` and `std_price` at arrival.

    These cover the rows received so far in the listing's current window, regardless of event-time order.
    """
    with_moments = window_price_moments(rules).add_to(copies, "prices", [0], history)
    originals = with_moments.filter("panes_ahead = 0").withColumn("ts", F.col("own_ts"))
    with_stats = originals.select(
        "*", *Moments.unpack(F.col("prices")[0]).price_columns()
    )
    return with_stats.drop("own_ts", "panes_ahead", "prices")


def running_values_all_windows(
    market: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per listing and containing window, with that window's running statistics.

    Price statistics are null for unpriced listings.
    """
    window = rules.stats_window
    ages = range(window.panes)
    price = F.when(F.col("is_priced"), F.col("price")).alias("price")
    listings = materialize_if_large(
        market.select(*LISTING_ORDER, "type_line", "clean_name", price)
    )
    with_counts = type_count_moments(rules).add_to(listings, "counts", ages)
    with_counts = materialize_if_large(
        with_counts.withColumn("counts", F.col("counts.n")).drop("type_line")
    )
    stats = Moments.unpack(F.when(F.col("price").isNotNull(), F.col("stats")))
    return (
        name_price_moments(rules)
        .add_to(with_counts, "prices", ages)
        .select("*", F.posexplode("prices").alias("age", "stats"))
        .select(
            "seq",
            get_pane_start(to_pane_index("ts", window) - F.col("age"), window).alias(
                "window_start"
            ),
            F.get("counts", "age").alias("type_count"),
            *stats.price_columns(),
        )
    )
