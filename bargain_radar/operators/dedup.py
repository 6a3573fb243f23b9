"""Deduplicate repeated sightings of the same offer.

The feed republishes a whole stash whenever anything in it changes, so each offer appears many
times. An offer is keyed by seller, item and note; changing the note creates a new offer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar.functions.times import to_pane_index, get_pane_start
from bargain_radar.operators.ordered import previous, scan
from bargain_radar.operators.statistics import aggregate_by_window
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import LISTING_ORDER

OFFER_KEY = ("item_id", "account_name", "note_key")


def with_offer_key(sightings: DataFrame) -> DataFrame:
    """Add `note_key`: the note, with null replaced by an empty string."""
    return sightings.withColumn("note_key", F.coalesce("note", F.lit("")))


def _non_key_struct(sightings: DataFrame) -> Column:
    return F.struct(*(name for name in sightings.columns if name not in OFFER_KEY))


def with_new_windows(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `new_windows`: the number of windows in which a sighting is the first of its offer.

    These are the windows that have opened since the offer's previous sighting, so a single lag
    replaces grouping by window.
    """
    window = rules.dedup_window
    pane = to_pane_index("ts", window)
    offers = with_offer_key(sightings)
    with_last_pane = scan(
        offers, OFFER_KEY, LISTING_ORDER, {"_last_pane": previous(pane)}
    )
    new_window_count = F.least(pane - F.col("_last_pane"), F.lit(window.panes))
    return with_last_pane.withColumn("new_windows", new_window_count).drop(
        "note_key", "_last_pane"
    )


def is_new_offer(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a sighting from `with_new_windows` is the first in all of its windows."""
    return F.col("new_windows") == rules.dedup_window.panes


def sessionize_offers(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group each offer's sightings into sessions, split by gaps of at least one dedup window.

    Returns each session's first sighting, plus `last_seq`, `last_ts` and `sighting_count`.
    Sessions are built on pane start times, so each task pre-aggregates an offer to one row per
    pane before the shuffle, regardless of how many sightings it has.
    """
    window = rules.dedup_window
    # Spark merges sessions that touch, so the gap is 1 ms shorter than a full window.
    gap = f"{window.size_seconds * 1000 - 1} milliseconds"
    position = F.struct(*LISTING_ORDER)
    return (
        with_offer_key(sightings)
        .withColumn("_pane_start", get_pane_start(to_pane_index("ts", window), window))
        .groupBy(*OFFER_KEY, F.session_window("_pane_start", gap))
        .agg(
            F.min_by(_non_key_struct(sightings), position).alias("first"),
            F.max(position).alias("last"),
            F.count("*").alias("sighting_count"),
        )
        .select(
            *("item_id", "account_name", "first.*"),
            F.col("last.seq").alias("last_seq"),
            F.col("last.ts").alias("last_ts"),
            "sighting_count",
        )
    )


def new_offers(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate offers, emitting one again only after a full window with no sightings.

    Spark cannot prune columns through this aggregation, so select the required columns first.
    """
    return sessionize_offers(sightings, rules).select(*sightings.columns)


def new_on_arrival(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the sightings that share no window with a lower-`seq` sighting of the same offer."""
    window = rules.dedup_window
    max_pane_offset = window.panes - 1
    window_spec = (
        Window.partitionBy(*OFFER_KEY)
        .orderBy("pane")
        .rangeBetween(-max_pane_offset, max_pane_offset)
    )
    return (
        with_offer_key(sightings)
        .groupBy(*OFFER_KEY, to_pane_index("ts", window).alias("pane"))
        .agg(F.min_by(_non_key_struct(sightings), "seq").alias("first"))
        .withColumn(
            "came_first", F.col("first.seq") == F.min("first.seq").over(window_spec)
        )
        .filter("came_first")
        .select("item_id", "account_name", "first.*")
    )


def first_per_window(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the first sighting for each offer and window, with its `window_start`."""
    window = rules.dedup_window
    pane = to_pane_index("ts", window)
    return (
        with_new_windows(sightings, rules)
        .filter(F.col("new_windows") > 0)
        .withColumn(
            "first_pane", F.explode(F.sequence(pane - F.col("new_windows") + 1, pane))
        )
        .withColumn("window_start", get_pane_start(F.col("first_pane"), window))
        .drop("new_windows", "first_pane")
    )


def sighting_counts(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the sighting count `n` and the `last_seq` for each offer and dedup window."""
    totals = aggregate_by_window(
        with_offer_key(sightings), OFFER_KEY, rules.dedup_window
    )
    last_seq = F.col("last.seq").alias("last_seq")
    return totals.select(
        "account_name", "item_id", "note_key", "window_start", "n", last_seq
    )
