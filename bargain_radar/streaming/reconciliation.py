"""Emit bargains on arrival and reconcile them against the event-time-ordered history.

A live job cannot wait for late data or detect clock skew. It therefore evaluates each listing
against earlier arrivals, then compares those results with a recomputation over the ordered history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.operators import alerts, running
from bargain_radar.operators.dedup import new_on_arrival
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_priced_listings,
)
from bargain_radar.operators.validation import filter_valid_listings
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import materialize, materialize_if_large
from bargain_radar.sources.tables import AppendTable, SnapshotTable
from bargain_radar.streaming.cleaning import for_each_listing_batch
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.repeats import SeenOfferState
from bargain_radar.streaming.running import RunningAggregator
from bargain_radar.streaming.state import UNLIMITED_RETENTION

_LISTING_COLUMNS = ("seq", "ts", "item_id", "clean_name", "price")
_VERDICT_SCHEMA = """
    seq bigint, ts timestamp, item_id string, clean_name string, price double,
    live_n bigint, live_avg_price double, live_std_price double
"""


def bargain_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of sent bargains and the statistics used to evaluate them."""
    return AppendTable(spark, path, _VERDICT_SCHEMA)


def correction_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of bargains whose `outcome` is `withdrawn` or `missed`."""
    return SnapshotTable(spark, path, f"{_VERDICT_SCHEMA}, outcome string")


def send_and_reconcile(
    job: StreamJob,
    listings: DataFrame,
    sent: AppendTable,
    corrections: SnapshotTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append bargains as they arrive in `seq` order, and write corrections when the job finishes.

    State never expires, so the result does not depend on row lateness or batch boundaries.
    """
    seen_offers = SeenOfferState(job, rules, UNLIMITED_RETENTION)
    moments = running.window_price_moments(rules)
    price_aggregator = RunningAggregator(
        job, "price_windows", moments, running.price_stats_on_arrival, rules
    )
    history = AppendTable(
        job.spark, f"{job.folder}/history", select_cleaning_columns(listings).schema
    )
    live_results = AppendTable(
        job.spark, f"{job.folder}/verdicts", f"{_VERDICT_SCHEMA}, is_sent boolean"
    )

    def evaluate_batch(batch_df: DataFrame, batch_id: str) -> None:
        def emit_bargains(with_stats: DataFrame) -> None:
            live_stats = (
                F.col(name).alias(f"live_{name}")
                for name in ("n", "avg_price", "std_price")
            )
            is_sent = alerts.is_bargain(rules).alias("is_sent")
            live_results.append(
                with_stats.select(*_LISTING_COLUMNS, *live_stats, is_sent), batch_id
            )
            sent.append(
                live_results.read_batches([batch_id]).filter("is_sent").drop("is_sent"),
                batch_id,
            )

        offers = select_cleaning_columns(filter_valid_listings(batch_df))
        with seen_offers.dedup(batch_id, new_on_arrival) as dedup:
            priced = materialize(
                build_priced_listings(offers, rules, dedup).select(*_LISTING_COLUMNS)
            )
        run_in_parallel(
            lambda: price_aggregator.process(
                running.explode_windows(priced, rules), batch_id, emit_bargains
            ),
            lambda: history.append(offers, batch_id),
        )

    for_each_listing_batch(job, "judge", listings, evaluate_batch)
    job.at_end_of_input(
        lambda: corrections.replace(
            _compute_corrections(history.read(), live_results.read(), rules)
        )
    )


def get_bargain_outcomes(sent: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrections plus all other sent bargains, marked as `confirmed`."""
    confirmed = sent.join(corrections, "seq", "anti").withColumn(
        "outcome", F.lit("confirmed")
    )
    return confirmed.unionByName(corrections)


def _compute_corrections(
    history: DataFrame, live_results: DataFrame, rules: Rules
) -> DataFrame:
    priced = materialize_if_large(
        build_priced_listings(history, rules).select(*_LISTING_COLUMNS)
    )
    expected = alerts.bargain_listings(priced, rules).select(
        *_LISTING_COLUMNS, F.lit(True).alias("is_true")
    )
    joined = live_results.join(expected, list(_LISTING_COLUMNS), "full").fillna(
        False, ["is_sent", "is_true"]
    )
    outcome = F.when(F.col("is_sent"), "withdrawn").otherwise("missed")
    mismatches = joined.filter("is_sent != is_true")
    return mismatches.withColumn("outcome", outcome).drop("is_sent", "is_true")
