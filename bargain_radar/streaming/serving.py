"""Streaming jobs that evaluate the enriched topic against the statistics topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions.prices import is_in_alert_band, is_deal
from bargain_radar.operators import changes
from bargain_radar.operators.alerts import alert_payload
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import RECORD_ORDER
from bargain_radar.sources.scratch import materialize
from bargain_radar.sources.tables import AppendTable, UpsertTable
from bargain_radar.sources.topics import Topic
from bargain_radar.streaming.alignment import (
    TIMESTAMPED_STATS_SCHEMA,
    StatsHistory,
    AlignmentBuffer,
    align_topics,
)
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.repeats import DeliveredRecordTracker
from bargain_radar.streaming.state import HourlyState
from bargain_radar.streaming.subscribers import Subscriptions, make_index_provider

_TRANSITION_SCHEMA = f"""
    item_id string, {schemas.RECORD_POSITION_SCHEMA},
    old_item struct<{schemas.ITEMS_SCHEMA}>, new_item struct<{schemas.ITEMS_SCHEMA}>
"""
ALERT_RECORD_SCHEMA = f"""
    {schemas.RECORDS_SCHEMA}, sub_id bigint, item_id string, clean_name string, price double,
    avg_price double, std_price double
"""


def serve_subscriptions(
    job: StreamJob,
    enriched_records: DataFrame,
    stats_records: DataFrame,
    subscriptions: Subscriptions,
    items: UpsertTable,
    lookup: UpsertTable,
    alert_topic: Topic,
    rules: Rules = DEFAULT_RULES,
    hold_back: timedelta = timedelta(0),
) -> None:
    """Load the item and lookup tables, and alert subscribers when a change makes an item a deal.

    Both tables are updated as records arrive; only alerts wait for the slower topic. Changes to an
    item within the same clock second are merged. Each change is evaluated against the statistics
    and subscriptions in effect when it was sent. The alert payload is written as the record value.

    Superseded statistics are retained for `rules.lateness`. A change that arrives later than that
    is still loaded, but raises no alert if the statistics for its timestamp have expired.
    """
    get_index = make_index_provider(job, subscriptions)
    stats_history = StatsHistory(job, lookup, rules.lateness)

    def upsert_items(updates: DataFrame, batch_id: str) -> None:
        deduped = changes.deduplicate_writes_per_second(updates)
        existing = items.read(keys_of=updates)
        buffer.table.append(
            changes.compute_item_transitions(deduped, existing), batch_id
        )
        items.upsert(updates)

    def publish_alerts(transitions: DataFrame, batch_id: str) -> None:
        item_changes = changes.classify_changes(
            changes.merge_transitions_per_second(transitions)
        )
        candidates = item_changes.select(*RECORD_ORDER, "new_item.*")
        candidates = materialize(
            candidates.filter(is_in_alert_band(F.col("price"), rules))
        )
        deals = materialize(stats_history.as_of(candidates).filter(is_deal(rules)))
        alerts = get_index().match_while_open(deals)
        alert_columns = (
            "sub_id",
            "item_id",
            "clean_name",
            "price",
            "avg_price",
            "std_price",
        )
        alert_topic.append(
            alerts.select(
                *RECORD_ORDER, *alert_columns, alert_payload().alias("msg_value")
            ),
            batch_id,
        )

    buffer = AlignmentBuffer(job, _TRANSITION_SCHEMA, hold_back, publish_alerts)
    align_topics(
        job, enriched_records, stats_records, upsert_items, buffer, stats_history
    )


def records_with_stats_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of item records joined with the statistics in effect when each was sent."""
    stats_fields = "stats_ts timestamp, avg_price double, std_price double"
    return AppendTable(
        spark,
        path,
        f"{schemas.ITEMS_SCHEMA}, {schemas.RECORD_POSITION_SCHEMA}, {stats_fields}",
    )


def pair_items_with_stats(
    job: StreamJob,
    enriched_records: DataFrame,
    stats_records: DataFrame,
    paired: AppendTable,
    rules: Rules = DEFAULT_RULES,
    hold_back: timedelta = timedelta(0),
) -> None:
    """As-of join each item record to the latest statistics for its name, if less than a window old.

    Statistics and delivery state expire `rules.lateness` after they are last needed.
    """
    max_age = rules.stats_window.size
    latest_stats = HourlyState(
        job,
        "latest_stats",
        TIMESTAMPED_STATS_SCHEMA,
        ["clean_name"],
        RECORD_ORDER,
        max_age + rules.lateness,
    )
    stats_history = StatsHistory(job, latest_stats, rules.lateness)
    tracker = DeliveredRecordTracker(job, "delivered_items", rules.lateness)

    def buffer_new_records(records: DataFrame, batch_id: str) -> None:
        tracker.handle_new(records, batch_id, buffer.table.append)

    def join_with_stats(records: DataFrame, batch_id: str) -> None:
        paired.append(stats_history.as_of(records, max_age), batch_id)

    buffer = AlignmentBuffer(
        job,
        f"{schemas.ITEMS_SCHEMA}, {schemas.RECORD_POSITION_SCHEMA}",
        hold_back,
        join_with_stats,
    )
    align_topics(
        job, enriched_records, stats_records, buffer_new_records, buffer, stats_history
    )
