"""Tests for streaming jobs with late data, incorrect timestamps or an idle input stream."""

import pytest

from bargain_radar import schemas
from bargain_radar.sources.tables import item_table, lookup_table
from bargain_radar.sources.topics import FolderTopic
from bargain_radar.streaming import alerts, cleaning, reconciliation, serving, windows
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.state import HourlyState
from tests.builders import at_minute, make_listing
from tests.comparison import values
from tests.rig import make_enriched_record, stats

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def eager_compaction(monkeypatch):
    """Compact state every two batches to simulate periodic compaction in a long-running job."""
    original_init = HourlyState.__init__

    def patched_init(table, *args, **kwargs) -> None:
        original_init(table, *args, **kwargs)
        table.compact_after = 2

    monkeypatch.setattr(HourlyState, "__init__", patched_init)


@pytest.fixture
def service(spark, rig, wanted):
    item_stream, append_items = rig.source("enriched", schemas.RECORDS_SCHEMA)
    stats_stream, append_stats = rig.source("stats", schemas.RECORDS_SCHEMA)
    items = item_table(spark, rig.path("items"))
    lookup = lookup_table(spark, rig.path("lookup"))
    alert_topic = FolderTopic(spark, rig.path("alerts"), serving.ALERT_RECORD_SCHEMA)

    def run_job(item_records=(), stats_records=(), finish=False) -> None:
        for append_rows, rows in (
            (append_items, item_records),
            (append_stats, stats_records),
        ):
            if rows:
                append_rows(*rows)
        inputs = item_stream, stats_stream, wanted
        rig.run(
            serving.serve_subscriptions,
            *inputs,
            items,
            lookup,
            alert_topic,
            finish=finish
        )

    return run_job, items, alert_topic


def test_out_of_order_rows_are_aggregated_in_their_event_time_windows(spark, rig):
    stream, append_rows = rig.source("listings", schemas.LISTINGS_SCHEMA)
    market_sink = cleaning.market_table(spark, rig.path("market"))
    stats_sink = windows.price_stats_table(spark, rig.path("stats"))

    def setup_job(job: StreamJob) -> None:
        cleaning.clean_listings(job, stream, market_sink)
        windows.maintain_price_stats(job, market_sink.read_stream(), stats_sink)

    append_rows(
        make_listing(1, 0, 10),
        make_listing(2, MINUTES_PER_DAY, 50),
        make_listing(3, 4 * MINUTES_PER_DAY, 7),
    )
    rig.run(setup_job)
    rig.forget_last_commits()
    for row in (make_listing(4, MINUTES_PER_DAY + 1, 70), make_listing(5, 1, 20)):
        append_rows(row)
        rig.run(setup_job)

    assert values(market_sink.read(), "seq") == [1, 2, 3, 4, 5]
    expected_by_day = {0: (2, 15, 5), 1: (2, 60, 10), 4: (1, 7, 0)}
    assert values(stats_sink.read(), "window_start", "n", "avg_price", "std_price") == [
        (at_minute(day * MINUTES_PER_DAY + 60 * hour), *aggregates)
        for day, aggregates in expected_by_day.items()
        for hour in range(-5, 1)
    ]


def test_future_timestamp_does_not_evict_price_history(
    spark, rig, wanted, eager_compaction
):
    stream, append_rows = rig.source("listings", schemas.LISTINGS_SCHEMA)
    alert_sink = alerts.alert_table(spark, rig.path("alerts"))
    batches = [
        [make_listing(1, 10, 10, item_id="a"), make_listing(2, 11, 11)],
        [make_listing(3, 3 * MINUTES_PER_DAY, 5, item_name="Other")],
        [make_listing(4, 12, 900), make_listing(5, 0, 10, item_id="a")],
        [make_listing(6, MINUTES_PER_DAY, 30)],
        [make_listing(7, 13, 800)],
    ]
    with StreamJob(spark, rig.path("job")) as job:
        alerts.alert_on_listings(job, stream, wanted, alert_sink)
        for rows in batches:
            append_rows(*rows)
            job.catch_up()
    assert values(alert_sink.read(), "seq", "avg_price") == [(1, 10), (6, 30)]


def test_late_record_uses_stats_as_of_its_event_time(service, eager_compaction):
    run_job, _, alert_topic = service
    run_job([make_enriched_record(1, 20, 500, "a")], [stats(1, 5, 10)])
    run_job([make_enriched_record(2, 130, 500, "b")], [stats(2, 125, 100)])
    run_job(
        [
            make_enriched_record(3, 10, 50, "dear"),
            make_enriched_record(4, 10, 8, "cheap"),
            make_enriched_record(5, 1, 8, "early"),
        ]
    )
    assert values(alert_topic.read(), "item_id", "avg_price") == [("cheap", 10)]


def test_items_load_while_stats_stream_is_idle(service, rig):
    run_job, items, alert_topic = service
    run_job([make_enriched_record(1, 0, 5, "a")])
    pending_files = set(rig.folder.glob("job/state/waiting/*/*.parquet"))
    run_job([make_enriched_record(2, MINUTES_PER_DAY, 5, "b")])
    assert values(items.read(), "item_id") == ["a", "b"]
    assert pending_files and pending_files < set(
        rig.folder.glob("job/state/waiting/*/*.parquet")
    )
    assert alert_topic.read().isEmpty()

    run_job(stats_records=[stats(1, 0, 10)], finish=True)
    assert values(alert_topic.read(), "item_id") == ["a", "b"]


def test_reconciliation_withdraws_and_adds_bargains_after_restart(spark, rig):
    stream, append_rows = rig.source("listings", schemas.LISTINGS_SCHEMA)
    bargain_sink = reconciliation.bargain_table(spark, rig.path("sent"))
    correction_sink = reconciliation.correction_table(spark, rig.path("corrections"))
    job_args = (
        reconciliation.send_and_reconcile,
        stream,
        bargain_sink,
        correction_sink,
    )
    append_rows(make_listing(1, 70, 30), make_listing(2, 3 * MINUTES_PER_DAY, 4))
    rig.run(*job_args)
    assert values(bargain_sink.read(), "seq") == [1, 2]
    rig.forget_last_commits()
    append_rows(
        make_listing(3, 61, 40), make_listing(4, 62, 10), make_listing(5, 63, 20)
    )
    rig.run(*job_args, finish=True)

    outcomes_df = reconciliation.get_bargain_outcomes(
        bargain_sink.read(), correction_sink.read()
    )
    assert values(outcomes_df, "seq", "live_n", "outcome") == [
        (1, 1, "withdrawn"),
        (2, 1, "confirmed"),
        (3, 2, "missed"),
        (4, 3, "confirmed"),
    ]
