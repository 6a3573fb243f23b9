"""Streaming job tests for restarts, failures and out-of-order data. Malformed records are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from bargain_radar import Rules, schemas
from bargain_radar.jobs.cursor_ingest import NUMBERED_RECORDS_SCHEMA, ingest_from_cursor
from bargain_radar.sources.tables import AppendTable, item_table, lookup_table
from bargain_radar.sources.topics import FolderTopic
from bargain_radar.streaming import (
    alerts,
    analysis,
    cleaning,
    ingest,
    loaders,
    serving,
    windows,
)
from bargain_radar.streaming.alignment import TIMESTAMPED_STATS_SCHEMA
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.repeats import SeenOfferState
from bargain_radar.streaming.running import create_price_aggregator
from bargain_radar.streaming.state import HourlyState
from bargain_radar.streaming.subscribers import rejected_subscriptions
from tests import brute_force
from tests.builders import (
    at_minute,
    make_fetch,
    make_df,
    make_item,
    make_listing,
    page_text,
    make_record,
    make_stash,
    subscriptions,
)
from tests.comparison import assert_same_rows, select_columns, values
from tests.rig import make_enriched_record, fail_once, stats


def test_alerts_recover_from_restarts_and_failures(spark, rig, wanted, monkeypatch):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    alert_sink = alerts.alert_table(spark, rig.path("alerts"))
    job_args = (alerts.alert_on_listings, stream, wanted, alert_sink)
    batches = [
        [
            make_listing(2, 10, 50, item_id="a"),
            make_listing(1, 0, 50, item_id="a"),
            make_listing(3, 10, 70),
        ],
        [
            make_listing(4, 10, 20),
            make_listing(5, 25, 50, item_id="a"),
            make_listing(6, 26, 1, league=None),
        ],
        [
            make_listing(7, 70, 90),
            make_listing(8, 80, 10),
            make_listing(9, 500, 50, item_id="a"),
        ],
    ]
    add_data(*batches[0])
    rig.run(*job_args)
    rig.forget_last_commits()
    add_data(*batches[1])
    rig.run(*job_args)
    add_data(*batches[2])
    fail_once(monkeypatch, alert_sink, "append")
    with pytest.raises(StreamingQueryException):
        rig.run(*job_args)
    rig.run(*job_args)

    expected = brute_force.alerts(
        brute_force.compute_market_listings(sum(batches, [])), subscriptions("storm")
    )
    assert [row["seq"] for row in expected] == [1, 4, 8, 9]
    assert_same_rows(
        alert_sink.read(), select_columns(expected, *alert_sink.read().columns)
    )
    assert rig.set_aside("listings", "reject_reason") == ["missing_league"]
    assert values(rejected_subscriptions(rig.idle_job).read(), "sub_id") == [1]


def test_running_job_picks_up_new_subscriptions(spark, rig):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    alert_sink = alerts.alert_table(spark, rig.path("alerts"))
    patterns = []
    with StreamJob(spark, rig.path("job")) as job:
        alerts.alert_on_listings(
            job,
            stream,
            lambda: make_df(
                spark, subscriptions(*patterns), schemas.SUBSCRIPTIONS_SCHEMA
            ),
            alert_sink,
        )
        for seq, pattern in enumerate(["storm", "bow"]):
            patterns.append(pattern)
            add_data(make_listing(seq, seq))
            job.catch_up()
    assert values(alert_sink.read(), "seq", "sub_id") == [(0, 0), (1, 0), (1, 1)]


def test_closed_window_state_is_evicted(spark, rig, wanted):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    page_sink = alerts.page_table(spark, rig.path("pages"))
    rules = Rules(lateness=timedelta(minutes=30))
    for seq, minute in enumerate([0, 600, 601]):
        add_data(make_listing(seq, minute))
        rig.run(alerts.maintain_recent_alerts, stream, wanted, page_sink, rules, 2)
    rig.forget_last_commits()
    rig.run(alerts.maintain_recent_alerts, stream, wanted, page_sink, rules, 2)

    assert values(page_sink.read(), "alert_rank", "seq") == [(1, 2), (2, 1)]
    offer_state = SeenOfferState(rig.idle_job, rules).sighted
    pane_state = create_price_aggregator(rig.idle_job, rules).history
    offer_state.compact()
    pane_state.compact()
    assert values(offer_state.read(), "item_id") == ["item1", "item2"]
    next_batch_df = make_df(spark, [make_listing(3, 602)], schemas.LISTINGS_SCHEMA)
    assert values(
        pane_state.around(next_batch_df, None, rules.stats_window.size), "moments.n"
    ) == [2]


def test_late_listing_is_counted_in_its_event_time_windows(spark, rig):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    market = cleaning.market_table(spark, rig.path("market"))
    counts = windows.type_count_table(spark, rig.path("counts"))

    def build_pipeline(job: StreamJob) -> None:
        cleaning.clean_listings(job, stream, market)
        windows.maintain_type_counts(job, market.read_stream(), counts)

    add_data(make_listing(1, 300))
    rig.run(build_pipeline)
    rig.forget_last_commits()
    add_data(make_listing(2, 0))
    rig.run(build_pipeline)
    assert values(market.read(), "seq") == [1, 2]
    assert values(counts.read(), "window_start", "type_count") == [
        (at_minute(60 * hour), 2 if hour == 0 else 1) for hour in range(-5, 6)
    ]


def test_max_event_time_persists_across_restarts(spark, rig):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    on_time_sink, late_sink = (
        AppendTable(spark, rig.path(name)) for name in ("on_time", "late")
    )
    add_data(make_listing(1, 0), make_listing(2, 100))
    rig.run(cleaning.divert_late_listings, stream, on_time_sink, late_sink)
    rig.forget_last_commits()
    add_data(make_listing(3, 80), make_listing(4, 79.99))
    rig.run(cleaning.divert_late_listings, stream, on_time_sink, late_sink)
    assert values(on_time_sink.read(), "seq") == [1, 2, 3]
    assert values(late_sink.read(), "seq", "newest_ts", "late_seconds") == [
        (4, at_minute(100), 1200)
    ]


def test_analysis_preserves_unknown_fields_and_emits_each_record_once(spark, rig):
    stream, add_data = rig.source("records", schemas.RECORDS_SCHEMA)
    topics = FolderTopic(spark, rig.path("enriched")), FolderTopic(
        spark, rig.path("stats")
    )
    fields = make_item(
        "a", 4, accountName="ann", lore={"lines": ["x", 1.5]}, count="stale"
    )
    add_data(make_record(1, 0, fields), make_record(2, 0, "{"))
    rig.run(analysis.analyze_listings, stream, *topics)
    rig.forget_last_commits()
    add_data(make_record(1, 0, fields))
    rig.run(analysis.analyze_listings, stream, *topics)

    [enriched_value], [stats_value] = (
        values(topic.read(), "msg_value") for topic in topics
    )
    common_fields = fields | {"cleanName": "Storm Bow", "price": 4}
    message = json.loads(enriched_value)["privateMessage"]
    assert json.loads(enriched_value) == common_fields | {
        "count": 1,
        "privateMessage": message,
    }
    assert json.loads(stats_value) == common_fields | {
        "avgPrice": 4,
        "STD": 0,
        "threshold": 4,
    }
    assert rig.set_aside("listing_records", "msg_value") == ["{"]


def test_item_loader_emits_each_change_once(spark, rig, monkeypatch):
    stream, add_data = rig.source("records", schemas.RECORDS_SCHEMA)
    items = item_table(spark, rig.path("items"))
    changes = loaders.change_table(spark, rig.path("changes"))
    job_args = (loaders.load_items, stream, items, changes)
    add_data(
        make_enriched_record(2, 2, 20),
        make_enriched_record(1, 1, 10),
        make_record(3, 3, {"id": "a"}),
    )
    fail_once(monkeypatch, items, "upsert")
    with pytest.raises(StreamingQueryException):
        rig.run(*job_args)
    rig.run(*job_args)
    rig.forget_last_commits()
    add_data(
        make_enriched_record(1, 1, 10),
        make_enriched_record(4, 0, 5),
        make_enriched_record(5, 5, 20),
        make_enriched_record(6, 6, 30),
    )
    rig.run(*job_args)

    assert values(items.read(), "price") == [30]
    changes_df = changes.read().selectExpr(
        "msg_offset", "old_item.price as old", "new_item.price"
    )
    assert values(changes_df, *changes_df.columns) == [
        (1, None, 10),
        (2, 10, 20),
        (6, 20, 30),
    ]
    assert rig.set_aside("enriched_records", "reject_reason") == ["missing_clean_name"]


def test_serving_waits_for_lagging_topic_and_complete_seconds(spark, rig, wanted):
    item_stream, add_items = rig.source("enriched", schemas.RECORDS_SCHEMA)
    stats_stream, add_stats = rig.source("stats", schemas.RECORDS_SCHEMA)
    tables = item_table(spark, rig.path("items")), lookup_table(
        spark, rig.path("lookup")
    )
    alert_sink = FolderTopic(spark, rig.path("alerts"), serving.ALERT_RECORD_SCHEMA)
    job_args = (
        serving.serve_subscriptions,
        item_stream,
        stats_stream,
        wanted,
        *tables,
        alert_sink,
    )

    add_items(make_enriched_record(1, 1, 5, "a"), make_enriched_record(2, 2, 5, "b"))
    rig.run(*job_args)
    assert alert_sink.read().isEmpty()
    add_stats(stats(1, 1, 10), stats(2, 9, 1))
    rig.run(*job_args)
    assert values(alert_sink.read(), "item_id", "price") == [("a", 5)]
    rig.forget_last_commits()
    add_items(make_enriched_record(3, 2.01, 6, "b"))
    rig.run(*job_args, finish=True)
    rig.run(*job_args, finish=True)
    assert values(alert_sink.read(), "item_id", "price", "avg_price") == [
        ("a", 5, 10),
        ("b", 6, 10),
    ]


def test_stats_join_orders_late_records_and_recovers_from_failed_final_flush(
    spark, rig, monkeypatch
):
    item_stream, add_items = rig.source("enriched", schemas.RECORDS_SCHEMA)
    stats_stream, add_stats = rig.source("stats", schemas.RECORDS_SCHEMA)
    joined_sink = serving.records_with_stats_table(spark, rig.path("paired"))
    watermark_delay = timedelta(minutes=30)
    job_args = (
        serving.pair_items_with_stats,
        item_stream,
        stats_stream,
        joined_sink,
        Rules(),
        watermark_delay,
    )

    add_items(make_enriched_record(1, 10, 1), make_enriched_record(2, 20, 1))
    add_stats(stats(1, 0, 1, "Old Ring"), stats(2, 20, 20))
    rig.run(*job_args)
    add_items(make_enriched_record(3, 380, 1))
    add_stats(stats(3, 5, 5), stats(4, 400, 1, "New Ring"))
    rig.run(*job_args)
    fail_once(monkeypatch, joined_sink, "append")
    with pytest.raises(OSError):
        rig.run(*job_args, finish=True)
    add_items(make_enriched_record(1, 10, 1), make_enriched_record(4, 401, 1))
    rig.run(*job_args, finish=True)

    joined_rows = values(joined_sink.read(), "msg_offset", "avg_price")
    assert joined_rows == [(1, 5), (2, 20), (3, None), (4, None)]


def test_stats_eviction_ignores_single_outlier_timestamp(spark, rig):
    state = HourlyState(
        rig.idle_job,
        "stats",
        TIMESTAMPED_STATS_SCHEMA,
        ["clean_name"],
        ["ts"],
        timedelta(hours=6),
    )
    minute_by_name = {
        "Old Ring": 0,
        "Axe": 400,
        "Bow": 401,
        "Cap": 402,
        "Misdated": 9000,
    }
    for name, minute in minute_by_name.items():
        state.upsert(
            make_df(
                spark,
                [{"clean_name": name, "ts": at_minute(minute)}],
                TIMESTAMPED_STATS_SCHEMA,
            ),
            name,
        )
    state.compact()
    assert values(state.read(), "clean_name") == ["Axe", "Bow", "Cap", "Misdated"]


def test_topic_lagging_by_days_loses_no_records(spark, rig):
    item_stream, add_items = rig.source("enriched", schemas.RECORDS_SCHEMA)
    stats_stream, add_stats = rig.source("stats", schemas.RECORDS_SCHEMA)
    joined_sink = serving.records_with_stats_table(spark, rig.path("paired"))
    for n in range(3):
        add_items(make_enriched_record(n, n, 1))
        add_stats(stats(n, 5000 + n, 1))
        rig.run(
            serving.pair_items_with_stats,
            item_stream,
            stats_stream,
            joined_sink,
            finish=n == 2,
        )
    assert values(joined_sink.read(), "msg_offset") == [0, 1, 2]


def test_stale_snapshot_does_not_repopulate_emptied_stash(spark, rig):
    stream, add_data = rig.source("pages", schemas.FEED_PAGES_SCHEMA)
    inventory = ingest.inventory_table(spark, rig.path("inventory"))
    for fetch_id, stashes, expected in [
        (
            1,
            [
                make_stash("s", make_item("a"), make_item("b")),
                make_stash("t", make_item("c")),
            ],
            ["a", "b", "c"],
        ),
        (
            3,
            [make_stash("s", make_item("b"), make_item("d")), make_stash("t")],
            ["b", "d"],
        ),
        (
            2,
            [make_stash("s", make_item("a")), make_stash("t", make_item("c"))],
            ["b", "d"],
        ),
    ]:
        add_data(make_fetch(fetch_id, "0", page_text("1", *stashes)))
        rig.run(ingest.maintain_inventory, stream, inventory)
        rig.forget_last_commits()
        assert values(ingest.explode_inventory_items(inventory), "item_id") == expected


def test_end_to_end_pipeline_resumes(spark, rig, wanted):
    stream, add_data = rig.source("pages", schemas.FEED_PAGES_SCHEMA)
    items = item_table(spark, rig.path("items"))
    lookup = lookup_table(spark, rig.path("lookup"))
    alert_sink = alerts.alert_table(spark, rig.path("alerts"), schemas.RECORD_SEQ_TYPE)
    first_page = page_text(
        "1",
        make_stash(
            "s", make_item("a", 30), make_item("b", 50), make_item("c", league=None)
        ),
    )
    add_data(make_fetch(1, "0", first_page), make_fetch(2, "1", "<html>"))
    rig.run(alerts.alert_on_feed, stream, wanted, items, lookup, alert_sink)
    rig.forget_last_commits()
    add_data(
        make_fetch(
            3,
            "1",
            page_text("2", make_stash("s", make_item("a", 30), make_item("b", 10))),
        )
    )
    rig.run(alerts.alert_on_feed, stream, wanted, items, lookup, alert_sink)

    assert values(alert_sink.read(), "item_id", "price") == [("a", 30), ("b", 10)]
    assert values(items.read(), "item_id", "price", "type_count") == [
        ("a", 30, 1),
        ("b", 10, 3),
    ]
    assert values(lookup.read(), "clean_name", "avg_price") == [("Storm Bow", 30)]
    assert rig.set_aside("pages", "status") == ["malformed"]
    assert rig.set_aside("listings", "item_id") == ["c"]


def test_alert_on_arrival_ignores_event_time(spark, rig, wanted):
    stream, add_data = rig.source("records", schemas.RECORDS_SCHEMA)
    lookup = lookup_table(spark, rig.path("lookup"))
    alert_sink = alerts.alert_table(spark, rig.path("alerts"), schemas.RECORD_SEQ_TYPE)
    offers = [
        make_item(item_id, price, accountName="ann")
        for item_id, price in zip("abbc", [40, 20, 20, 3])
    ]
    records_days_apart = [
        make_record(n, 9000 * n, offer) for n, offer in enumerate(offers)
    ]
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    for batch in (records_days_apart[:2], records_days_apart[2:]):
        add_data(*batch)
        rig.run(alerts.alert_on_arrival, stream, wanted, lookup, alert_sink)
    assert values(alert_sink.read(), "item_id", "avg_price") == [("b", 30), ("c", 21)]
    assert min(values(alert_sink.read(), "ts")) >= start_time


def test_ingest_resumes(spark, rig):
    stream, add_data = rig.source("pages", schemas.FEED_PAGES_SCHEMA)
    topic = FolderTopic(spark, rig.path("topic"))
    add_data(
        make_fetch(
            1, "0", page_text("1", make_stash("s", make_item("a"), make_item("b")))
        ),
        make_fetch(2, "1", "{"),
    )
    rig.run(ingest.ingest_feed, stream, topic)
    rig.forget_last_commits()
    add_data(make_fetch(3, "1", page_text("2", make_stash("s", make_item("a")))))
    rig.run(ingest.ingest_feed, stream, topic)
    assert values(topic.read(), "msg_partition", "msg_offset") == [
        (1, 0),
        (1, 1),
        (3, 0),
    ]
    assert rig.set_aside("pages", "fetch_id") == [2]


def test_stats_loader_resumes_and_quarantines_redelivered_record_once(spark, rig):
    stream, add_data = rig.source("records", schemas.RECORDS_SCHEMA)
    lookup = lookup_table(spark, rig.path("lookup"))
    malformed_record = make_record(9, 0, "{")
    add_data(
        stats(1, 5, 10), stats(2, 5, 7, "Ring"), malformed_record, malformed_record
    )
    rig.run(loaders.load_stats, stream, lookup)
    rig.forget_last_commits()
    add_data(stats(3, 4, 99), stats(4, 6, 8, "Ring"), malformed_record)
    rig.run(loaders.load_stats, stream, lookup)
    assert values(lookup.read(), "clean_name", "avg_price") == [
        ("Ring", 8),
        ("Storm Bow", 10),
    ]
    assert rig.set_aside("stats_records", "msg_offset") == [9]


def test_dedup_per_window_resumes(spark, rig):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    deduplicated_sink = cleaning.first_sighting_table(spark, rig.path("passed"))
    for seq, minute in enumerate([0, 11]):
        add_data(make_listing(seq, minute, item_id="a"))
        rig.run(cleaning.dedup_per_window, stream, deduplicated_sink)
        rig.forget_last_commits()
    assert values(deduplicated_sink.read(), "window_start", "seq") == [
        (at_minute(minute), int(minute > 0)) for minute in range(-15, 15, 5)
    ]


def test_backlog_is_split_into_micro_batches_with_same_result(spark, rig):
    stream, add_data = rig.source("records", schemas.RECORDS_SCHEMA, max_batch_bytes=1)
    items = item_table(spark, rig.path("items"))
    for offset, item_id in enumerate("aba"):
        add_data(make_enriched_record(offset, offset, offset, item_id))
    rig.run(loaders.load_items, stream, items)
    assert len(items.folder.names()) == 3
    assert values(items.read(), "item_id", "price") == [("a", 2), ("b", 1)]


def test_alerts_match_only_subscriptions_active_at_event_time(spark, rig):
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    alert_sink = alerts.alert_table(spark, rig.path("alerts"))
    spans = [{"sub_id": 1, "name_pattern": "bow", "opened_at": at_minute(10)}]

    def read_spans():
        return make_df(spark, spans, schemas.SUBSCRIPTION_SPANS_SCHEMA)

    with StreamJob(spark, rig.path("job")) as job:
        alerts.alert_on_listings(
            job, stream, read_spans, alert_sink, only_while_open=True
        )
        add_data(make_listing(1, 9), make_listing(2, 10))
        job.catch_up()
        spans[0]["closed_at"] = at_minute(20)
        spans.append({"sub_id": 2, "name_pattern": "bow", "opened_at": at_minute(20)})
        spans.append(
            {
                "sub_id": 3,
                "name_pattern": "",
                "opened_at": at_minute(20),
                "closed_at": at_minute(20),
            }
        )
        add_data(make_listing(3, 20), make_listing(4, 19))
        job.catch_up()
    assert values(alert_sink.read(), "sub_id", "seq") == [(1, 2), (1, 4), (2, 3)]


def test_cursor_ingest_continues_offsets_across_runs_and_stops_at_cycle(
    spark, rig, monkeypatch
):
    fetches = [
        make_fetch(
            5,
            "0",
            page_text("a", make_stash("s", make_item("p"), None, make_item("q"))),
        ),
        make_fetch(4, "a", page_text("b")),
        make_fetch(6, "a", "<html>"),
        make_fetch(
            3, "b", page_text("0", make_stash("s"), make_stash("t", make_item("r")))
        ),
        make_fetch(2, "elsewhere", page_text("0", make_stash("s", make_item("x")))),
    ]
    pages_df = make_df(spark, fetches, schemas.FEED_PAGES_SCHEMA)
    topic = FolderTopic(spark, rig.path("topic"), NUMBERED_RECORDS_SCHEMA)

    def run_ingest(start_cursor: str) -> str:
        return ingest_from_cursor(
            pages_df, topic, rig.path("job"), start_cursor, page_budget=2
        )

    fail_once(monkeypatch, topic, "append")
    with pytest.raises(OSError):
        run_ingest("0")
    assert [run_ingest("0"), run_ingest("b"), run_ingest("0")] == ["b", "0", "0"]
    assert values(
        topic.read(), "msg_offset", "step_no", "fetch_id", "stash_pos", "item_pos"
    ) == [
        (1, 1, 5, 0, 0),
        (2, 1, 5, 0, 2),
        (3, 3, 3, 1, 0),
    ]


def test_cursor_ingest_does_not_broadcast_page_links_of_large_feed(
    spark, rig, pass_plans
):
    fetches = (
        make_fetch(n, str(n), page_text(str(n + 1), make_stash("s", make_item("p"))))
        for n in range(60_000)
    )
    pages_df = make_df(spark, fetches, schemas.FEED_PAGES_SCHEMA)
    topic = FolderTopic(spark, rig.path("topic"), NUMBERED_RECORDS_SCHEMA)
    assert (
        ingest_from_cursor(pages_df, topic, rig.path("job"), "7", page_budget=3) == "10"
    )
    assert values(topic.read(), "msg_offset", "fetch_id") == [(1, 7), (2, 8), (3, 9)]
    assert pass_plans and not any("Broadcast" in plan for plan in pass_plans)
