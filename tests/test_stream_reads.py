"""Tests for how often streaming jobs read and write their rows. All listings are synthetic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.rules import Rules
from bargain_radar.session import temporary_settings
from bargain_radar.sources.scratch import is_small
from bargain_radar.streaming import alerts, cleaning, windows
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.repeats import SeenOfferState
from bargain_radar.streaming.running import create_price_aggregator
from tests.builders import at_minute, make_df, make_listing
from tests.comparison import values


def collect_per_batch(rig, stream_df: DataFrame, inspect_batch) -> list:
    results = []

    def process_batch(rows: DataFrame, batch_id: str) -> None:
        results.append(inspect_batch(rows))

    rig.run(cleaning.for_each_listing_batch, "look", stream_df, process_batch)
    return results


def is_scratch_copy(rows: DataFrame) -> bool:
    return any("/table-" in path for path in rows.inputFiles())


def test_parquet_listings_are_not_copied_and_keep_size_estimate(rig):
    stream_df, write_batch = rig.source("listings", schemas.LISTINGS_SCHEMA)
    write_batch(make_listing(1, 0))
    results = collect_per_batch(
        rig, stream_df, lambda rows: (is_scratch_copy(rows), is_small(rows))
    )
    assert results == [(False, True)]


def test_derived_listings_are_materialized_to_avoid_recomputation(rig):
    stream_df, write_batch = rig.source("listings", schemas.LISTINGS_SCHEMA)
    write_batch(make_listing(1, 0))
    assert collect_per_batch(
        rig, stream_df.withColumn("item_id", F.uuid()), is_scratch_copy
    ) == [True]


def test_resumed_job_uses_session_shuffle_partitions(spark, rig):
    stream_df, write_batch = rig.source("listings", schemas.LISTINGS_SCHEMA)
    conf_key = "spark.sql.shuffle.partitions"
    for seq, num_partitions in enumerate(["3", "5"]):
        write_batch(make_listing(seq, seq))
        with temporary_settings(spark, {conf_key: num_partitions}):
            results = collect_per_batch(
                rig, stream_df, lambda rows: rows.sparkSession.conf.get(conf_key)
            )
        assert results == [num_partitions]


def test_alerts_once_per_offer_despite_empty_invalid_and_duplicate_batches(
    spark, rig, wanted
):
    stream_df, write_batch = rig.source(
        "listings", schemas.LISTINGS_SCHEMA, max_batch_bytes=1
    )
    alert_table = alerts.alert_table(spark, rig.path("alerts"))
    write_batch()
    write_batch(make_listing(1, 0), make_listing(1, 0), make_listing(2, 1, note=None))
    write_batch(make_listing(3, 2, item_id=None))
    write_batch(make_listing(1, 0))
    rig.run(alerts.alert_on_listings, stream_df, wanted, alert_table)
    assert values(alert_table.read(), "seq") == [1]
    assert rig.set_aside("listings", "reject_reason") == ["missing_item_id"]


def test_batch_is_scanned_only_for_invalid_rows_panes_and_new_offers(
    spark, rig, wanted
):
    stream_df, write_batch = rig.source(
        "listings", schemas.LISTINGS_SCHEMA, max_batch_bytes=1
    )
    write_batch(make_listing(1, 0))
    write_batch(make_listing(2, 1))
    with StreamJob(spark, rig.path("job")) as job:
        alerts.alert_on_listings(
            job, stream_df, wanted, alerts.alert_table(spark, rig.path("alerts"))
        )
        job.catch_up()
        (query,) = spark.streams.active
        scan_counts = [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]
    assert scan_counts == [3, 3]


def test_running_prices_do_not_rescan_state_files(spark, rig):
    aggregator = create_price_aggregator(rig.idle_job, Rules())
    output_dfs = []
    for seq, price in enumerate([10.0, 20.0, 60.0]):
        row = make_listing(seq, seq) | {"clean_name": "Storm Bow", "price": price}
        aggregator.process(
            make_df(spark, [row], schemas.MARKET_SCHEMA), f"b{seq}", output_dfs.append
        )
    assert values(output_dfs[-1], "n", "avg_price") == [(3, 30)]
    assert not any("/state/" in path for path in output_dfs[-1].inputFiles())


def test_deduplicates_across_edge_case_batches_compactions_and_retries(
    spark, rig, either_way
):
    state = SeenOfferState(rig.idle_job, Rules(lateness=timedelta(minutes=30)))
    state.sighted.compact_after = 1

    def dedup_batch(batch_id: str, *rows: dict) -> list[int]:
        with state.dedup(batch_id) as dedup:
            return values(
                dedup(make_df(spark, rows, schemas.LISTINGS_SCHEMA), state.rules), "seq"
            )

    assert dedup_batch("doubled", *[make_listing(1, 0, note=None)] * 2) == [1]
    assert dedup_batch(
        "later", make_listing(2, 599), make_listing(3, 599, item_id=None)
    ) == [2, 3]
    assert dedup_batch("forgets", make_listing(4, 1, item_id="item1", note="")) == []
    assert dedup_batch("empty") == []
    next_hour_rows = [
        make_listing(5, 601, item_id="item2"),
        make_listing(6, 601, item_id=None),
        make_listing(7, 601),
    ]
    assert (
        dedup_batch("retried", *next_hour_rows)
        == dedup_batch("retried", *next_hour_rows)
        == [6, 7]
    )


def test_price_stats_read_each_batch_once_without_scratch_copy(spark, rig, monkeypatch):
    stream_df, write_batch = rig.source(
        "market", schemas.MARKET_SCHEMA, max_batch_bytes=1
    )
    table = windows.price_stats_table(spark, rig.path("stats"))
    scratch_copy_flags = []
    original_price_stats = windows.price_stats

    def spy_price_stats(rows: DataFrame, rules: Rules) -> DataFrame:
        scratch_copy_flags.append(is_scratch_copy(rows))
        return original_price_stats(rows, rules)

    monkeypatch.setattr(windows, "price_stats", spy_price_stats)
    row = {
        "ts": at_minute(0),
        "clean_name": "Storm Bow",
        "price": 10.0,
        "is_priced": True,
    }
    write_batch()
    write_batch(
        row,
        row,
        row | {"ts": None},
        row | {"is_priced": None},
        row | {"clean_name": None},
    )
    write_batch(row | {"price": 40.0}, row | {"price": None})
    with StreamJob(spark, rig.path("job")) as job:
        windows.maintain_price_stats(job, stream_df, table)
        job.catch_up()
        (query,) = spark.streams.active
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.batchId == 2
        ] == [2]
    assert scratch_copy_flags == [False] * 3
    stats_df = table.read()
    assert (
        values(stats_df.filter("clean_name is not null"), "n", "avg_price")
        == [(3, 20)] * 6
    )
    assert (
        values(stats_df.filter("clean_name is null"), "n", "avg_price") == [(1, 10)] * 6
    )


def test_update_heavy_stats_table_is_read_in_one_scan(spark, rig, either_way):
    table = windows.price_stats_table(spark, rig.path("stats"))
    for n, names in enumerate([["a", "b"], [], ["b", "b", None], ["c", None]], 1):
        rows = [
            {"clean_name": name, "window_start": at_minute(0), "n": n} for name in names
        ]
        table.upsert(make_df(spark, rows, table.schema.toDDL()))
    stats_df = table.read()
    assert (
        stats_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    latest_rows = values(stats_df.fillna({"clean_name": "?"}), "clean_name", "n")
    assert latest_rows == [("?", 4), ("a", 1), ("b", 3), ("c", 4)]
