from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bargain_radar import Rules, SlidingWindow, schemas
from bargain_radar.jobs import backfill
from bargain_radar.operators import dedup, market, running, statistics
from bargain_radar.operators.alerts import bargain_listings
from bargain_radar.sources.tables import SnapshotTable, item_table
from tests.builders import at_minute, make_df, make_listing, subscriptions
from tests.comparison import assert_same_rows, values

# One day of listings for a single item name.
DAY_LISTINGS = [
    make_listing(1, 600, 100, item_id="i1"),
    make_listing(2, 601, 100, item_id="i1"),
    make_listing(3, 612, 100, item_id="i1"),
    make_listing(4, 620, item_id="i2", note="~b/o 2 exa"),
    make_listing(5, 630, note="~price 5 chaos"),
    make_listing(6, 635, 1, league="Hardcore"),
    make_listing(7, 640, note=None),
    make_listing(8, 650, 40),
    make_listing(9, 660, item_id="i2", note="~b/o 1 exa"),
    make_listing(10, 970, 60),
    make_listing(11, 971, 1, account_name=None, league=None),
]


@pytest.fixture
def day(spark):
    return make_df(spark, DAY_LISTINGS, schemas.LISTINGS_SCHEMA)


def test_duplicate_is_kept_only_in_newly_opened_windows(spark):
    deduplicated_df = dedup.first_per_window(
        make_df(spark, DAY_LISTINGS[:3], schemas.LISTINGS_SCHEMA)
    )
    assert values(deduplicated_df, "seq", "window_start") == [
        *((1, at_minute(minute)) for minute in (585, 590, 595, 600)),
        *((3, at_minute(minute)) for minute in (605, 610)),
    ]


def test_dropped_duplicates_extend_suppression_period(spark):
    minutes = [0, 15, 30, 49.99, 65]
    rows = [
        make_listing(seq, minute, item_id="same") for seq, minute in enumerate(minutes)
    ]
    assert values(
        dedup.new_offers(make_df(spark, rows, schemas.LISTINGS_SCHEMA)), "seq"
    ) == [0, 4]


def test_dedup_key_columns_are_compared_separately(spark):
    rows = [
        make_listing(1, 0, account_name="ab", item_id="c"),
        make_listing(2, 0, account_name="a", item_id="bc"),
        make_listing(3, 0, item_id="d", note=None),
        make_listing(4, 0, item_id="d", note=""),
    ]
    assert values(
        dedup.new_offers(make_df(spark, rows, schemas.LISTINGS_SCHEMA)), "seq"
    ) == [1, 2, 3]


def test_deduplicates_across_leagues(spark):
    rows = [
        make_listing(1, 0, item_id="same", league="Hardcore"),
        make_listing(2, 1, item_id="same"),
    ]
    assert market.build_market_listings(
        make_df(spark, rows, schemas.LISTINGS_SCHEMA)
    ).isEmpty()


def test_running_type_counts_and_price_stats(day):
    counts_df = running.with_running_type_counts(market.build_market_listings(day))
    assert values(counts_df, "seq", "type_count") == [
        (1, 1),
        (4, 2),
        (5, 3),
        (8, 4),
        (9, 5),
        (10, 2),
    ]
    stats_df = running.running_price_stats(market.build_priced_listings(day))
    assert values(stats_df, "seq", "n", "avg_price", "std_price") == [
        (1, 1, 100, 0),
        (4, 2, 133, 33),
        (8, 3, 102, pytest.approx(51.458721)),
        (9, 4, 97.25, pytest.approx(45.317629)),
        (10, 2, 71.5, 11.5),
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(), [1, 8, 10]),
        (Rules(alert_sigmas=2), [1]),
        (Rules(min_count=3), [8]),
        (Rules(max_price=60), [8]),
        (Rules(league="Hardcore"), [6]),
        (
            Rules(stats_window=SlidingWindow(timedelta(hours=1), timedelta(hours=1))),
            [1, 8, 9, 10],
        ),
    ],
)
def test_bargain_detection_respects_rules(day, rules, expected):
    assert (
        values(bargain_listings(market.build_priced_listings(day, rules), rules), "seq")
        == expected
    )


def test_identical_prices_have_zero_stddev_and_all_meet_threshold(spark, either_way):
    price = 2891 / 2.9
    ts = F.timestamp_seconds(F.col("id") / 5)
    priced_df = spark.range(100_000).select(F.col("id"), ts, F.lit("Bow"), F.lit(price))
    priced_df = priced_df.toDF("seq", "ts", "clean_name", "price")
    bargain_counts_df = (
        bargain_listings(priced_df).groupBy("avg_price", "std_price").count()
    )
    assert bargain_counts_df.collect() == [(price, 0, 100_000)]
    window_stats_df = (
        statistics.price_stats(priced_df).select("avg_price", "std_price").distinct()
    )
    assert window_stats_df.collect() == [(price, 0)]


def test_squared_price_overflow_triggers_no_false_alert(spark):
    rows = [make_listing(1, 0, "1e200"), make_listing(2, 1, 5), make_listing(3, 70, 5)]
    assert bargain_listings(
        market.build_priced_listings(make_df(spark, rows, schemas.LISTINGS_SCHEMA))
    ).isEmpty()


def test_incremental_stats_with_history_match_full_recompute(
    spark, awkward_folder, either_way
):
    priced_df = market.build_priced_listings(
        spark.read.parquet(f"{awkward_folder}/listings.parquet")
    )
    priced_df = spark.createDataFrame(
        priced_df.select("seq", "ts", "clean_name", "price").toArrow()
    )
    is_later = F.expr(
        "(ts, seq) >= (timestamp '2024-03-10 06:00:00Z' as ts, 2500L as seq)"
    )
    earlier_df = priced_df.filter(~is_later)
    history = running.name_price_moments(Rules()).summaries(earlier_df)
    assert_same_rows(
        running.running_price_stats(priced_df.filter(is_later), history=history),
        running.running_price_stats(priced_df).filter(is_later),
    )


def test_alert_job_quarantines_invalid_input_and_overwrites_on_rerun(
    spark, day, tmp_path
):
    subscriptions_df = make_df(
        spark, subscriptions("storm", "(", None), schemas.SUBSCRIPTIONS_SCHEMA
    )
    outputs = backfill.replay_alerts(day, subscriptions_df, str(tmp_path))
    assert values(outputs["alerts"], "sub_id", "seq") == [(0, 1), (0, 8), (0, 10)]
    assert values(outputs["rejected_listings"], "reject_reason") == [
        "missing_account_name"
    ]
    assert values(outputs["rejected_subscriptions"], "status") == ["invalid", "missing"]

    backfill.replay_alerts(day, subscriptions_df, str(tmp_path), Rules(alert_sigmas=2))
    assert values(SnapshotTable(spark, f"{tmp_path}/alerts").read(), "seq") == [1]


def test_backfilled_table_supports_incremental_upserts(spark, day, tmp_path):
    assert values(backfill.rebuild_items(day, str(tmp_path))["items"], "seq") == [
        1,
        5,
        8,
        9,
        10,
    ]
    items = item_table(spark, f"{tmp_path}/items")
    updates = [
        {"item_id": "i1", "price": 1.0, "ts": at_minute(999)},
        {"item_id": "i2", "price": 2.0, "ts": at_minute(0)},
    ]
    items.upsert(make_df(spark, updates, "item_id string, price double, ts timestamp"))
    assert values(items.read(), "price") == [-2, 1, 40, 60, 83]
