"""Test reports on small synthetic inputs against hand-calculated results."""

import pytest
from pytest import approx

from bargain_radar.cli import QUERIES
from tests.builders import (
    at_minute,
    make_fetch,
    make_item,
    make_listing,
    page_text,
    make_record,
    subscriptions,
    write_tables,
)
from tests.comparison import values

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_priced_listings(*prices) -> list[dict]:
    return [make_listing(seq, seq, price) for seq, price in enumerate(prices)]


def test_price_that_overflows_when_squared_is_clipped(run):
    clipped_df = run(
        "clipped_price_stats", listings=make_priced_listings(*[9, 11] * 25, "1e200")
    )
    [row] = values(clipped_df, "n", "n_kept", "round_count", "avg_price", "std_price")
    assert row == (51, 50, 1, approx(10), approx(1))


@pytest.mark.parametrize(
    "name", ["price_stats", "running_price_stats", "rebuild_stats_table"]
)
def test_extreme_prices_have_finite_mean_and_stddev(run, name, either_way):
    rows = [
        make_listing(seq, 2 * seq, price) for seq, price in enumerate([0, "1e308"] * 20)
    ]
    complete_stats_df = run(name, listings=rows).filter("n = 40")
    actual = values(complete_stats_df, "avg_price", "std_price")
    assert actual and actual == [(approx(5e307), approx(5e307))] * len(actual)


def test_infinite_price_is_counted_but_not_stored(run):
    enriched_df = run("enriched_listings", listings=make_priced_listings(1, "1e999", 3))
    assert values(enriched_df, "price", "type_count") == [(1, 1), (3, 3)]


def test_rejection_summary_counts_duplicate_records_once(run):
    valid = make_record(1, 0, make_item("a", accountName="ann"))
    malformed = make_record(2, 0, "{")
    summary_df = run(
        "rejection_summary",
        listing_records=[
            valid,
            valid,
            malformed,
            malformed,
            malformed,
            make_record(3, MINUTES_PER_DAY, make_item("b")),
        ],
        listings=[*make_priced_listings(1, 2, 3), make_listing(9, 0, league=None)],
        feed_pages=[make_fetch(1, "0", page_text("1")), make_fetch(2, "1", None)],
        subscriptions=subscriptions("bow", "("),
    )
    assert values(
        summary_df, "source", "utc_day", "reject_reason", "n", "day_share"
    ) == [
        ("feed_pages", at_minute(0).date(), "empty", 1, 0.5),
        ("listing_records", at_minute(0).date(), "malformed", 1, 0.5),
        (
            "listing_records",
            at_minute(MINUTES_PER_DAY).date(),
            "missing_account_name",
            1,
            1,
        ),
        ("listings", at_minute(0).date(), "missing_league", 1, 0.25),
        ("subscriptions", at_minute(-60).date(), "invalid", 1, 0.5),
    ]


def test_price_trend_when_price_doubles_every_six_hours(run):
    rows = [make_listing(step, 360 * step, 2**step) for step in range(11)]
    [trend] = values(
        run("price_trends", listings=rows), "n", "daily_factor", "typical_price"
    )
    assert trend == (11, approx(16), approx(32))


def test_implied_rate_is_median_of_per_name_median_ratios(run):
    notes_by_type = {
        "Bow": ["100 chaos", "200 chaos", "2 exa"],
        "Axe": ["95 chaos", "1 exa"],
        "Cap": ["9 exa"],
    }
    offers = [
        (type_line, note)
        for type_line, notes in notes_by_type.items()
        for note in notes
    ]
    rows = [
        make_listing(seq, seq, type_line=type_line, note=f"~b/o {note}")
        for seq, (type_line, note) in enumerate(offers)
    ]
    rates_df = run("implied_currency_rates", listings=rows)
    [rate] = values(rates_df, "currency", "name_count", "implied_rate", "fixed_rate")
    assert rate == ("exa", 2, 85, 83)


def test_resale_is_next_offer_by_different_seller(run):
    offers = [("ann", 10), ("ann", 12), ("bob", 35), ("cyd", 99)]
    rows = [
        make_listing(seq, seq, price, item_id="a", account_name=seller)
        for seq, (seller, price) in enumerate(offers)
    ]
    resold_df = run("resold_bargains", listings=rows)
    [resale] = values(resold_df, "seq", "resale_seq", "resale_account", "price_ratio")
    assert resale == (0, 2, "bob", 3.5)


def test_funnel_classifies_listings_by_first_failed_check(run):
    listing_by_outcome = {
        "bargain": make_listing(0, 0, 10),
        "repeat": make_listing(1, 1, 10, item_id="item0", league="Hardcore"),
        "invalid": make_listing(2, 2, type_line=None, note=None),
        "no_currency": make_listing(3, 3, note="~b/o 5 beads", league="Hardcore"),
        "other_league": make_listing(4, 4, note="~price 5 chaos", league="standard"),
        "unpriced": make_listing(5, 5, note="~price 5 chaos"),
        "no_deal": make_listing(6, 6, 20),
        "out_of_band": make_listing(7, 7, 0),
    }
    funnel_df = run("listing_funnel", listings=listing_by_outcome.values())
    assert values(funnel_df, "outcome", "n", "hour_share") == [
        (outcome, 1, 1 / 8) for outcome in sorted(listing_by_outcome)
    ]
