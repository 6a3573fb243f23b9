"""Compare sketches with exact results and evaluate models on held-out days."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from bargain_radar import schemas
from bargain_radar.models import forecast, item_prices, sale_chance, seller_kinds
from bargain_radar.models.linear import LinearModel
from bargain_radar.operators.market import build_priced_listings
from bargain_radar.plans import reports
from bargain_radar.plans.shared import read_listings, read_priced
from tests.builders import make_df, make_listing
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql, values


@pytest.fixture(params=["generated", "awkward"])
def folder(request, data_folder, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else str(data_folder / "sf0.01")


@pytest.fixture
def large_folder(data_folder) -> str:
    return str(data_folder / "sf0.1")


def load_sightings_with_names(folder: str) -> list[dict]:
    names_by_seq = {
        row["seq"]: row for row in run_reference_sql("clean_item_names", folder)
    }
    return [
        row | names_by_seq[row["seq"]]
        for row in run_reference_sql("valid_sightings", folder)
    ]


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    prices = defaultdict(list)
    for row in run_reference_sql("market_windows", folder):
        if row["is_priced"]:
            prices[row["clean_name"], row["window_start"]].append(row["price"])
    for row in collect_rows(reports.approx_price_quantiles(spark, folder)):
        sorted_prices = sorted(prices.pop((row["clean_name"], row["window_start"])))
        assert row["n"] == len(sorted_prices)
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in sorted_prices
            assert 100 * bisect_left(sorted_prices, estimate) <= (percentile + 1) * len(
                sorted_prices
            )
            assert 100 * bisect_right(sorted_prices, estimate) >= (
                percentile - 1
            ) * len(sorted_prices)
    assert not prices


def test_distinct_counts_are_within_five_percent(spark, folder):
    sightings_by_window = defaultdict(list)
    for row in load_sightings_with_names(folder):
        hour = row["ts"].replace(minute=0, second=0, microsecond=0)
        for hour_offset in range(6):
            sightings_by_window[
                row["league"], hour - timedelta(hours=hour_offset)
            ].append(row)
    columns = {"seller": "account_name", "item": "item_id", "name": "clean_name"}
    for row in collect_rows(reports.approx_market_breadth(spark, folder)):
        sightings = sightings_by_window.pop((row["league"], row["window_start"]))
        assert row["sighting_count"] == len(sightings)
        for dimension, column in columns.items():
            exact_count = len({sighting[column] for sighting in sightings})
            assert row[f"{dimension}_estimate"] == pytest.approx(exact_count, rel=0.05)
    assert not sightings_by_window


def test_heavy_hitters_are_found_and_counted_within_tolerance(spark, folder):
    sightings = load_sightings_with_names(folder)
    daily_totals = Counter(row["ts"].date() for row in sightings)
    exact_counts = Counter((row["ts"].date(), row["clean_name"]) for row in sightings)
    estimates = reports.approx_hot_names(spark, folder).collect()
    for day, name, day_total, estimate in estimates:
        assert day_total == daily_totals[day]
        assert exact_counts[day, name] >= 0.005 * day_total
        assert abs(estimate - exact_counts[day, name]) <= 0.005 * day_total
    heavy_hitters = {
        key for key, n in exact_counts.items() if n >= 0.01 * daily_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {
        (row.utc_day, row.clean_name) for row in estimates
    }


def test_item_price_model_beats_median_baseline_and_matches_after_reload(
    spark, data_folder, tmp_path
):
    priced_df = read_priced(
        spark, str(data_folder / "sf0.01"), *item_prices.ITEM_FEATURE_COLUMNS
    )
    outputs = item_prices.train_item_prices(priced_df, str(tmp_path))
    report = outputs["report"].first()
    assert report.test_rows > 500
    assert report.model_error < 0.5 * report.baseline_error

    loaded_model = item_prices.ItemPriceModel.load(spark, f"{tmp_path}/model")
    unpriced_df = priced_df.join(outputs["predictions"], "seq", "left_semi").drop(
        "price", "note"
    )
    columns = ("seq", "predicted_price")
    assert_same_rows(
        loaded_model.predict(unpriced_df).select(*columns),
        outputs["predictions"].select(*columns),
    )


def test_sale_probability_auc_beats_random_baseline(spark, large_folder, tmp_path):
    outputs = sale_chance.train_sale_chance(
        read_listings(spark, large_folder), str(tmp_path)
    )
    assert outputs["report"].first().area_under_roc > 0.6

    # The saved model also scores unlabelled listings, whose stash has not been republished yet.
    unlabelled_df = make_df(
        spark,
        [make_listing(1, 0, 50), make_listing(2, 0, 90), make_listing(3, 0, 9)],
        schemas.LISTINGS_SCHEMA,
    )
    probability = sale_chance.removal_probability(
        LinearModel.load(spark, f"{tmp_path}/model")
    ).alias("chance")
    scored_df = sale_chance.build_listing_features(unlabelled_df).select(
        probability, "price", "is_gone"
    )
    assert [row[1:] for row in sorted(scored_df.collect())] == [
        (90, None),
        (50, None),
        (9, None),
    ]


def test_forecast_beats_last_price_baseline(spark, large_folder, tmp_path):
    outputs = forecast.forecast_prices(read_priced(spark, large_folder), str(tmp_path))
    report = outputs["report"].first()
    assert report.model_error < 0.8 * report.baseline_error


def test_predictions_have_no_target_leakage(spark, tmp_path):
    def train_and_predict(last_price: float) -> list:
        rows = [make_listing(hour, 60 * hour, 10 + hour % 7) for hour in range(30)]
        listings_df = make_df(
            spark, [*rows, make_listing(30, 1800, last_price)], schemas.LISTINGS_SCHEMA
        )
        priced_df = build_priced_listings(listings_df)
        output_dir = f"{tmp_path}/{last_price}"
        price_predictions_df = item_prices.train_item_prices(
            priced_df, f"{output_dir}/fair"
        )["predictions"]
        forecast_df = forecast.forecast_prices(priced_df, f"{output_dir}/hourly")[
            "predictions"
        ]
        return values(price_predictions_df, "predicted_price") + values(
            forecast_df, "forecast_price"
        )

    assert train_and_predict(1) == pytest.approx(train_and_predict(900))


def test_models_without_training_rows(spark, tmp_path):
    listings_df = make_df(
        spark, [make_listing(1, 0, 4), make_listing(2, 60, 9)], schemas.LISTINGS_SCHEMA
    )
    priced_df = build_priced_listings(listings_df)
    price_predictions_df = item_prices.train_item_prices(priced_df, f"{tmp_path}/fair")[
        "predictions"
    ]
    assert values(price_predictions_df, "predicted_price") == [None, None]
    sale_predictions_df = sale_chance.train_sale_chance(
        listings_df, f"{tmp_path}/sale"
    )["predictions"]
    assert sale_predictions_df.collect() == [(1, True, 0.5)]
    forecast_df = forecast.forecast_prices(priced_df, f"{tmp_path}/hourly")[
        "predictions"
    ]
    assert values(forecast_df, "forecast_price") == [pytest.approx(4)]


def test_forecast_is_empty_when_last_day_has_only_unseen_names(spark, tmp_path):
    rows = [
        make_listing(1, 0),
        make_listing(2, 60),
        make_listing(3, 1500, item_name="New"),
    ]
    priced_df = build_priced_listings(make_df(spark, rows, schemas.LISTINGS_SCHEMA))
    assert forecast.forecast_prices(priced_df, str(tmp_path))["predictions"].isEmpty()


@pytest.mark.parametrize(
    "sizes", [[1, 1, 1], [1, 1, 2], [1000, 1001, 1002, 1003, 1, 1]]
)
def test_small_input_yields_one_cluster_per_distinct_seller_profile(
    spark, tmp_path, sizes
):
    schema = ", ".join(
        ["account_name string", *(f"{m} bigint" for m in seller_kinds.ACTIVITY_METRICS)]
    )
    rows = [
        dict.fromkeys(seller_kinds.ACTIVITY_METRICS, 1)
        | {"account_name": f"{n}", "item_count": size}
        for n, size in enumerate(sizes)
    ]
    outputs = seller_kinds.cluster_sellers(make_df(spark, rows, schema), str(tmp_path))
    assert values(outputs["clusters"], "size") == sorted(Counter(sizes).values())
    assert values(outputs["sellers"], "distance") == pytest.approx([0] * len(sizes))
