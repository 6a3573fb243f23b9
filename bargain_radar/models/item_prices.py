"""Predict a fair price from an item's name and features, even for names with little or no history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.functions.times import utc_day
from bargain_radar.models.linear import LinearModel, safe_exp, ridge_regression
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.sources.scratch import (
    materialize,
    materialize_measuring,
    scratch_scope,
)
from bargain_radar.sources.tables import SnapshotTable, write_snapshots

ITEM_FEATURE_COLUMNS = ("item_name", "item_level", "corrupted", "sockets", "mods")

# Listing count at which a name's mean log price gets a weight of 0.5.
_SMOOTHING_COUNT = 0.25


def item_features() -> dict[str, Column]:
    """Return non-null numeric item features derived from a listing."""
    mod_count = F.zeroifnull(F.array_size("mods"))
    socket_count = F.array_size("sockets")
    features = {
        "is_plain": F.col("item_level").isNull().cast("int"),
        "is_named": (F.col("item_name") != "").cast("int"),
        "name_words": F.regexp_count("item_name", F.lit(" ")),
        "level": F.col("item_level") / 100,
        "is_corrupted": F.col("corrupted").cast("int"),
        "socket_count": socket_count,
        "link_count": socket_count
        - F.array_size(F.array_distinct("sockets.link_group")),
        "has_mods": F.least(mod_count, F.lit(1)),
        "mod_count": mod_count,
    }
    return {name: F.zeroifnull(value) for name, value in features.items()}


@dataclass(frozen=True)
class ItemPriceModel:
    """Regression of log price on the target-encoded item name and the item's features.

    The more listings a name has, the more weight its encoding gets. Item features have two sets of
    weights: one adjusts the price of a known name, and the other predicts it for an unknown name.
    """

    names: DataFrame
    regression: LinearModel

    @classmethod
    def fit(cls, priced: DataFrame) -> ItemPriceModel | None:
        """Fit on listings whose prices are all positive. Return None if there are no listings."""
        log_price = F.ln("price")
        name_stats = materialize(
            priced.groupBy("clean_name").agg(
                F.count("*").alias("seen"), F.sum(log_price).alias("log_sum")
            )
        )
        # Leave-one-out encoding: exclude each listing from its name's stats to avoid target leakage.
        examples = lookup_join(priced, name_stats, ["clean_name"], ["seq"]).withColumns(
            {"seen": F.col("seen") - 1, "log_sum": F.col("log_sum") - log_price}
        )
        regression = LinearModel.fit(
            ridge_regression(), examples, _features(), log_price
        )
        return regression and cls(name_stats, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ItemPriceModel:
        name_stats = SnapshotTable(spark, f"{path}/names").read()
        return cls(name_stats, LinearModel.load(spark, f"{path}/regression"))

    def save(self, path: str) -> None:
        write_snapshots(path, names=self.names)
        self.regression.save(self.names.sparkSession, f"{path}/regression")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price` to `listings`, which must have a `clean_name` column."""
        with_stats = lookup_join(listings, self.names, ["clean_name"], ["seq"], "left")
        predicted_price = safe_exp(self.regression.score(_features()))
        return with_stats.select(
            *listings.columns, predicted_price.alias("predicted_price")
        )


def _features() -> dict[str, Column]:
    listing_count = F.zeroifnull("seen")
    name_weight = listing_count / (listing_count + _SMOOTHING_COUNT)
    base_features = item_features()
    return {
        "trust": name_weight,
        "name_level": F.zeroifnull("log_sum") / (listing_count + _SMOOTHING_COUNT),
        **{
            f"known_{name}": name_weight * value
            for name, value in base_features.items()
        },
        **{
            f"unknown_{name}": (1 - name_weight) * value
            for name, value in base_features.items()
        },
    }


@scratch_scope()
def train_item_prices(priced: DataFrame, output: str) -> dict[str, DataFrame]:
    """Fit on all UTC days except the last and save the `model`.

    Writes the last day's `predictions` and a `report` comparing their mean absolute log error with
    a baseline that predicts the median training price. `priced` must have `ITEM_FEATURE_COLUMNS`.
    """
    required_cols = ("seq", "clean_name", "price", *ITEM_FEATURE_COLUMNS)
    with_day = priced.filter(F.col("price") > 0).select(
        *required_cols, utc_day("ts").alias("day")
    )
    listings, last_day = materialize_measuring(with_day, F.max("day"))
    train_df = listings.filter(F.col("day") < last_day)
    test_df = listings.filter(F.col("day") == last_day)

    model = ItemPriceModel.fit(train_df)
    if model is None:
        predictions = test_df.withColumn("predicted_price", F.lit(None).cast("double"))
    else:
        model.save(f"{output}/model")
        predictions = model.predict(test_df)
    snapshots = write_snapshots(
        output,
        predictions=predictions.select("seq", "clean_name", "price", "predicted_price"),
    )

    def mean_absolute_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.ln(prediction) - F.ln("price")))

    median = train_df.select(F.percentile_approx("price", 0.5)).scalar()
    report = (
        snapshots["predictions"]
        .withColumn("median", median)
        .select(
            F.count("*").alias("test_rows"),
            mean_absolute_log_error(F.col("predicted_price")).alias("model_error"),
            mean_absolute_log_error(F.col("median")).alias("baseline_error"),
        )
    )
    return snapshots | write_snapshots(output, report=report)
