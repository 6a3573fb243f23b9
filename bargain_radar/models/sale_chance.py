"""Predict the probability that a listing is removed by the next snapshot of its stash."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.times import utc_day
from bargain_radar.models.item_prices import item_features
from bargain_radar.models.linear import LinearModel, clamp, safe_exp
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_priced_listings,
)
from bargain_radar.operators.ordered import following, scan
from bargain_radar.operators.running_moments import RunningMoments
from bargain_radar.operators.validation import filter_valid_listings
from bargain_radar.rules import DEFAULT_RULES, Rules, SlidingWindow
from bargain_radar.sources.scratch import (
    materialize_measuring,
    materialize_if_large,
    scratch_scope,
)
from bargain_radar.sources.tables import write_snapshots

# Longer than the alert rule's window, because buyers compare against older prices too.
_PRICE_HISTORY_WINDOW = SlidingWindow(timedelta(days=4), timedelta(days=1))
_ITEM_FEATURES = ("mod_count", "has_mods", "level", "is_corrupted")

# Added to every price so that the logarithm is defined for free items.
_MIN_PRICE = 0.1


def build_listing_features(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the priced listings that belong to a stash, with the model's input and label columns.

    `next_ts` is the time of the stash's next snapshot, and `is_gone` is whether the item is missing
    from it; both are null until that snapshot exists. No other column depends on future data.
    """
    snapshot_key = ["stash_id", "ts"]
    stash_listings = filter_valid_listings(listings).filter(
        F.col("stash_id").isNotNull()
    )
    snapshot_items = materialize_if_large(
        stash_listings.select(*snapshot_key, "item_id").distinct()
    )
    stash_sizes = materialize_if_large(
        snapshot_items.groupBy(snapshot_key).agg(F.count("*").alias("stash_size"))
    )
    snapshots = scan(
        stash_sizes, ["stash_id"], ["ts"], {"next_ts": following(F.col("ts"))}
    )

    with_features = select_cleaning_columns(
        listings.withColumns(item_features()), "stash_id", *_ITEM_FEATURES
    )
    with_log_price = build_priced_listings(with_features, rules).select(
        *("seq", *snapshot_key, "item_id", "clean_name", "price", *_ITEM_FEATURES),
        F.ln(F.col("price") + _MIN_PRICE).alias("log_price"),
    )
    moments = RunningMoments(["clean_name"], "log_price", _PRICE_HISTORY_WINDOW)
    with_stats = moments.add_to(
        materialize_if_large(with_log_price), "usual", [_PRICE_HISTORY_WINDOW.panes - 1]
    )

    next_snapshot_items = snapshot_items.withColumnRenamed("ts", "next_ts").withColumn(
        "stays", F.lit(True)
    )
    return (
        lookup_join(materialize_if_large(with_stats), snapshots, snapshot_key, ["seq"])
        .join(next_snapshot_items, ["stash_id", "next_ts", "item_id"], "left")
        .withColumn(
            "is_gone", F.when(F.col("next_ts").isNotNull(), F.col("stays").isNull())
        )
        .drop("stays")
    )


def _features() -> dict[str, Column]:
    price_stats = F.col("usual")[0]
    novelty = 1 / price_stats["n"]
    return {
        "markup": clamp(F.col("log_price") - price_stats["mean"], 1.5),
        "is_alone": (F.col("stash_size") == 1).cast("int"),
        "novelty": novelty,
        "novel_log_price": novelty * clamp(F.col("log_price"), 7.0),
        **{f"novel_{name}": novelty * F.col(name) for name in _ITEM_FEATURES},
    }


def removal_probability(model: LinearModel) -> Column:
    """Return the predicted removal probability for the output of `build_listing_features`."""
    return 1 / (1 + safe_exp(-model.score(_features())))


@scratch_scope()
def train_sale_chance(
    listings: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Train on the listings whose label was known before the last UTC day and save the `model`.

    Writes the last day's `predictions`, and a `report` with their area under the ROC curve.
    """
    spark = listings.sparkSession
    labeled = build_listing_features(listings, rules).filter(
        F.col("next_ts").isNotNull()
    )
    dataset, last_day = materialize_measuring(labeled, utc_day(F.max("ts")))
    train_df = dataset.filter(utc_day("next_ts") < last_day)
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    )
    fitted = LinearModel.fit(estimator, train_df, _features(), F.col("is_gone"))
    model = fitted or LinearModel(0.0, {})
    model.save(spark, f"{output}/model")

    test_df = dataset.filter(utc_day("ts") == last_day)
    tables = write_snapshots(
        output,
        predictions=test_df.select(
            "seq", "is_gone", removal_probability(model).alias("gone_chance")
        ),
    )
    scored = tables["predictions"].withColumn("label", F.col("is_gone").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="gone_chance").evaluate(scored)
    report = scored.select(
        F.count("*").alias("test_rows"), F.lit(auc).alias("area_under_roc")
    )
    return tables | write_snapshots(output, report=report)
