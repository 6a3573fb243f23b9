"""Estimate from past rulings the probability that moderators find a seller guilty of price fixing.

Price fixers target one item name: they flood it with overpriced offers or repeatedly relist
underpriced bait. Honest sellers who price high or are clearing stock do so across many names. The
features therefore measure how concentrated a seller's mispricing is on a single name.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.models.linear import LinearModel, safe_exp
from bargain_radar.models.price_fixing import going_rates
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.sources.scratch import materialize, scratch_scope
from bargain_radar.sources.tables import write_snapshots

_NUM_FOLDS = 5


def get_final_rulings(rulings: DataFrame) -> DataFrame:
    """Return the latest non-null `is_upheld` value for each seller."""
    latest_outcome = F.max_by("is_upheld", F.struct("ruled_at", "ruling_id")).alias(
        "is_upheld"
    )
    return (
        rulings.dropna(subset=["account_name", "is_upheld"])
        .groupBy("account_name")
        .agg(latest_outcome)
    )


def compute_seller_concentration(priced: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compute the `flood_focus` and `bait_focus` concentration scores for each seller.

    Flood offers cost at least `factor` times the going rate, and bait offers at most 1 / `factor`
    times. Each score is the seller's highest count of such offers on one name, multiplied by that
    name's share of the seller's total.
    """
    offers = materialize(priced.select("seq", "clean_name", "account_name", "price"))
    price_ratio = F.col("price") / F.col("going_rate")
    conditions = {"flood": price_ratio >= factor, "bait": price_ratio <= 1 / factor}

    def concentration_score(kind: str) -> Column:
        return F.zeroifnull(F.try_divide(F.max(kind) ** 2, F.sum(kind))).alias(
            f"{kind}_focus"
        )

    return (
        lookup_join(offers, going_rates(offers), ["clean_name"], ["seq"], "left")
        .groupBy("account_name", "clean_name")
        .agg(
            *(
                F.count_if(condition).alias(kind)
                for kind, condition in conditions.items()
            )
        )
        .groupBy("account_name")
        .agg(*map(concentration_score, conditions))
    )


def _features() -> dict[str, Column]:
    flood = F.log1p("flood_focus")
    bait = F.log1p("bait_focus")
    return {"flood": flood, "bait": bait, "worse": F.greatest(flood, bait)}


@scratch_scope()
def train_on_rulings(
    priced: DataFrame, rulings: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Fit on 80% of sellers, save the `model`, and write all `sellers` with a predicted probability.

    `is_held_out` marks the 20% holdout set, and `is_upheld` is null for sellers without a ruling.
    """
    is_held_out = F.crc32(F.col("account_name").cast("binary")) % _NUM_FOLDS == 0
    with_labels = compute_seller_concentration(priced).join(
        get_final_rulings(rulings), "account_name", "left"
    )
    sellers = materialize(with_labels.withColumn("is_held_out", is_held_out))
    train_df = sellers.filter("is_upheld is not null and not is_held_out")
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    fitted = LinearModel.fit(estimator, train_df, _features(), F.col("is_upheld"))
    model = fitted or LinearModel(0.0, {})
    model.save(priced.sparkSession, f"{output}/model")
    probability = 1 / (1 + safe_exp(-model.score(_features())))
    return write_snapshots(
        output, sellers=sellers.withColumn("upheld_chance", probability)
    )
