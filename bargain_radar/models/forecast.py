"""Forecast each item name's typical price for its next trading hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar.functions.times import truncate_to_hour, utc_day
from bargain_radar.models.linear import LinearModel, safe_exp, ridge_regression
from bargain_radar.sources.scratch import materialize_measuring, scratch_scope
from bargain_radar.sources.tables import write_snapshots

_RECENT_HOURS = 15


def build_hourly_history(priced: DataFrame) -> DataFrame:
    """Compute the mean log price and lag features (null without history) per name and trading hour.

    The windows run over hourly aggregates, so their size does not depend on listing volume.
    """
    name_window = Window.partitionBy("clean_name").orderBy("hour_start")
    expanding_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = name_window.rowsBetween(-_RECENT_HOURS, -1)
    long_mean = F.sum(F.col("n") * F.col("actual")).over(expanding_window) / F.sum(
        "n"
    ).over(expanding_window)
    recent = F.col("recent")
    midpoint = (F.size("recent") - 1) / 2
    lower_idx = F.floor(midpoint).cast("int")
    upper_idx = F.ceil(midpoint).cast("int")
    return (
        priced.filter(F.col("price") > 0)
        .groupBy("clean_name", truncate_to_hour("ts").alias("hour_start"))
        .agg(F.count("*").alias("n"), F.avg(F.ln("price")).alias("actual"))
        .select(
            *("clean_name", "hour_start", "actual"),
            F.lag("actual").over(name_window).alias("previous"),
            long_mean.alias("long_mean"),
            F.sort_array(F.collect_list("actual").over(rolling_window)).alias("recent"),
        )
        .withColumn(
            "recent_median", (F.get(recent, lower_idx) + F.get(recent, upper_idx)) / 2
        )
        .drop("recent")
    )


def _features() -> dict[str, Column]:
    return {
        name: F.col(name) - F.col("previous") for name in ("long_mean", "recent_median")
    }


@scratch_scope()
def forecast_prices(priced: DataFrame, output: str) -> dict[str, DataFrame]:
    """Fit a mean-reversion price model on all UTC days except the last.

    Saves the `model`. Writes the last day's `predictions` and a `report` comparing their mean
    squared log error with a baseline that repeats the previous hour's price.
    """
    hourly, last_day = materialize_measuring(
        build_hourly_history(priced), utc_day(F.max("hour_start"))
    )
    hourly = hourly.filter(F.col("previous").isNotNull())
    train_df = hourly.filter(utc_day("hour_start") < last_day)
    log_return = F.col("actual") - F.col("previous")
    fitted = LinearModel.fit(ridge_regression(), train_df, _features(), log_return)
    model = fitted or LinearModel(0.0, {"recent_median": 1.0})
    model.save(priced.sparkSession, f"{output}/model")

    predictions = hourly.filter(utc_day("hour_start") == last_day).select(
        "clean_name",
        "hour_start",
        F.exp("actual").alias("actual_price"),
        F.exp("previous").alias("previous_price"),
        safe_exp(F.col("previous") + model.score(_features())).alias("forecast_price"),
    )
    snapshots = write_snapshots(output, predictions=predictions)

    def mean_squared_log_error(prediction_col: str) -> Column:
        return F.avg((F.ln(prediction_col) - F.ln("actual_price")) ** 2)

    report = snapshots["predictions"].select(
        F.count("*").alias("test_rows"),
        mean_squared_log_error("forecast_price").alias("model_error"),
        mean_squared_log_error("previous_price").alias("baseline_error"),
    )
    return snapshots | write_snapshots(output, report=report)
