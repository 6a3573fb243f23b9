"""Order-dependent values per key, computed without sending a hot key to a single task.

`scan` is a skew-tolerant window function. Hot keys are split into slices, each slice is scanned
independently, and one summary row per slice carries values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bargain_radar.operators.hot_keys import (
    SLICE_COLUMN,
    get_shuffle_partitions,
    slice_by_range,
    slice_hot_keys,
)
from bargain_radar.sources.scratch import materialize_if_large


@dataclass(frozen=True)
class Fold:
    """A window computation over the preceding or following rows that can be split across slices.

    Attributes:
        value: The input expression for each row. Nulls are ignored.
        over: Builds the per-row result over an ordered window.
        summary: Builds the aggregate that summarizes a whole slice, given value and sort key.
        combine: Merges the result from the row's own slice with that from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> Fold:
    """Build a fold for the previous non-null value."""
    return Fold(
        value,
        over=lambda name, window: F.expr(f"lag({name}) ignore nulls").over(window),
        summary=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def following(value: Column) -> Fold:
    """Build a fold for the next non-null value."""
    return Fold(
        value,
        over=lambda name, window: F.expr(f"lead({name}) ignore nulls").over(window),
        summary=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def sum_before(value: Column) -> Fold:
    """Build a fold for the sum of all preceding values, or 0 if there are none."""
    return Fold(
        value,
        over=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        summary=lambda column, _: F.sum(column),
        combine=lambda in_slice, cross_slice: in_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def sum_of_others(value: Column) -> Fold:
    """Build a fold for the sum over all other rows with the same key."""

    def sum_excluding_current(name: str, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(full_frame) - F.col(name)

    return Fold(
        F.coalesce(value, F.lit(0)),
        over=sum_excluding_current,
        summary=lambda column, _: F.sum(column),
        combine=lambda in_slice, cross_slice: in_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def max_before(value: Column) -> Fold:
    """Build a fold for the maximum of all preceding values."""
    return Fold(
        value,
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summary=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: dict[str, Fold],
) -> DataFrame:
    """Add one column per named fold. A pass may reference columns added by earlier passes.

    Keys must not be null, and `order_by` must be unique within a key.
    """
    sliced = slice_hot_keys(df, keys, order_by)
    if sliced is not None:
        return _scan_slices(sliced, keys, order_by, passes)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for folds in passes:
        df = _apply_folds(_with_fold_inputs(df, folds), window, folds)
    return df


def scan_table(df: DataFrame, order_by: str, *passes: dict[str, Fold]) -> DataFrame:
    """Like `scan`, but over the whole table, ordered by one unique numeric column."""
    return _scan_slices(
        slice_by_range(df, order_by, get_shuffle_partitions(df)), [], [order_by], passes
    )


def _with_fold_inputs(df: DataFrame, folds: dict[str, Fold]) -> DataFrame:
    return df.withColumns({name: fold.value for name, fold in folds.items()})


def _apply_folds(
    df: DataFrame, window: WindowSpec, folds: dict[str, Fold]
) -> DataFrame:
    return df.withColumns(
        {name: fold.over(name, window) for name, fold in folds.items()}
    )


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    passes: Sequence[dict[str, Fold]],
) -> DataFrame:
    for folds in passes:
        sliced = _apply_folds_across_slices(
            _with_fold_inputs(sliced, folds), keys, order_by, folds
        )
    return sliced.drop(SLICE_COLUMN)


def _apply_folds_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: dict[str, Fold],
) -> DataFrame:
    slice_key = [*keys, SLICE_COLUMN]
    sort_key = F.struct(*order_by)
    summaries = (
        sliced.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(SLICE_COLUMN, *keys)
        .agg(
            *(
                fold.summary(F.col(name), sort_key).alias(name)
                for name, fold in folds.items()
            )
        )
    )
    other_slices = _apply_folds(
        summaries, Window.partitionBy(*keys).orderBy(SLICE_COLUMN), folds
    ).select(*slice_key, F.struct(*folds).alias("_others"))
    combined = {
        name: fold.combine(F.col(name), F.col("_others")[name])
        for name, fold in folds.items()
    }
    return (
        _apply_folds(sliced, Window.partitionBy(*slice_key).orderBy(*order_by), folds)
        .join(F.broadcast(other_slices), slice_key, "left")
        .withColumns(combined)
        .drop("_others")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_by`."""
    descending = [F.col(name).desc() for name in order_by]
    return top_n_per_key(df, keys, descending, 1, "_rank").drop("_rank")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `count` rows for each key, numbered from 1 in `rank_column`.

    Spark applies the limit in each task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def with_middle_values(
    value_counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Mark the median rows of a frequency table with one row per key and value, counted in `n`.

    `middle` holds the value on the one or two middle rows of each key and is null elsewhere, so
    its mean per key is the exact median.
    """
    n = F.col("n")
    n_below = F.col("_below")
    n_others = F.col("_others_n")
    folds = {"_below": sum_before(n), "_others_n": sum_of_others(n)}
    ranked = scan(materialize_if_large(value_counts), keys, [value], folds)
    n_above = n_others - n_below
    is_middle = F.abs(n_below - n_above) <= n
    return ranked.withColumn("middle", F.when(is_middle, F.col(value))).drop(
        "_below", "_others_n"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the row count `n` and exact `median` per key. The column must not contain nulls."""
    value_counts = df.groupBy(*keys, value).agg(F.count("*").alias("n"))
    return (
        with_middle_values(value_counts, keys, value)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.avg("middle").alias("median"))
    )
