"""Handle data skew by detecting hot keys and splitting them across tasks.

A single item name, seller or offer can account for a large share of a table. Aggregations tolerate
this because Spark combines rows before the shuffle; window functions and joins do not. Hot keys
and their split points are estimated from a sample, which affects load balancing but never results.

These functions read their input more than once, so pass expensive DataFrames through
`materialize_if_large` first.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar.functions.evaluation import with_column_no_pushdown
from bargain_radar.sources.scratch import is_small, materialize_measuring

SLICE_COLUMN = "_slice"

ROWS_PER_SLICE_CONF = "spark.bargain_radar.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 20_000

# Limit on the total split points across all hot keys, regardless of table size. This bounds every
# table with one row per hot key or per slice, which makes such tables safe to broadcast.
MAX_SPLIT_POINTS = 100_000

_SAMPLES_PER_SLICE = 16
_SAMPLES_PER_RANGE = 200
_SLICES_PER_TASK = 8

# Splitting costs an extra pass, so it is only worthwhile once a key holds half of a task's rows.
_MIN_SPLIT_POINTS = _SLICES_PER_TASK // 2


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of partitions used to shuffle `rows`."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _compute_split_points(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each hot key's `_hash` and sorted split points `_cuts`, and the max count per key."""
    if is_small(rows):
        return None, 0
    rows_per_slice = int(
        rows.sparkSession.conf.get(ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE))
    )
    split_budget = min(
        _SLICES_PER_TASK * get_shuffle_partitions(rows), MAX_SPLIT_POINTS
    )
    sample = (
        rows.sample(min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=1)
        .select(F.xxhash64(*keys).alias("_hash"), F.struct(*order_by).alias("position"))
        .persist()
    )
    try:
        subsample_fraction = min(
            1.0, _SAMPLES_PER_SLICE * split_budget / max(sample.count(), 1)
        )
        row_number = F.row_number().over(
            Window.partitionBy("_hash").orderBy("position")
        )
        split_points = (
            sample.sample(subsample_fraction, seed=2)
            .withColumn("number", row_number)
            .filter(F.col("number") % min(_SAMPLES_PER_SLICE, rows_per_slice) == 0)
            .limit(MAX_SPLIT_POINTS)
            .groupBy("_hash")
            .agg(F.sort_array(F.collect_list("position")).alias("_cuts"))
        )
        return materialize_measuring(split_points, F.zeroifnull(F.max(F.size("_cuts"))))
    finally:
        sample.unpersist()


def _with_hot_key_columns(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    return hashed.join(F.broadcast(hot_keys), "_hash", "left").drop("_hash")


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Split each hot key into slices of similar size, numbered by `order_by` in `SLICE_COLUMN`.

    `SLICE_COLUMN` is null for all other keys. Split points can fall between rows with the same
    timestamp, so bursts are split too. Returns None if there are no hot keys.
    """
    split_points, max_splits_per_key = _compute_split_points(rows, keys, order_by)
    if max_splits_per_key < _MIN_SPLIT_POINTS:
        return None
    rows = _with_hot_key_columns(rows, keys, split_points)
    first_slice = F.when(F.col("_cuts").isNotNull(), 0)
    rows = rows.withColumns(
        {SLICE_COLUMN: first_slice, "_position": F.struct(*order_by)}
    )
    # Binary search for the number of split points before the row, resolving one bit per step.
    for bit in reversed(range(max_splits_per_key.bit_length())):
        candidate = F.col(SLICE_COLUMN) + (1 << bit)
        is_after_split = F.get("_cuts", candidate - 1) < F.col("_position")
        rows = rows.withColumn(
            SLICE_COLUMN,
            F.when(is_after_split, candidate).otherwise(F.col(SLICE_COLUMN)),
        )
    # Block predicate pushdown: a filter expression would triple in size at each of these steps.
    return with_column_no_pushdown(
        rows.drop("_cuts", "_position"), SLICE_COLUMN, F.col(SLICE_COLUMN)
    )


def slice_by_range(rows: DataFrame, column: str, num_slices: int) -> DataFrame:
    """Bucket rows into up to `num_slices` ranges of a numeric column, numbered in `SLICE_COLUMN`."""
    num_slices = min(num_slices, MAX_SPLIT_POINTS)
    probabilities = [i / num_slices for i in range(1, num_slices)] or [0.0]
    sample = rows
    if not is_small(rows):
        sample = rows.sample(
            min(1.0, _SAMPLES_PER_RANGE * num_slices / max(rows.count(), 1)), seed=1
        )
    split_points = sorted(
        set(sample.approxQuantile(column, probabilities, 0.05 / num_slices))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *split_points, math.inf],
        inputCol=column,
        outputCol=SLICE_COLUMN,
    )
    return bucketizer.transform(rows).withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN).cast("int")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a table with one row per key, by broadcast if it is small, else by `salted_join`."""
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, row_id, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    always_shuffle: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread their `rows` across tasks.

    A hot key's rows are salted with a hash of `row_id`, and its lookup rows are replicated for
    every salt value. Unless `always_shuffle` is set, Spark may still broadcast a small side.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("shuffle_merge") if always_shuffle else df

    split_points, max_splits_per_key = _compute_split_points(rows, keys, row_id)
    if max_splits_per_key < _MIN_SPLIT_POINTS:
        return rows.join(apply_join_hint(lookup), list(keys), how)
    hot_keys = split_points.select("_hash", (F.size("_cuts") + 1).alias("_shares"))
    num_salts = F.coalesce("_shares", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*row_id), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_rows = _with_hot_key_columns(rows, keys, hot_keys).withColumn(
        "_salt", row_salt
    )
    replicated_lookup = _with_hot_key_columns(lookup, keys, hot_keys).withColumn(
        "_salt", all_salts
    )
    return salted_rows.join(
        apply_join_hint(replicated_lookup), [*keys, "_salt"], how
    ).drop("_salt", "_shares")
