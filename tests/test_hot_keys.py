import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from bargain_radar.operators import hot_keys, ordered
from bargain_radar.operators.hot_keys import SLICE_COLUMN
from bargain_radar.session import temporary_settings
from bargain_radar.sources.scratch import SMALL_INPUT_BYTES_CONF
from tests.builders import make_df
from tests.comparison import assert_same_rows, values

SCHEMA = "key string, place bigint, value bigint"
NUM_ROWS = 600_000


@pytest.fixture
def rows() -> list[dict]:
    rng = Random(5)
    return [
        {
            "key": rng.choice(["hot"] * 8 + ["warm", "warm", f"cold{position}"]),
            "place": position,
            "value": (
                rng.choice([None, rng.randrange(50)]) if position % 100 < 60 else None
            ),
        }
        for position in rng.sample(range(1000), 400)
    ]


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key and timestamp."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    settings = {SMALL_INPUT_BYTES_CONF: "0", hot_keys.ROWS_PER_SLICE_CONF: "5000"}
    with temporary_settings(spark, settings):
        yield spark.range(NUM_ROWS).select(
            key.alias("key"), F.lit(0).alias("instant"), "id"
        )


def build_all_folds() -> dict[str, ordered.Fold]:
    fold_names = ("previous", "following", "sum_before", "sum_of_others", "max_before")
    return {
        f"{name}_value": getattr(ordered, name)(F.col("value")) for name in fold_names
    }


def reference_scan(rows: list[dict], same_group) -> list[dict]:
    non_null_rows = sorted(
        (row for row in rows if row["value"] is not None), key=lambda r: r["place"]
    )
    result = []
    for row in rows:
        group = [other for other in non_null_rows if same_group(row, other)]
        before = [other["value"] for other in group if other["place"] < row["place"]]
        after = [other["value"] for other in group if other["place"] > row["place"]]
        aggregates = {
            "previous_value": before[-1] if before else None,
            "following_value": after[0] if after else None,
            "sum_before_value": sum(before),
            "sum_of_others_value": sum(before + after),
            "max_before_value": max(before, default=None),
        }
        result.append(row | aggregates)
    return result


def test_scan_per_key(spark, rows, either_way):
    scanned_df = ordered.scan(
        make_df(spark, rows, SCHEMA), ["key"], ["place"], build_all_folds()
    )
    assert_same_rows(
        scanned_df, reference_scan(rows, lambda a, b: a["key"] == b["key"])
    )


def test_scan_whole_table(spark, rows):
    scanned_df = ordered.scan_table(
        make_df(spark, rows, SCHEMA), "place", build_all_folds()
    )
    assert_same_rows(scanned_df, reference_scan(rows, lambda a, b: True))


def test_exact_median(spark, rows, either_way):
    groups = defaultdict(list)
    for row in rows:
        if row["value"] is not None:
            groups[row["key"]].append(row["value"])
    medians_df = ordered.exact_median(
        make_df(spark, rows, SCHEMA).dropna(), ["key"], "value"
    )
    expected = [
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    ]
    assert values(medians_df, "key", "n", "median") == sorted(expected)


def test_hot_key_is_split_into_small_ordered_slices(skewed):
    sliced_df = hot_keys.slice_hot_keys(skewed, ["key"], ["instant", "id"]).dropna()
    slice_stats_df = sliced_df.groupBy("key", SLICE_COLUMN).agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    keys, _, min_ids, max_ids, sizes = zip(*sorted(slice_stats_df.collect()))
    assert set(keys) == {-1}
    assert sum(sizes) == NUM_ROWS / 3
    assert max(sizes) < NUM_ROWS / 25
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_slice_count_scales_to_many_shuffle_partitions(spark, split_hot_keys):
    single_key_df = spark.range(60_000).withColumn("key", F.lit("hot"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        sliced_df = hot_keys.slice_hot_keys(single_key_df, ["key"], ["id"])
        scanned_df = ordered.scan(
            single_key_df, ["key"], ["id"], {"place": ordered.sum_before(F.lit(1))}
        )
    assert sliced_df.select(F.count_distinct(SLICE_COLUMN)).first()[0] == 20_000
    assert scanned_df.filter("place = id").count() == 60_000


def test_evenly_distributed_keys_are_not_sliced(skewed):
    assert hot_keys.slice_hot_keys(skewed.filter("key >= 0"), ["key"], ["id"]) is None


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 2500).select(
        F.col("id").alias("key"), F.col("id").alias("found")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = hot_keys.lookup_join(skewed, lookup_df, ["key"], ["id"], "left")
        is_correct = F.col("found").eqNullSafe(
            F.when(F.col("key") < 2500, F.col("key"))
        )
        partition_ids_df = joined_df.filter(is_correct).select(
            F.spark_partition_id().alias("task")
        )
        partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 5
