"""Cluster sellers by activity, from casual players to bulk listers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.moments import Moments
from bargain_radar.sources.scratch import (
    materialize,
    materialize_measuring,
    scratch_scope,
)
from bargain_radar.sources.tables import write_snapshots

ACTIVITY_METRICS = (
    "sighting_count",
    "item_count",
    "stash_count",
    "market_count",
    "bargain_count",
)

_MAX_RESTARTS = 20


def build_seller_features(activity: DataFrame) -> DataFrame:
    """Return each seller's feature vector `point`: the log-transformed, standardized metrics."""
    log_metrics = [F.log1p(name) for name in ACTIVITY_METRICS]
    moments = [Moments.of(value) for value in log_metrics]
    scaling_stats = activity.select(
        *(F.struct(m.mean, m.deviation) for m in moments)
    ).first()
    standardized = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_metrics, scaling_stats)
    ]
    return activity.select("account_name", F.array(*standardized).alias("point"))


def _assign_clusters(sellers: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster_no` by k-means on distinct points weighted by count, as most are duplicates."""
    vector = array_to_vector("point")
    points, num_points = materialize_measuring(
        sellers.groupBy("point").count(), F.count("*")
    )
    if num_points <= num_clusters:
        centroids = F.lit(sorted(row.point for row in points.collect()) or [[0.0]])
        cluster_index = F.array_position(centroids, F.col("point")) - 1
        return sellers.withColumn("cluster_no", cluster_index.cast("int"))
    k_means = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100)
    k_means.setWeightCol("count").setPredictionCol("cluster_no")
    # A poor initialization can leave a cluster empty, so retry with another seed.
    for seed in range(1, 1 + _MAX_RESTARTS):
        model = k_means.setSeed(seed).fit(points.withColumn("features", vector))
        if all(model.summary.clusterSizes):
            break
    return model.transform(sellers.withColumn("features", vector)).drop("features")


@scratch_scope()
def cluster_sellers(
    activity: DataFrame, output: str, kinds: int = 5
) -> dict[str, DataFrame]:
    """Write `clusters` (centroid and size) and `sellers` (cluster and distance to its centroid)."""
    sellers = _assign_clusters(build_seller_features(materialize(activity)), kinds)
    centroid = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(ACTIVITY_METRICS)))
    )
    summary = sellers.groupBy("cluster_no").agg(
        F.count("*").alias("size"), centroid.alias("mean")
    )
    tables = write_snapshots(output, clusters=summary)
    squared_diffs = (
        (F.col("point")[axis] - F.col("mean")[axis]) ** 2
        for axis in range(len(ACTIVITY_METRICS))
    )
    assignments = sellers.join(F.broadcast(tables["clusters"]), "cluster_no").select(
        "account_name", "cluster_no", F.sqrt(sum(squared_diffs)).alias("distance")
    )
    return tables | write_snapshots(output, sellers=assignments)
