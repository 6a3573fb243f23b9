"""Subscription loading and indexing for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bargain_radar.operators.subscriptions import SubscriptionIndex
from bargain_radar.sources.tables import SnapshotTable
from bargain_radar.streaming.job import StreamJob

# A static DataFrame, or a function that reloads it so subscriptions can change while the job runs.
Subscriptions = DataFrame | Callable[[], DataFrame]


def make_index_provider(
    job: StreamJob, subscriptions: Subscriptions
) -> Callable[[], SubscriptionIndex]:
    """Return a function that each batch calls to get the index of valid subscriptions."""

    def build_index(df: DataFrame) -> SubscriptionIndex:
        index = SubscriptionIndex(df)
        rejected_subscriptions(job).replace(index.rejected)
        return index

    if isinstance(subscriptions, DataFrame):
        static_index = build_index(subscriptions)
        return lambda: static_index
    return lambda: build_index(subscriptions())


def rejected_subscriptions(job: StreamJob) -> SnapshotTable:
    """Return the table of currently quarantined subscriptions, with their `status`."""
    return SnapshotTable(job.spark, f"{job.folder}/quarantine/subscriptions")
