"""Replay historical data through a streaming job to backfill its outputs or test new rules."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.operators.hot_keys import (
    SLICE_COLUMN,
    get_shuffle_partitions,
    slice_by_range,
)
from bargain_radar.sources.inputs import repartition_small_scan, stream_folder
from bargain_radar.sources.scratch import (
    ScratchFolder,
    estimate_input_bytes,
    create_scratch_folder,
    scratch_scope,
)
from bargain_radar.streaming.job import StreamJob

MIN_BATCHES = 3
_MAX_BATCHES = 1000
_BYTES_PER_TASK = 64 * 1024 * 1024


class TableReplay:
    """Replays a static table on `stream` one batch at a time, in ascending order of a column.

    Rows are not modified. Unless `batches` is given, each batch is sized to roughly what the
    cluster can process in parallel.
    """

    def __init__(
        self, table: DataFrame, order_by: str = "ts", batches: int | None = None
    ) -> None:
        spark = table.sparkSession
        if batches is None:
            needed_batches = math.ceil(
                estimate_input_bytes(table)
                / (_BYTES_PER_TASK * get_shuffle_partitions(table))
            )
            batches = min(max(needed_batches, MIN_BATCHES), _MAX_BATCHES)
        self.folder = ScratchFolder(spark, "replay")
        self._waiting = self.folder / "waiting"
        self._arrived = (self.folder / "arrived").create()

        sort_key = F.col(order_by).cast("double")
        sliced = slice_by_range(table.withColumn("_place", sort_key), "_place", batches)
        staged = repartition_small_scan(
            sliced.drop("_place").withColumnRenamed(SLICE_COLUMN, "batch")
        )
        staged.write.partitionBy("batch").parquet(self._waiting.path)
        self._names = sorted(
            self._waiting.names(), key=lambda dir_name: int(dir_name.split("=")[1])
        )
        self.stream = stream_folder(
            spark, self._arrived.path, table.schema, max_batch_bytes=None
        )

    def release(self) -> bool:
        """Atomically publish the next batch to the stream. Return False if none remain."""
        if not self._names:
            return False
        dir_name = self._names.pop(0)
        (self._waiting / dir_name).rename_to(self._arrived / dir_name)
        return True


@contextmanager
def replayed_job(*replays: TableReplay) -> Iterator[StreamJob]:
    """Yield a job to configure inside the block, then run it to completion on exit.

    Afterwards, the staged input and all scratch space allocated inside the block are freed.
    """
    spark = replays[0].stream.sparkSession
    with scratch_scope():
        with StreamJob(spark, create_scratch_folder(spark, "job")) as job:
            yield job
            while any([replay.release() for replay in replays]):
                job.catch_up()
            job.finish()
    for replay in replays:
        replay.folder.free()
