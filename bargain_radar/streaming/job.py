"""Lifecycle management for a job's streaming queries, checkpoints and persistent state."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bargain_radar.functions.times import format_duration
from bargain_radar.sources.scratch import materialize, scratch_scope
from bargain_radar.sources.tables import AppendTable, Schema, SnapshotTable

# Receives a micro-batch and a batch ID that is stable across retries.
BatchHandler = Callable[[DataFrame, str], None]

_log = logging.getLogger(__name__)


class StreamJob:
    """A group of streaming queries. A job recreated on the same folder resumes from its checkpoints.

    Spark retries the last batch if it was not committed, so handlers must be idempotent: they write
    to tables that accept each batch only once, and read their state as it was before the batch.

    Queries use neither watermarks nor Spark's state store, where a single bad timestamp could cause
    valid rows to be dropped as late. State is stored in tables instead; see `streaming.state`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta = timedelta(0)
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._interval = interval
        self._queries: dict[str, StreamingQuery] = {}
        self._last_reported: dict[str, int] = {}
        self._at_end_of_input: list[Callable[[], None]] = []

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def quarantine(self, name: str) -> AppendTable:
        """Return the named quarantine table for rejected input."""
        return AppendTable(self.spark, f"{self.folder}/quarantine/{name}")

    def state(self, name: str, schema: Schema) -> SnapshotTable:
        """Return a table that persists state between batches."""
        return SnapshotTable(self.spark, f"{self.folder}/state/{name}", schema)

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler, copy: bool = True
    ) -> None:
        """Start a query that calls `handler` on each micro-batch.

        With `copy`, each batch is materialized in scratch space, so it is computed only once.
        Otherwise every read rescans the source and counts toward the query's reported input rows.
        """
        prepare_batch = materialize if copy else _rebind_to_session

        def run_batch(rows: DataFrame, epoch_id: int) -> None:
            # Epoch IDs restart with a new checkpoint; the query ID keeps batch IDs unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope():
                handler(prepare_batch(rows, self.spark), f"{query_id}-{epoch_id:012d}")

        self._queries[name] = (
            stream.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{name}"
            )
            .trigger(processingTime=format_duration(self._interval))
            .foreachBatch(run_batch)
            .start()
        )

    def at_end_of_input(self, callback: Callable[[], None]) -> None:
        """Register a callback for `finish` to run after the queries have stopped."""
        self._at_end_of_input.append(callback)

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self._queries.values():
            query.processAllAvailable()
        self._report_progress()

    def finish(self) -> None:
        """Process available input, stop, and run the end-of-input callbacks to flush buffered rows."""
        self.catch_up()
        self.stop()
        for callback in self._at_end_of_input:
            with scratch_scope():
                callback()

    def wait(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self._queries.values()):
            self._report_progress()

    def stop(self) -> None:
        for query in self._queries.values():
            query.stop()

    def _report_progress(self) -> None:
        for name, query in self._queries.items():
            for progress in query.recentProgress:
                if (
                    not progress.numInputRows
                    or progress.batchId <= self._last_reported.get(name, -1)
                ):
                    continue
                self._last_reported[name] = progress.batchId
                _log.info(
                    "%s read %d rows in %d ms",
                    name,
                    progress.numInputRows,
                    progress.batchDuration,
                )


def is_parquet_scan(stream: DataFrame) -> bool:
    """Return whether the stream is a plain Parquet scan with no transformations."""
    plan = stream._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "StreamingRelation"
        and plan.dataSource().className() == "parquet"
    )


def _rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind `rows` to `spark`, since a stream's own session keeps its initial shuffle partition count."""
    view_name = f"batch_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
