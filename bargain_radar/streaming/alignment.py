"""Align the enriched and statistics topics by event time, regardless of which one lags."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.operators.changes import with_stats_as_of
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.records import decode_items, decode_stats
from bargain_radar.operators.validation import filter_accepted
from bargain_radar.schemas import ITEM_COLUMNS, RECORD_ORDER, STATS_COLUMNS
from bargain_radar.session import run_in_parallel, side_jobs
from bargain_radar.sources.tables import AppendTable, UpsertTable, semi_join
from bargain_radar.streaming.job import BatchHandler, StreamJob
from bargain_radar.streaming.repeats import make_quarantine_handler
from bargain_radar.streaming.state import UNLIMITED_RETENTION, HourlyState

TIMESTAMPED_STATS_SCHEMA = f"{schemas.STATS_SCHEMA}, {schemas.RECORD_POSITION_SCHEMA}"

_CLOSING_SUFFIX = "-closing"
_RELEASED_SUFFIX = "-released"


class StatsHistory:
    """The latest statistics per name, plus superseded versions kept for `retention`.

    Superseded versions are keyed by the timestamp of the name's latest statistics, so any version
    that a record may need is stored in the record's own hour or later.
    """

    def __init__(
        self, job: StreamJob, latest_table: UpsertTable, retention: timedelta
    ) -> None:
        self.latest = latest_table
        schema = f"ts timestamp, stats struct<{TIMESTAMPED_STATS_SCHEMA}>"
        keys = ["ts", "stats"]
        self.replaced = HourlyState(
            job, "replaced_stats", schema, keys, retention=retention
        )

    def add(self, stats_df: DataFrame, batch_id: str) -> None:
        combined_df = stats_df.unionByName(self.latest.read(keys_of=stats_df))
        max_ts_df = combined_df.groupBy("clean_name").agg(F.max("ts").alias("newest"))
        joined_df = lookup_join(combined_df, max_ts_df, ["clean_name"], RECORD_ORDER)
        superseded_df = joined_df.filter(~F.col("ts").eqNullSafe(F.col("newest")))
        history_df = superseded_df.select(
            F.col("newest").alias("ts"), F.struct(*combined_df.columns).alias("stats")
        )
        self.replaced.upsert(history_df, batch_id)
        self.latest.upsert(stats_df)

    def as_of(
        self, records_df: DataFrame, max_age: timedelta | None = None
    ) -> DataFrame:
        """As-of join each record to the statistics that were current at its timestamp."""
        history_df = self.replaced.around(records_df, None, ahead=UNLIMITED_RETENTION)
        history_df = history_df.filter(
            F.col("ts") > records_df.select(F.min("ts")).scalar()
        )
        superseded_df = semi_join(
            history_df.select("stats.*"), records_df, ["clean_name"]
        )
        combined_df = superseded_df.unionByName(self.latest.read(keys_of=records_df))
        return with_stats_as_of(records_df, combined_df, max_age)

    def keep_from(self, epoch_seconds: float) -> None:
        """Prevent eviction of state that records at or after `epoch_seconds` may need."""
        for table in (self.latest, self.replaced):
            if isinstance(table, HourlyState):
                table.needed_from = epoch_seconds


@dataclass
class _WatermarkState:
    """Max event times of each topic's last two batches, and the time range buffered per batch.

    Times are in epoch seconds. Using the maximum of only two batches limits how long late data or
    clock skew can distort the watermark.
    """

    items: Sequence[float] = (-math.inf,)
    stats: Sequence[float] = (-math.inf,)
    waiting: dict[str, tuple[float, float]] = field(default_factory=dict)


class AlignmentBuffer:
    """Buffers item rows until both topics have advanced past their event time, in whole seconds.

    Each batch appends its rows to `table` once. Releasing rows only advances a per-batch marker, so
    an idle topic causes no rewrites. Rows already behind the watermark are released immediately.
    `hold_back` delays the watermark, setting the allowed lateness for statistics.
    """

    def __init__(
        self,
        job: StreamJob,
        schema: str,
        hold_back: timedelta,
        on_release: BatchHandler,
    ) -> None:
        self.table = AppendTable(job.spark, f"{job.folder}/state/waiting", schema)
        self._marks = job.state("progress", "progress string")
        self._hold_back = hold_back
        self._release = on_release
        job.at_end_of_input(self._release_all)

    def advance(
        self, max_item_ts: int | None, max_stats_ts: int | None, batch_id: str
    ) -> float:
        """Update the watermark from a batch, release the rows behind it, and return it."""
        last_batch_id = self._marks.last_batch() or ""
        if last_batch_id.endswith(_CLOSING_SUFFIX):
            self._release_all()
        progress = self._progress()
        if last_batch_id != batch_id:
            if max_item_ts is not None:
                progress.items = (progress.items[-1], max_item_ts)
                progress.waiting[batch_id] = (-math.inf, max_item_ts)
            if max_stats_ts is not None:
                progress.stats = (progress.stats[-1], max_stats_ts)
            self._release_before(self._passed(progress), progress, batch_id, batch_id)
            if max_item_ts is None:
                self.table.drop_own_batches([batch_id])
        return self._passed(progress)

    def _passed(self, progress: _WatermarkState) -> float:
        return (
            min(max(progress.items), max(progress.stats))
            - self._hold_back.total_seconds()
        )

    def _release_all(self) -> None:
        last_batch_id = self._marks.last_batch()
        if last_batch_id is None or last_batch_id.endswith(_RELEASED_SUFFIX):
            return
        # Persist the batch ID first so that an interrupted flush resumes under the same ID.
        batch_id = last_batch_id.removesuffix(_CLOSING_SUFFIX) + _CLOSING_SUFFIX
        progress = self._progress()
        self._note(progress, batch_id)
        self._release_before(math.inf, progress, batch_id, batch_id + _RELEASED_SUFFIX)

    def _release_before(
        self, watermark: float, progress: _WatermarkState, batch_id: str, commit_id: str
    ) -> None:
        batches_by_start = defaultdict(list)
        for buffered_id, (start, end) in progress.waiting.items():
            if start < watermark:
                batches_by_start[start].append(buffered_id)
                progress.waiting[buffered_id] = (watermark, end)
        event_seconds = F.unix_seconds("ts")
        ready_dfs = [
            self.table.read_batches(buffered_ids).filter(
                (event_seconds >= start) & (event_seconds < watermark)
            )
            for start, buffered_ids in batches_by_start.items()
        ]
        if ready_dfs:
            self._release(reduce(DataFrame.union, ready_dfs), batch_id)
        drained_ids = [
            buffered_id
            for buffered_id, (start, end) in progress.waiting.items()
            if start > end
        ]
        for buffered_id in drained_ids:
            del progress.waiting[buffered_id]
        self._note(progress, commit_id)
        self.table.drop_own_batches(drained_ids)

    def _progress(self) -> _WatermarkState:
        state_rows = self._marks.read().collect()
        return (
            _WatermarkState(**json.loads(state_rows[0].progress))
            if state_rows
            else _WatermarkState()
        )

    def _note(self, progress: _WatermarkState, commit_id: str) -> None:
        progress_json = F.lit(json.dumps(asdict(progress))).alias("progress")
        self._marks.replace(
            self.table.spark.range(1, numPartitions=1).select(progress_json), commit_id
        )


def align_topics(
    job: StreamJob,
    enriched_records: DataFrame,
    stats_records: DataFrame,
    item_handler: BatchHandler,
    buffer: AlignmentBuffer,
    history: StatsHistory,
) -> None:
    """Start a single query that consumes both topics and advances `buffer` after each batch.

    `item_handler` receives each batch's valid item records and appends the rows to be buffered to
    `buffer.table`. Valid statistics are added to `history`, and invalid records are quarantined.
    """
    quarantine_items = make_quarantine_handler(job, "enriched_records")
    quarantine_stats = make_quarantine_handler(job, "stats_records")
    is_item = F.col("is_item")
    event_seconds = F.unix_seconds("ts")
    history.keep_from(-math.inf)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        items_df = batch_df.filter(is_item)
        stats_df = batch_df.filter(~is_item)
        max_ts_exprs = (
            F.max(F.when(topic_filter, event_seconds))
            for topic_filter in (is_item, ~is_item)
        )
        max_ts_df = filter_accepted(batch_df).select(*max_ts_exprs)
        with side_jobs() as submit:
            submit(lambda: quarantine_items(items_df, batch_id))
            submit(lambda: quarantine_stats(stats_df, batch_id))
            max_timestamps, *_ = run_in_parallel(
                max_ts_df.first,
                lambda: item_handler(
                    filter_accepted(items_df).select(*ITEM_COLUMNS, *RECORD_ORDER),
                    batch_id,
                ),
                lambda: history.add(
                    filter_accepted(stats_df).select(*STATS_COLUMNS, *RECORD_ORDER),
                    batch_id,
                ),
            )
            history.keep_from(buffer.advance(*max_timestamps, batch_id))

    items_df = decode_items(enriched_records).withColumn("is_item", F.lit(True))
    stats_df = decode_stats(stats_records).withColumn("is_item", F.lit(False))
    combined_df = items_df.unionByName(stats_df, allowMissingColumns=True).drop(
        "msg_key"
    )
    rejected_payload = F.when(F.col("reject_reason").isNotNull(), F.col("msg_value"))
    job.for_each_batch(
        "align", combined_df.withColumn("msg_value", rejected_payload), process_batch
    )
