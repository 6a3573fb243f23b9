"""Cross-batch state for streaming jobs, partitioned by event-time hour.

A batch reads only the hours that its own rows need. There is no global watermark, so a row with an
incorrect or old timestamp neither evicts other rows' state nor gets dropped itself. Closed hours
stay unread until a late row needs them.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.times import HOUR, to_period_index
from bargain_radar.sources.tables import UpsertTable, semi_join
from bargain_radar.streaming.job import StreamJob

UNLIMITED_RETENTION = timedelta.max


class HourlyState(UpsertTable):
    """A keyed state table partitioned by the hour of its `ts` column.

    Compaction evicts rows that are more than `retention` older than the current event time. That
    time is the median `ts` of recent batches, which is robust to outliers, capped at `needed_from`
    (in epoch seconds).
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        retention: timedelta = UNLIMITED_RETENTION,
    ) -> None:
        super().__init__(
            job.spark, f"{job.folder}/state/{name}", keys, order_by, schema
        )
        self.retention = retention
        self.needed_from = math.inf

    def around(
        self,
        df: DataFrame,
        batch_id: str | None,
        back: timedelta = timedelta(0),
        ahead: timedelta = timedelta(0),
    ) -> DataFrame:
        """Return the state written before `batch_id` that is close in time to the rows of `df`.

        The result covers at least `[ts - back, ts + ahead]` for each row, and may include
        superseded rows.
        """
        return self._scan(
            self._live_versions(batch_id), df, (-_ceil_hours(back), _ceil_hours(ahead))
        )

    def add_batch(
        self, df: DataFrame, batch_id: str, margin: timedelta
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert `df`, reading it once. Return its stored rows and the prior state within `margin`.

        The prior state includes any rows that are evicted if this upsert triggers a compaction.
        """
        prior_versions = self._live_versions(batch_id)
        self.upsert(df, batch_id)
        added = self._scan(
            sorted({*self._live_versions()} - {*self._live_versions(batch_id)})
        )
        return added, self._scan(
            prior_versions, added, (-_ceil_hours(margin), _ceil_hours(margin))
        )

    def read(
        self, keys_of: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        df = super().read(before=before)
        return df if keys_of is None else semi_join(df, keys_of, self.keys)

    def _slot(self) -> Column:
        return to_period_index("ts", HOUR)

    def _slots_per_part(self, size_bytes: int) -> int:
        return 1

    def _part_ends(self, start_slots: list[int]) -> list[int]:
        return [start + 1 for start in start_slots]

    def _still_needed(self, df: DataFrame) -> DataFrame:
        if self.retention == UNLIMITED_RETENTION:
            return df
        recent = self._scan(self._live_versions()[-self.compact_after :])
        median_ts = recent.select(
            F.percentile_approx(F.unix_seconds("ts"), 0.5)
        ).first()[0]
        if median_ts is None:
            return df
        cutoff = min(median_ts, self.needed_from) - self.retention.total_seconds()
        return df.filter(F.unix_seconds("ts") >= cutoff)


def _ceil_hours(duration: timedelta) -> int:
    return math.ceil(duration.total_seconds() / HOUR)
