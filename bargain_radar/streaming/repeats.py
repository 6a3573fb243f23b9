"""Cross-batch deduplication of offers and redelivered records."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions.times import to_pane_index, get_pane_start
from bargain_radar.operators.dedup import (
    OFFER_KEY,
    first_per_window,
    new_offers,
    with_offer_key,
)
from bargain_radar.operators.market import DedupFn
from bargain_radar.operators.records import RECORD_KEY, get_rejected_records
from bargain_radar.rules import Rules
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import estimate_input_bytes
from bargain_radar.sources.tables import semi_join
from bargain_radar.streaming.job import BatchHandler, StreamJob
from bargain_radar.streaming.state import UNLIMITED_RETENTION, HourlyState

_SIGHTING_SCHEMA = "item_id string, account_name string, note_key string, ts timestamp"


class SeenOfferState:
    """Deduplication state that tracks the panes in which earlier batches saw each offer.

    Panes are retained for `rules.lateness` after their windows close, unless `retention` overrides
    this. A duplicate that arrives after they expire is not dropped, and may be emitted as new.
    """

    def __init__(
        self, job: StreamJob, rules: Rules, retention: timedelta | None = None
    ) -> None:
        self.rules = rules
        retention = retention or rules.lateness + rules.dedup_window.size
        self.sighted = HourlyState(
            job, "offers", _SIGHTING_SCHEMA, [*OFFER_KEY, "ts"], retention=retention
        )

    @contextmanager
    def dedup(
        self, batch_id: str, dedup_within_batch: DedupFn = new_offers
    ) -> Iterator[DedupFn]:
        """Yield the dedup function for one batch. Its input is saved to state before the block exits.

        A row is kept only if it is the offer's first occurrence in all of its windows, so an
        out-of-order row that arrives after a later occurrence also counts as a duplicate.
        """
        window = self.rules.dedup_window
        pane = to_pane_index("ts", window)
        max_pane_gap = window.panes - 1

        def deduplicate(offers: DataFrame, rules: Rules) -> DataFrame:
            # The stored panes cover the same items and hours as the batch in fewer, narrower rows.
            added, prior_state = self.sighted.add_batch(
                self._panes(offers), batch_id, window.size
            )
            candidates = dedup_within_batch(offers, rules)
            item_ids = added.select("item_id").distinct()
            return self._not_sighted(
                candidates,
                prior_state,
                item_ids,
                pane - max_pane_gap,
                pane + max_pane_gap,
            )

        yield deduplicate

    def first_per_window(self, offers: DataFrame, batch_id: str) -> DataFrame:
        """Return the first occurrence of each offer per window, with its `window_start`."""
        window = self.rules.dedup_window
        candidates = first_per_window(offers, self.rules)
        pane = to_pane_index("window_start", window)
        prior_state = self.sighted.around(offers, batch_id, window.size, window.size)
        return self._not_sighted(
            candidates, prior_state, offers, pane, pane + window.panes - 1
        )

    def add(self, offers: DataFrame, batch_id: str) -> None:
        self.sighted.upsert(self._panes(offers), batch_id)

    def _panes(self, offers: DataFrame) -> DataFrame:
        window = self.rules.dedup_window
        pane_start = get_pane_start(to_pane_index("ts", window), window).alias("ts")
        return with_offer_key(offers).select(*OFFER_KEY, pane_start)

    def _not_sighted(
        self,
        candidates: DataFrame,
        prior_state: DataFrame,
        item_ids: DataFrame,
        min_pane: Column,
        max_pane: Column,
    ) -> DataFrame:
        """Drop candidates whose offer is in `prior_state` from `min_pane` to `max_pane`, inclusive.

        `item_ids` must contain every `item_id` in `candidates`.
        """
        if not estimate_input_bytes(prior_state):
            return candidates
        window = self.rules.dedup_window
        seen_panes = semi_join(prior_state, item_ids, ["item_id"]).select(
            F.struct(*OFFER_KEY).alias("_offer"),
            to_pane_index("ts", window).alias("_pane"),
        )
        is_duplicate = (F.struct(*OFFER_KEY) == F.col("_offer")) & F.col(
            "_pane"
        ).between(min_pane, max_pane)
        return (
            with_offer_key(candidates)
            .join(seen_panes, is_duplicate, "anti")
            .drop("note_key")
        )


class DeliveredRecordTracker:
    """Tracks the positions of records delivered in earlier batches to detect redeliveries."""

    def __init__(
        self, job: StreamJob, name: str, retention: timedelta = UNLIMITED_RETENTION
    ) -> None:
        self.positions = HourlyState(
            job, name, schemas.RECORD_POSITION_SCHEMA, RECORD_KEY, (), retention
        )

    def handle_new(
        self, records: DataFrame, batch_id: str, handler: BatchHandler
    ) -> None:
        """Pass each record to `handler` on its first delivery only."""
        delivered = semi_join(
            self.positions.around(records, batch_id), records, RECORD_KEY
        )
        new_records = records.distinct().join(delivered, list(RECORD_KEY), "anti")
        run_in_parallel(
            lambda: handler(new_records, batch_id),
            lambda: self.positions.upsert(records, batch_id),
        )


def make_quarantine_handler(job: StreamJob, name: str) -> BatchHandler:
    """Return a handler for decoded records that quarantines each rejected record once."""
    tracker = DeliveredRecordTracker(job, f"rejected_{name}")
    quarantine = job.quarantine(name)
    return lambda decoded, batch_id: tracker.handle_new(
        get_rejected_records(decoded), batch_id, quarantine.append
    )


def for_each_record_batch(
    job: StreamJob, name: str, decoded: DataFrame, handler: BatchHandler
) -> None:
    """Start a query on a topic's decoded records, copying rejected ones to the quarantine `name`."""
    quarantine_rejected = make_quarantine_handler(job, name)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        run_in_parallel(
            lambda: handler(batch_df, batch_id),
            lambda: quarantine_rejected(batch_df, batch_id),
        )

    job.for_each_batch(name, decoded, process_batch)
