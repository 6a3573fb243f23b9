"""Running counts and statistics on a stream.

Each micro-batch uses the same transform as a static table, including its hot key splitting. The
only state is one summary per key and pane, and a batch reads and writes only the summaries for its
own keys and hours. Summaries of closed windows stay on disk, so a listing is evaluated against and
counted in its own event-time windows however late it arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.moments import MOMENTS_SCHEMA
from bargain_radar.functions.times import get_pane_start
from bargain_radar.operators.running import (
    enrich_listings,
    type_count_moments,
    name_price_moments,
    running_price_stats,
)
from bargain_radar.operators.running_moments import RunningMoments
from bargain_radar.rules import Rules
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import estimate_input_bytes, materialize
from bargain_radar.sources.tables import semi_join
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.state import HourlyState


class RunningAggregator:
    """Computes a running aggregate across batches, backed by a state table of pane summaries."""

    def __init__(
        self,
        job: StreamJob,
        name: str,
        moments: RunningMoments,
        transform: Callable[[DataFrame, Rules, DataFrame | None], DataFrame],
        rules: Rules,
    ) -> None:
        key_fields = ", ".join(f"{key} string" for key in moments.keys)
        schema = f"{key_fields}, pane bigint, ts timestamp, moments {MOMENTS_SCHEMA}"
        self.history = HourlyState(
            job, name, schema, [*moments.keys, "pane"], ["moments.n"]
        )
        self.moments = moments
        self.transform = transform
        self.rules = rules

    def process(
        self, batch_df: DataFrame, batch_id: str, emit: Callable[[DataFrame], None]
    ) -> None:
        """Pass the batch with its running aggregates to `emit`, and update the pane summaries."""
        window = self.moments.window
        prior_state = self.history.around(batch_df, batch_id, back=window.size)
        if estimate_input_bytes(prior_state):
            # Materialize once: hot key detection, the aggregates and the new summaries all read this.
            matching_state = semi_join(prior_state, batch_df, self.moments.keys)
            prior_state = materialize(self.history.latest(matching_state))

        def update_state() -> None:
            updates = self.moments.summaries(batch_df, prior_state)
            self.history.upsert(
                updates.withColumn("ts", get_pane_start(F.col("pane"), window)),
                batch_id,
            )

        run_in_parallel(
            lambda: emit(self.transform(batch_df, self.rules, prior_state)),
            update_state,
        )


def create_enrichment_aggregator(job: StreamJob, rules: Rules) -> RunningAggregator:
    """Create an aggregator that applies `enrich_listings` to a job's market listings."""
    return RunningAggregator(
        job, "type_panes", type_count_moments(rules), enrich_listings, rules
    )


def create_price_aggregator(job: StreamJob, rules: Rules) -> RunningAggregator:
    """Create an aggregator that applies `running_price_stats` to a job's priced listings."""
    return RunningAggregator(
        job, "price_panes", name_price_moments(rules), running_price_stats, rules
    )
