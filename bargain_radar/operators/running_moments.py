"""Running moments of a sliding window as of each row.

Each row's result merges up to four partial aggregates: its own pane so far, the earlier panes of
its slice, a hot key's earlier slices, and a stream's earlier batches. The last two are provided as
per-pane summaries. Rows are shuffled and sorted once, and are not replicated per window.

A window is identified by its age: the number of panes between its start and the row's own pane.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bargain_radar.functions.evaluation import with_column_no_pushdown
from bargain_radar.functions.moments import (
    OVERFLOW_SCALE_FACTOR,
    Moments,
    merge_moments,
    compute_without_overflow,
)
from bargain_radar.functions.times import to_pane_index, get_pane_start
from bargain_radar.operators.hot_keys import SLICE_COLUMN, slice_hot_keys
from bargain_radar.rules import SlidingWindow
from bargain_radar.schemas import LISTING_ORDER

_SCALES = {1.0: "plain", OVERFLOW_SCALE_FACTOR: "small"}


@dataclass(frozen=True)
class RunningMoments:
    """Running moments of the column `value` per key. If `value` is None, rows are only counted."""

    keys: Sequence[str]
    value: str | None
    window: SlidingWindow

    def summaries(self, df: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Return the packed `moments` for each key and `pane` in `df`, merged with its `history`."""
        return self._summarize(self._timeline(df, history), self.keys).filter(
            "has_rows"
        )

    def add_to(
        self,
        df: DataFrame,
        output_column: str,
        ages: Sequence[int],
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Add an array of packed moments, one per window age, up to and including the current row.

        `history` holds the `summaries` of rows that precede every row in `df`.
        """
        timeline = self._timeline(df, history)
        sliced = slice_hot_keys(timeline, self.keys, LISTING_ORDER)
        group_keys = [*self.keys] if sliced is None else [*self.keys, SLICE_COLUMN]
        partials = self._with_own_slice(
            timeline if sliced is None else sliced, group_keys, ages
        )
        if history is not None:
            partials = _with_history(partials, group_keys, ages)
        if sliced is not None:
            # Safe to broadcast: only a slice's first panes need earlier slices, and the slice count is bounded.
            earlier_slices = F.broadcast(self._earlier_slices(sliced, ages))
            partials = partials.join(earlier_slices, [*group_keys, "pane"], "left")

        def merge_partials(age: int) -> Column:
            names = (f"_slices_{age}", f"_history_{age}", f"_panes_{age}", "_own_pane")
            available = (
                Moments.unpack(F.col(name))
                for name in names
                if name in partials.columns
            )
            return reduce(Moments.merge, available).pack()

        return with_column_no_pushdown(
            partials, output_column, F.array(*map(merge_partials, ages))
        ).select(*df.columns, output_column)

    def _timeline(self, df: DataFrame, history: DataFrame | None) -> DataFrame:
        """Add `pane` and union in the history summaries, each timestamped at the start of its pane."""
        df = df.withColumn("pane", to_pane_index("ts", self.window))
        if history is None:
            return df
        summaries = history.withColumn("ts", get_pane_start(F.col("pane"), self.window))
        return df.unionByName(summaries, allowMissingColumns=True)

    def _summarize(self, timeline: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        moments = (
            Moments.of(self.value) if self.value else Moments.of_count(F.count("seq"))
        )
        if "moments" in timeline.columns:
            history_moments = Moments(
                *(F.max(f"moments.{field}") for field in Moments._fields)
            )
            moments = history_moments.merge(moments)
        has_rows = (F.count("seq") > 0).alias("has_rows")
        return timeline.groupBy(*group_keys, "pane").agg(
            moments.pack().alias("moments"), has_rows
        )

    def _with_own_slice(
        self, timeline: DataFrame, group_keys: Sequence[str], ages: Sequence[int]
    ) -> DataFrame:
        """Add the partial aggregates within the row's slice: `_own_pane` and `_panes_<age>`."""
        frames = {
            f"_panes_{age}": _panes(group_keys).rangeBetween(-age, -1)
            for age in ages
            if age
        }
        frames["_own_pane"] = _running_pane_frame(group_keys)
        sorted_df = timeline.repartition(*group_keys).sortWithinPartitions(
            *group_keys, "pane", *LISTING_ORDER
        )
        if self.value is None:
            counts = (
                Moments.of_count(F.count("seq").over(frame))
                for frame in frames.values()
            )
            return sorted_df.withColumns(dict(zip(frames, map(Moments.pack, counts))))

        aggregates = {
            name: _window_aggregates(F.col(self.value), frame)
            for name, frame in frames.items()
        }
        packed = {name: _moments_from_aggregates(F.col(name)).pack() for name in frames}
        return sorted_df.withColumns(aggregates).withColumns(packed)

    def _earlier_slices(self, sliced: DataFrame, ages: Sequence[int]) -> DataFrame:
        """Compute `_slices_<age>`, the window's moments from earlier slices, per hot key, slice and pane.

        Sums are centered on a mean from within the window, which keeps them as precise as a merge.
        """
        same_window = Window.partitionBy(*self.keys, "first_pane")
        preceding_slices = same_window.orderBy(SLICE_COLUMN).rangeBetween(
            Window.unboundedPreceding, -1
        )
        origin = F.first("moments.mean", ignorenulls=True).over(
            same_window.orderBy(SLICE_COLUMN, "pane")
        )
        partial = Moments.unpack(F.col("moments"))
        n, terms = F.col("n"), {"n": partial.n}
        for scale, name in _SCALES.items():
            offset = (partial.mean - F.col("origin")) * scale
            stddev = partial.deviation * scale
            terms[f"{name}_sum"] = partial.n * offset
            terms[f"{name}_squares"] = partial.n * (stddev**2 + offset**2)

        def compute_mean_offset(scale: float) -> Column:
            return F.col(f"{_SCALES[scale]}_sum") / n

        def compute_stddev(scale: float) -> Column:
            variance = (
                F.col(f"{_SCALES[scale]}_squares") / n - compute_mean_offset(scale) ** 2
            )
            return F.sqrt(F.greatest(variance, F.lit(0.0)))

        mean = F.col("origin") + compute_without_overflow(compute_mean_offset)
        moments = Moments(n, mean, compute_without_overflow(compute_stddev)).pack()

        group_keys = [*self.keys, SLICE_COLUMN]
        return (
            self._summarize(sliced.filter(F.col(SLICE_COLUMN).isNotNull()), group_keys)
            .withColumn(
                "age", F.explode(F.sequence(F.lit(0), F.lit(self.window.panes - 1)))
            )
            .withColumn("first_pane", F.col("pane") - F.col("age"))
            .withColumn("origin", origin)
            .withColumns(
                {
                    name: F.sum(term).over(preceding_slices)
                    for name, term in terms.items()
                }
            )
            .filter((n > 0) & F.col("age").isin(*ages))
            .groupBy(*group_keys, "pane")
            .agg(
                *(
                    F.max(F.when(F.col("age") == age, moments)).alias(f"_slices_{age}")
                    for age in ages
                )
            )
        )


def _window_aggregates(value: Column, frame: WindowSpec) -> Column:
    aggregates = {"n": F.count(value), "any": F.max(value)}
    for scale, name in _SCALES.items():
        aggregates[f"{name}_mean"] = F.avg(value * scale)
        aggregates[f"{name}_deviation"] = F.stddev_pop(value * scale)
    return F.struct(
        *(aggregate.over(frame).alias(name) for name, aggregate in aggregates.items())
    )


def _moments_from_aggregates(aggregates: Column) -> Moments:
    mean = compute_without_overflow(lambda scale: aggregates[f"{_SCALES[scale]}_mean"])
    stddev = compute_without_overflow(
        lambda scale: aggregates[f"{_SCALES[scale]}_deviation"]
    )
    # Summing many equal prices accumulates rounding error, so their mean would no longer equal that price.
    exact_mean = F.when(stddev == 0, aggregates["any"]).otherwise(mean)
    return Moments(aggregates["n"], exact_mean, stddev)


def _with_history(
    timeline: DataFrame, group_keys: Sequence[str], ages: Sequence[int]
) -> DataFrame:
    """Merge the history summary rows into `_history_<age>` on the data rows, then drop them."""
    # All rows of a pane have the same history, so only the first one needs to merge it.
    is_first_in_pane = F.col("_own_pane.n") <= 1
    for age in ages:
        name = f"_history_{age}"
        window_summaries = F.collect_list("moments").over(
            _panes(group_keys).rangeBetween(-age, 0)
        )
        timeline = timeline.withColumn(
            name, F.when(is_first_in_pane, merge_moments(window_summaries))
        )
        timeline = timeline.withColumn(
            name, F.first(name).over(_running_pane_frame(group_keys))
        )
    return timeline.filter(F.col("moments").isNull())


def _panes(group_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_keys).orderBy("pane")


def _running_pane_frame(group_keys: Sequence[str]) -> WindowSpec:
    window_spec = Window.partitionBy(*group_keys, "pane").orderBy(*LISTING_ORDER)
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
