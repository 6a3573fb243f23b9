"""Incrementally maintained daily price statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.functions.moments import Moments
from bargain_radar.functions.times import DAY, to_period_index, shift_timestamp, utc_day
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_priced_listings,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.sources.scratch import scratch_scope
from bargain_radar.sources.tables import AppendTable, SnapshotTable

_STATS_SCHEMA = """
    clean_name string, utc_day date, n bigint, avg_price double, std_price double,
    min_price double, max_price double, loaded_through bigint
"""


class DailyPriceTable:
    """A table of price statistics per item name and UTC day, stored in its own directory.

    A refresh appends new statistics for the affected days, and a small index maps each day to the
    refresh that holds its current rows. Replacing the index both commits the refresh and advances
    the high-water mark, so the two stay consistent after a failure.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._stats = AppendTable(spark, f"{path}/stats", _STATS_SCHEMA)
        self._index = SnapshotTable(
            spark, f"{path}/index", "utc_day date, loaded_through bigint"
        )

    def loaded_through(self) -> int | None:
        """Return the highest `seq` loaded so far, or None if nothing has been loaded."""
        last_refresh = self._index.last_batch()
        return None if last_refresh is None else int(last_refresh)

    def read(self) -> DataFrame:
        """Return the current statistics. `loaded_through` identifies the refresh that wrote them."""
        index = self._index.read()
        refresh_ids = index.select(F.collect_set("loaded_through")).first()[0]
        stats = self._stats.read_batches(map(str, refresh_ids))
        current = stats.join(index, ["utc_day", "loaded_through"], "left_semi")
        return current.select(*stats.columns)

    @scratch_scope()
    def refresh(self, listings: DataFrame) -> None:
        """Incrementally update the table from `listings`, which must hold all rows landed so far.

        A late-arriving row can turn a subsequent row within the dedup window into a duplicate, even
        on the next day. Affected days are therefore recomputed from their own rows plus the
        preceding dedup window.
        """
        last_seq = self.loaded_through()
        new_listings = (
            listings if last_seq is None else listings.filter(F.col("seq") > last_seq)
        )
        window_size = self._rules.dedup_window.size
        event_day = to_period_index("ts", DAY)
        days_in_window = F.sequence(
            event_day, to_period_index(shift_timestamp("ts", window_size), DAY)
        )
        max_seq, affected_days = (
            new_listings.select("seq", F.explode(days_in_window).alias("day"))
            .agg(F.max("seq"), F.collect_set("day"))
            .first()
        )
        if max_seq is None:
            return

        start_ts, end_ts = (
            F.timestamp_seconds(F.lit(day * DAY))
            for day in (min(affected_days), max(affected_days) + 1)
        )
        input_listings = select_cleaning_columns(listings).filter(
            (F.col("seq") <= max_seq)
            & (F.col("ts") >= shift_timestamp(start_ts, -window_size))
            & (F.col("ts") < end_ts)
            & F.arrays_overlap(
                days_in_window, F.lit(affected_days).cast("array<bigint>")
            )
        )
        priced = build_priced_listings(input_listings, self._rules).filter(
            event_day.isin(affected_days)
        )
        high_water_mark = F.lit(max_seq).cast("bigint").alias("loaded_through")
        self._stats.append(
            compute_daily_price_stats(priced).select("*", high_water_mark), str(max_seq)
        )

        refreshed_days = self._spark.range(1).select(
            F.explode(F.lit(affected_days)).alias("day")
        )
        new_entries = refreshed_days.select(
            F.date_from_unix_date("day").alias("utc_day"), high_water_mark
        )
        by_day = self._index.read().unionByName(new_entries).groupBy("utc_day")
        index = by_day.agg(F.max("loaded_through").alias("loaded_through"))
        self._index.replace(index, str(max_seq))


def compute_daily_price_stats(priced_listings: DataFrame) -> DataFrame:
    """Compute the count, mean, population stddev, min and max of prices per name and UTC day."""
    return priced_listings.groupBy("clean_name", utc_day("ts").alias("utc_day")).agg(
        *Moments.of("price").price_columns(),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
