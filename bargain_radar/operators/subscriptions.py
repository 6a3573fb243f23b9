"""Match item names against all subscription patterns using an n-gram index.

Only distinct names and distinct patterns are compared. Each pattern has a set of literals, one of
which every match must contain, and is indexed by their leading n-grams. Names are joined to
patterns on n-gram, and the regex is evaluated once per name that contains a full literal.

A pattern with no required literal, such as `^.{9}$`, is indexed under the empty n-gram and
evaluated against every distinct name, since it cannot be prefiltered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions import patterns
from bargain_radar.operators.hot_keys import salted_join, get_shuffle_partitions
from bargain_radar.shipping import ship_package
from bargain_radar.sources.inputs import estimate_parallelism
from bargain_radar.sources.scratch import materialize_measuring, materialize_if_large

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_NGRAM_LENGTH = 4
_ROW_OVERHEAD_BYTES = 64
_SUBSCRIBER_COLUMNS = ("sub_id", "opened_at", "closed_at")

_MIN_BUCKET_SECONDS = 64
# Sentinel epoch second that is later than any timestamp.
_MAX_EPOCH_SECONDS = 1 << 44


def with_status(subscriptions: DataFrame) -> DataFrame:
    """Add `status`: `ok`, `missing` or `invalid`."""
    return subscriptions.withColumn(
        "status", patterns.get_pattern_status(F.col("name_pattern"))
    )


def is_open() -> Column:
    """Return whether a matched row's `ts` is in the subscription's `[opened_at, closed_at)` interval."""
    ts = F.col("ts")
    return (F.col("opened_at") <= ts) & F.coalesce(ts < F.col("closed_at"), F.lit(True))


def _open_interval_seconds() -> tuple[Column, Column]:
    """Return the subscription's open and close times in epoch seconds."""
    return F.unix_seconds("opened_at"), F.coalesce(
        F.unix_seconds("closed_at"), F.lit(_MAX_EPOCH_SECONDS)
    )


def _time_bucket_bits() -> Column:
    """Return log2 of the bucket width: the subscription's seconds, rounded up to a power of eight."""
    start, end = _open_interval_seconds()
    duration = F.greatest(end - start, F.lit(_MIN_BUCKET_SECONDS))
    return (3 * F.ceil(F.log2(duration) / 3)).cast("int")


def _time_bucket(epoch_seconds: Column) -> Column:
    return F.call_function("shiftright", epoch_seconds, F.col("_bits"))


class SubscriptionIndex:
    """Subscriptions validated and indexed once, for reuse across matches.

    Each join is a broadcast join if the table's measured size allows, and a salted join otherwise.
    """

    def __init__(
        self, subscriptions: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        ship_package(subscriptions.sparkSession)
        self._max_broadcast_bytes = max_broadcast_bytes
        self._columns = subscriptions.columns
        if "closed_at" not in subscriptions.columns:
            subscriptions = subscriptions.withColumn(
                "closed_at", F.lit(None).cast("timestamp")
            )

        pattern = F.col("name_pattern")
        literals = F.col("_plan.literals")
        with_plan = with_status(subscriptions).withColumn(
            "_plan", patterns.build_search_plan(pattern)
        )
        entry_bytes = F.size(literals) * (
            _ROW_OVERHEAD_BYTES + 3 * F.octet_length(pattern)
        )
        ngram_lengths = F.transform(
            literals,
            lambda literal: F.length(_leading_ngram(patterns.fold_case(literal))),
        )
        metric_exprs = F.struct(
            F.zeroifnull(F.sum(entry_bytes)),
            F.flatten(F.collect_set(F.sort_array(F.array_distinct(ngram_lengths)))),
            F.count("_plan.linear_regex"),
            F.collect_set(_time_bucket_bits()),
        )
        self._subscriptions, metrics = materialize_measuring(
            with_plan.withColumn("_regex", patterns.build_search_regex(pattern)),
            metric_exprs,
        )
        self._bytes, observed_lengths, self._linear_count, self._bits_in_use = metrics
        self._gram_lengths = sorted({*observed_lengths, _NGRAM_LENGTH})

    @property
    def rejected(self) -> DataFrame:
        """The subscriptions that failed validation, with their `status`."""
        return self._subscriptions.filter("status != 'ok'").select(
            *self._columns, "status"
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Join each row to every subscription whose pattern matches its `clean_name`.

        Adds `sub_id`, `opened_at` and `closed_at`. `df` is read twice, so materialize it first if
        it is expensive to compute.
        """
        matches = self.for_subscribers(self._matches(df), ["clean_name"]).drop(
            "name_pattern"
        )
        return self._join_by_name(df, matches, F.octet_length("clean_name"))

    def match_while_open(self, df: DataFrame) -> DataFrame:
        """Like `match`, but only for subscriptions that are open at the row's `ts`.

        This is a bucketed range join. Each subscription is assigned to the one or two time buckets
        it overlaps, sized to roughly its duration, and each row probes one bucket per width. This
        avoids joining subscriptions that were open at other times, however many share the pattern.
        """
        start, end = _open_interval_seconds()
        subscription_buckets = (
            self._subscriptions.filter(start <= end)
            .select(
                "name_pattern", *_SUBSCRIBER_COLUMNS, _time_bucket_bits().alias("_bits")
            )
            .withColumn(
                "_period", F.explode(F.sequence(_time_bucket(start), _time_bucket(end)))
            )
        )
        probe_df = (
            self.match_patterns(df)
            .withColumn(
                "_bits", F.explode(F.lit(sorted(self._bits_in_use)).cast("array<int>"))
            )
            .withColumn("_period", _time_bucket(F.unix_seconds("ts")))
        )
        join_keys = ["name_pattern", "_bits", "_period"]
        bucket_matches = self._join(
            probe_df, subscription_buckets, 2 * self._bytes, join_keys, df.columns
        )
        return bucket_matches.filter(is_open()).drop(*join_keys)

    def match_patterns(self, df: DataFrame) -> DataFrame:
        """Like `match`, but emit one row per matching `name_pattern` instead of per subscription."""
        text_bytes = F.octet_length("clean_name") + F.octet_length("name_pattern")
        return self._join_by_name(df, self._matches(df), text_bytes)

    def for_subscribers(self, df: DataFrame, id_columns: list[str]) -> DataFrame:
        """Join each row to every subscription with the same `name_pattern`."""
        subscribers = self._subscriptions.select("name_pattern", *_SUBSCRIBER_COLUMNS)
        return self._join(df, subscribers, self._bytes, ["name_pattern"], id_columns)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the distinct `clean_name` and `name_pattern` pairs that need regex evaluation."""
        pattern_columns = ("name_pattern", "_regex", "linear_regex")
        index_entries = (
            self._subscriptions.filter("status = 'ok'")
            .select("name_pattern", "_regex", "_plan.*")
            .distinct()
            .select(*pattern_columns, F.explode("literals").alias("literal"))
            .withColumn("literal", patterns.fold_case(F.col("literal")))
            .withColumn("gram", _leading_ngram(F.col("literal")))
        )
        folded_name = F.col("folded")
        start_positions = F.sequence(
            F.lit(1), F.greatest(F.length(folded_name), F.lit(1))
        )

        def extract_ngrams(length: int) -> Column:
            return F.transform(
                start_positions, lambda start: F.substring(folded_name, start, length)
            )

        ngrams = F.array_distinct(F.concat(*map(extract_ngrams, self._gram_lengths)))
        # Names are small but expensive to search, so size-based partitioning would create too few tasks.
        name_ngrams = (
            df.select("clean_name")
            .dropna()
            .distinct()
            .repartition(
                min(estimate_parallelism(df), get_shuffle_partitions(df)), "clean_name"
            )
            .withColumn("folded", patterns.fold_case(F.col("clean_name")))
            .withColumn("gram", F.explode(ngrams))
        )
        ngram_matches = self._join(
            name_ngrams, index_entries, self._bytes, ["gram"], ["clean_name"]
        )
        literal_matches = ngram_matches.filter(folded_name.contains(F.col("literal")))
        return literal_matches.select("clean_name", *pattern_columns).distinct()

    def _matches(self, df: DataFrame) -> DataFrame:
        name = F.col("clean_name")
        linear_regex = F.col("linear_regex")
        is_match = F.when(linear_regex.isNull(), F.regexp_like(name, "_regex"))
        if self._linear_count:
            is_match = is_match.otherwise(patterns.search_with_re2(name, linear_regex))
        # Sort by pattern because Spark recompiles the regex whenever it differs from the previous row's.
        sorted_candidates = self.candidates(df).sortWithinPartitions("name_pattern")
        matched_pattern = F.explode(F.when(is_match, F.array("name_pattern"))).alias(
            "name_pattern"
        )
        return sorted_candidates.select("clean_name", matched_pattern)

    def _join_by_name(
        self, df: DataFrame, matches: DataFrame, text_bytes: Column
    ) -> DataFrame:
        total_bytes = F.zeroifnull(F.sum(_ROW_OVERHEAD_BYTES + text_bytes))
        return self._join(
            df, *materialize_measuring(matches, total_bytes), ["clean_name"], df.columns
        )

    def _join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        lookup_bytes: int,
        join_keys: list[str],
        id_columns: list[str],
    ) -> DataFrame:
        if lookup_bytes <= self._max_broadcast_bytes:
            return df.join(F.broadcast(lookup_df), join_keys)
        return salted_join(
            materialize_if_large(df),
            lookup_df.hint("shuffle_merge"),
            join_keys,
            id_columns,
        )


def _leading_ngram(literal: Column) -> Column:
    return F.substring(literal, 1, _NGRAM_LENGTH)
