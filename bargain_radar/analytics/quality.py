"""Data quality reports on dropped listings, cleaning rules and topic delivery."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar.functions import json_text, prices
from bargain_radar.functions.names import ascii_lower, clean_name, normalize_name
from bargain_radar.functions.times import truncate_to_hour, utc_day
from bargain_radar.operators import market
from bargain_radar.operators.alerts import is_bargain
from bargain_radar.operators.dedup import is_new_offer, new_offers, with_new_windows
from bargain_radar.operators.ordered import previous, scan, sum_of_others
from bargain_radar.operators.records import deduplicate_records
from bargain_radar.operators.running import running_price_stats
from bargain_radar.operators.validation import (
    filter_invalid_listings,
    rejected,
    filter_valid_listings,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import LISTING_ORDER
from bargain_radar.sources.scratch import materialize, materialize_if_large


def listing_funnel(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count listings per UTC hour by the stage at which they exit the feed-to-alert pipeline."""
    price = F.col("price")
    drop_reason = (
        F.when(~is_new_offer(rules), "repeat")
        .when(F.col("currency").isNull(), "no_currency")
        .when(~market.in_league(rules), "other_league")
        .when(~prices.is_priced(price), "unpriced")
    )
    alert_outcome = (
        F.when(~prices.is_in_alert_band(price, rules), "out_of_band")
        .when(is_bargain(rules), "bargain")
        .otherwise("no_deal")
    )
    valid_listings = market.with_price(
        with_new_windows(filter_valid_listings(listings), rules), rules
    )
    is_dropped = F.col("outcome").isNotNull()
    name_if_retained = F.when(~is_dropped, clean_name()).alias("clean_name")
    classified = valid_listings.withColumn("outcome", drop_reason)
    classified = materialize_if_large(
        classified.select(*LISTING_ORDER, name_if_retained, "price", "outcome")
    )
    outcomes = (
        classified.filter(is_dropped)
        .select("ts", "outcome")
        .union(
            running_price_stats(classified.filter(~is_dropped), rules).select(
                "ts", alert_outcome
            )
        )
        .union(filter_invalid_listings(listings).select("ts", F.lit("invalid")))
    )
    return (
        outcomes.groupBy(truncate_to_hour("ts").alias("hour_start"), "outcome")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "hour_share", F.col("n") / F.sum("n").over(Window.partitionBy("hour_start"))
        )
    )


def measure_dedup_inflation(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare counts and mean prices per name when offers are emitted per window versus once."""
    candidates = filter_valid_listings(listings).filter(
        prices.is_buyout(F.lower("note"))
    )
    emit_count = F.col("new_windows")
    price = F.col("price")
    is_new = is_new_offer(rules)
    emitted = with_new_windows(candidates, rules).filter(
        (emit_count > 0) & market.in_league(rules)
    )
    priced_listings = market.with_price(emitted, rules).filter(prices.is_priced(price))
    return (
        market.with_clean_name(priced_listings)
        .groupBy("clean_name")
        .agg(
            F.sum(emit_count).alias("n_literal"),
            (F.sum(emit_count * price) / F.sum(emit_count)).alias("avg_literal"),
            F.count_if(~is_new).alias("leaked_count"),
            F.count_if(is_new).alias("n_once"),
            F.avg(F.when(is_new, price)).alias("avg_once"),
        )
    )


def summarize_unpriced_notes(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new offers whose note has no valid price, by reason and digit-masked note pattern."""
    listings_with_notes = market.with_price(
        filter_valid_listings(listings).filter(F.col("note") != ""), rules
    )
    reason = (
        F.when(~prices.is_buyout(F.lower("note")), "no_buyout")
        .when(F.col("currency").isNull(), "unknown_currency")
        .when(F.col("amount") == prices.INVALID_AMOUNT, "bad_amount")
        .otherwise("overflow")
    )
    unpriced = listings_with_notes.filter(~prices.is_priced(F.col("price"))).select(
        *LISTING_ORDER, "account_name", "item_id", "note", reason.alias("reason")
    )
    note_pattern = F.regexp_replace(ascii_lower("note"), "[0-9]+", "#")
    return (
        new_offers(unpriced, rules)
        .groupBy("reason", note_pattern.alias("note_shape"))
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("account_name").alias("seller_count"),
            F.min("seq").alias("example_seq"),
        )
    )


def name_collisions(listings: DataFrame) -> DataFrame:
    """Find clean names that have multiple raw spellings or share a normalized form with another."""
    spellings = listings.groupBy("item_name", "type_line").count().dropna()
    names = (
        market.with_clean_name(spellings)
        .groupBy("clean_name")
        .agg(
            F.sum("count").alias("sighting_count"), F.count("*").alias("spelling_count")
        )
        .withColumn("folded_name", normalize_name("clean_name"))
    )
    scan_aggs = {"sibling_count": sum_of_others(F.lit(1))}
    return (
        scan(materialize_if_large(names), ["folded_name"], ["clean_name"], scan_aggs)
        .filter((F.col("spelling_count") > 1) | (F.col("sibling_count") > 0))
        .select(
            "clean_name",
            "folded_name",
            "sighting_count",
            "spelling_count",
            "sibling_count",
        )
    )


def audit_delivery(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order timestamps per topic and partition."""
    partition_keys = ("topic_name", "msg_partition")
    topic_dfs = (
        records.select(
            F.lit(name).alias("topic_name"), "msg_partition", "msg_offset", "ts"
        )
        for name, records in topics.items()
    )
    deliveries = (
        reduce(DataFrame.union, topic_dfs)
        .groupBy(*partition_keys, "msg_offset", "ts")
        .count()
    )
    scan_aggs = {"before": previous(F.struct("msg_offset", "ts"))}
    offset_gap = F.col("msg_offset") - F.col("before.msg_offset") - 1
    return (
        scan(
            materialize_if_large(deliveries), partition_keys, ["msg_offset"], scan_aggs
        )
        .groupBy(*partition_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("record_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(offset_gap > 0).alias("gap_count"),
            F.zeroifnull(F.sum(offset_gap)).alias("missing_count"),
            F.count_if(F.col("ts") < F.col("before.ts")).alias("backdated_count"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return record counts and first and last timestamps per top-level field and JSON type."""
    payload = F.col("msg_value")
    # Append a null entry to each record so the same aggregation also yields the total count.
    entries = F.array_append(json_text.get_field_types(payload), F.lit(None))
    profile = materialize(
        deduplicate_records(records)
        .select("ts", F.inline(F.when(json_text.is_json_object(payload), entries)))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    is_total = F.col("field_name").isNull()
    record_share = (
        F.col("record_count") / profile.filter(is_total).select("record_count").scalar()
    )
    field_stats = profile.filter(~is_total).withColumn("record_share", record_share)
    return field_stats.select(
        "field_name", "json_type", "record_count", "record_share", "first_ts", "last_ts"
    )


def rejection_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and share of rows for each `reject_reason`, per source and UTC day."""
    source_dfs = (
        df.select(
            F.lit(name).alias("source"), utc_day("ts").alias("utc_day"), "reject_reason"
        )
        for name, df in sources.items()
    )
    source_day_window = Window.partitionBy("source", "utc_day")
    return rejected(
        reduce(DataFrame.union, source_dfs)
        .groupBy("source", "utc_day", "reject_reason")
        .agg(F.count("*").alias("n"))
        .withColumn("day_share", F.col("n") / F.sum("n").over(source_day_window))
    )
