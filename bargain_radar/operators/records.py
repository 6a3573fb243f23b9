"""Decode topic records into typed rows and encode them back, in batch or streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions import json_text
from bargain_radar.functions.evaluation import with_column_no_pushdown
from bargain_radar.operators.validation import (
    REQUIRED_LISTING_COLUMNS,
    filter_accepted,
    missing_column_reason,
    rejected,
)

RECORD_KEY = ("msg_partition", "msg_offset")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered records, which are exact duplicates."""
    return records.select(*RECORD_KEY, "ts", "msg_value").distinct()


def decode_records(
    records: DataFrame,
    field_mapping: schemas.FieldMapping,
    required_columns: Sequence[str],
) -> DataFrame:
    """Add the mapped columns and `reject_reason`: `malformed`, `missing_<column>` or null."""
    parsed = json_text.parse_string_fields(F.col("msg_value"), field_mapping)
    reason = F.when(F.col("_parsed").isNull(), "malformed").otherwise(
        missing_column_reason(required_columns)
    )
    return (
        with_column_no_pushdown(records, "_parsed", parsed)
        .select("*", *json_text.cast_fields(F.col("_parsed"), field_mapping))
        .withColumn("reject_reason", reason)
        .drop("_parsed")
    )


def decode_listings(records: DataFrame) -> DataFrame:
    """Decode listing records. Item, seller, league, name and type are required."""
    return decode_records(
        records, schemas.LISTING_RECORD_FIELDS, REQUIRED_LISTING_COLUMNS
    )


def decode_items(records: DataFrame) -> DataFrame:
    """Decode enriched records into item table rows. A non-finite price is treated as missing."""
    return decode_records(
        records, schemas.ENRICHED_RECORD_FIELDS, ("item_id", "clean_name", "price")
    )


def decode_stats(records: DataFrame) -> DataFrame:
    """Decode statistics records into lookup table rows. All three numbers must be finite."""
    return decode_records(records, schemas.STATS_RECORD_FIELDS, schemas.STATS_COLUMNS)


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the rejected records with their raw payload and `reject_reason`."""
    return rejected(decoded).select(*RECORD_KEY, "ts", "msg_value", "reject_reason")


def records_to_listings(decoded: DataFrame) -> DataFrame:
    """Convert accepted listing records to listings. `seq` is a struct of partition and offset."""
    return (
        filter_accepted(decoded)
        .withColumn("seq", F.struct(*RECORD_KEY))
        .drop(*RECORD_KEY, "msg_key")
    )


def encode_listings(listings: DataFrame) -> DataFrame:
    """Encode stored listings as value-only listing topic records, using `seq` as the offset."""
    sockets = F.col("sockets").cast("array<struct<g: int, c: string>>")
    fields = {
        **json_text.map_to_json_fields(
            schemas.LISTING_RECORD_FIELDS, schemas.LISTING_RECORD_FIELDS
        ),
        "itemLevel": F.col("item_level"),
        "corrupted": F.col("corrupted"),
        "sockets": sockets,
        "mods": F.col("mods"),
    }
    return listings.select(
        F.lit(0).cast("bigint").alias("msg_partition"),
        F.col("seq").alias("msg_offset"),
        "ts",
        json_text.encode_object(fields).alias("msg_value"),
    )


def enriched_records(enriched: DataFrame) -> DataFrame:
    """Encode enriched `records_to_listings` rows: the payload plus name, count, price and message."""
    added_columns = ("clean_name", "type_count", "price", "private_message")
    return _encode_with_fields(
        enriched,
        json_text.map_to_json_fields(schemas.ENRICHED_RECORD_FIELDS, added_columns),
    )


def stats_records(listings_with_stats: DataFrame) -> DataFrame:
    """Encode `records_to_listings` rows as their original payload plus price and running statistics."""
    stats_fields = json_text.map_to_json_fields(
        schemas.STATS_RECORD_FIELDS, schemas.STATS_COLUMNS
    )
    return _encode_with_fields(
        listings_with_stats, {"price": F.col("price"), **stats_fields}
    )


def _encode_with_fields(listings: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    payload = json_text.set_fields(F.col("msg_value"), fields)
    return listings.select("seq.*", "ts", payload.alias("msg_value"))
