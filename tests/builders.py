"""Helpers for building test rows. All sellers, items and notes are synthetic."""

import json
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bargain_radar.operators.hot_keys import ROWS_PER_SLICE_CONF
from bargain_radar.session import temporary_settings
from bargain_radar.sources.inputs import TABLE_SCHEMAS
from bargain_radar.sources.scratch import SMALL_INPUT_BYTES_CONF

TAGS = "<<set:MS>><<set:M>><<set:S>>"

# In the test session's time zone, daylight saving time starts at 05:30 UTC on this date.
BASE_TIME = datetime(2024, 3, 10)


def at_minute(minute: float) -> datetime:
    """Return the timestamp `minute` minutes after `BASE_TIME` (midnight UTC)."""
    return BASE_TIME + timedelta(minutes=minute)


def make_listing(seq: int, minute: float, price: float = 10, **changes) -> dict:
    row = {
        "seq": seq,
        "ts": at_minute(minute),
        "item_id": f"item{seq}",
        "account_name": "ann",
        "stash_id": "stash",
        "stash_name": "shop",
        "item_name": f"{TAGS}Storm",
        "type_line": "Bow",
        "note": f"~b/o {price} chaos",
        "league": "Standard",
        "x": 1,
        "y": 2,
        "icon": "bow.png",
    }
    return row | changes


def make_item(item_id: str, price: float = 10, **changes) -> dict:
    defaults = {
        "name": "Storm",
        "typeLine": "Bow",
        "league": "Standard",
        "x": 1,
        "y": 2,
    }
    return {"id": item_id, "note": f"~b/o {price} chaos"} | defaults | changes


def make_stash(stash_id: str | None, *items: object, **changes) -> dict:
    return {
        "id": stash_id,
        "accountName": "ann",
        "stash": "shop",
        "items": list(items),
    } | changes


def page_text(next_cursor: object, *stashes: object) -> str:
    return json.dumps({"next_change_id": next_cursor, "stashes": list(stashes)})


def make_fetch(
    fetch_id: int, cursor: str, text: str | None, minute: float | None = None
) -> dict:
    fetched_at = at_minute(fetch_id if minute is None else minute)
    return {
        "fetch_id": fetch_id,
        "change_id": cursor,
        "fetched_at": fetched_at,
        "page_text": text,
    }


def make_record(
    offset: int, minute: float, value: dict | str | None, partition: int = 0
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "ts": at_minute(minute),
        "msg_value": payload,
    }


def subscriptions(*patterns: str | None) -> list[dict]:
    return [
        {"sub_id": sub_id, "name_pattern": pattern, "opened_at": at_minute(-60)}
        for sub_id, pattern in enumerate(patterns)
    ]


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_string_df(
    spark: SparkSession, column: str, texts: Iterable[str | None]
) -> DataFrame:
    return make_df(spark, ({column: text} for text in texts), f"{column} string")


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def force_hot_key_splitting(spark: SparkSession) -> AbstractContextManager:
    """Treat all input as large, and every key with more than a few rows as a hot key."""
    return temporary_settings(
        spark, {SMALL_INPUT_BYTES_CONF: "0", ROWS_PER_SLICE_CONF: "3"}
    )
