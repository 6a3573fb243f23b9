"""Parse feed pages and flatten their stashes into listings, in batch or streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions import json_text
from bargain_radar.functions.evaluation import bind_once, with_column_no_pushdown
from bargain_radar.functions.times import format_utc
from bargain_radar.schemas import (
    FEED_ITEM_FIELDS,
    FEED_STASH_FIELDS,
    LISTING_RECORD_FIELDS,
    SNAPSHOT_ORDER,
)

# Items are parsed either as a struct of their known fields or as raw JSON strings.
ITEM_STRUCT_TYPE = f"struct<{json_text.build_string_schema(FEED_ITEM_FIELDS)}>"
ITEM_TEXT_TYPE = "string"

_ITEM_BITS = 32
_STASH_FIELDS = json_text.build_string_schema(FEED_STASH_FIELDS)
_OBJECT_LIKE_STRING_PATTERN = r'"(?:\{|\\u007[bB])'


def parse_pages(pages: DataFrame, item_type: str = ITEM_STRUCT_TYPE) -> DataFrame:
    """Add `status`, and parse the text of `ok` pages into `next_change_id` and `stashes`.

    Other pages are `empty`, `malformed` (not a single JSON object) or `incomplete`. Non-object
    array elements become null, so the remaining elements keep their positions.
    """
    text = F.col("page_text")
    page = F.coalesce(
        _parse_page_fast(text, item_type), _parse_page_fallback(text, item_type)
    )
    cursor = F.col("_page.next_change_id")
    stashes = F.col("_page.stashes")
    is_ok = cursor.isNotNull() & stashes.isNotNull()
    status = (
        F.when(is_ok, "ok")
        .when(F.col("_page").isNotNull(), "incomplete")
        .when(text.rlike(r"\S"), "malformed")
        .otherwise("empty")
    )
    output_columns = {
        "page_text": F.when(~is_ok, text),
        "status": status,
        "next_change_id": F.when(is_ok, cursor),
        "stashes": F.when(is_ok, stashes),
    }
    return (
        with_column_no_pushdown(pages, "_page", page)
        .withColumns(output_columns)
        .drop("_page")
    )


def _parse_page_fast(text: Column, item_type: str) -> Column:
    """Parse a page in one pass; null if that may alter a number or a value's type is unexpected."""
    stash_type = f"struct<{_STASH_FIELDS}, items: array<{item_type}>>"
    parsed = json_text.parse_object(
        text, f"next_change_id: variant, stashes: array<{stash_type}>"
    )

    def nullify_non_objects(items: Column) -> Column:
        return F.transform(items, lambda item: F.when(item.startswith("{"), item))

    def normalize_page(page: Column) -> Column:
        cursor = page["next_change_id"]
        stashes = page["stashes"]
        cursor = F.when(F.schema_of_variant(cursor) == "STRING", cursor.cast("string"))
        if item_type == ITEM_TEXT_TYPE:
            stashes = F.transform(
                stashes, lambda s: s.withField("items", nullify_non_objects(s["items"]))
            )
        return F.when(page.isNotNull(), _page_struct(cursor, stashes))

    if item_type == ITEM_TEXT_TYPE:
        # When items are read as text, a string starting with "{" could be mistaken for an object.
        parsed = F.when(~text.rlike(_OBJECT_LIKE_STRING_PATTERN), parsed)
    return bind_once(F.when(~json_text.may_alter_numbers(text), parsed), normalize_page)


def _parse_page_fallback(text: Column, item_type: str) -> Column:
    """Parse a page level by level, which is slower but accepts any type; null if malformed."""

    def parse_item(item: Column) -> Column:
        if item_type == ITEM_TEXT_TYPE:
            return json_text.restore_numbers(item)
        return json_text.parse_protected_fields(item, FEED_ITEM_FIELDS)

    def parse_stash(stash: Column) -> Column:
        items = F.transform(json_text.get_object_array(stash, "items"), parse_item)
        return json_text.parse_protected_fields(stash, FEED_STASH_FIELDS).withField(
            "items", items
        )

    protected_text = json_text.protect_numbers(text)
    stashes = F.transform(
        json_text.get_object_array(protected_text, "stashes"), parse_stash
    )
    cursor = json_text.get_string_field(text, "next_change_id")
    return F.when(json_text.is_json_object(text), _page_struct(cursor, stashes))


def _page_struct(cursor: Column, stashes: Column) -> Column:
    return F.struct(cursor.alias("next_change_id"), stashes.alias("stashes"))


def get_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that are not `ok`, with their raw text and `status`."""
    return parsed_pages.filter(F.col("status") != "ok").drop(
        "next_change_id", "stashes"
    )


def item_count() -> Column:
    """Count the items on a parsed page; null unless the page is `ok`."""
    return F.aggregate(
        F.array_compact("stashes"),
        F.lit(0).cast("bigint"),
        lambda total, stash: total
        + F.zeroifnull(F.array_size(F.array_compact(stash["items"]))),
    )


def summarize_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its status and, for valid pages, stash and item counts."""
    return parsed_pages.select(
        *("fetch_id", "change_id", "fetched_at", "status", "next_change_id"),
        F.array_size(F.array_compact("stashes")).cast("bigint").alias("stash_count"),
        item_count().alias("item_count"),
    )


def explode_stashes(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per stash snapshot, with its seller and `items` array."""
    return (
        parsed_pages.select("*", F.posexplode("stashes").alias("stash_pos", "stash"))
        .filter(F.col("stash").isNotNull())
        .select(
            *SNAPSHOT_ORDER,
            "next_change_id",
            *json_text.cast_fields(F.col("stash"), FEED_STASH_FIELDS),
            "stash.items",
        )
    )


def _explode_items(stashes: DataFrame) -> DataFrame:
    items = stashes.select("*", F.posexplode("items").alias("item_pos", "item"))
    return items.filter(F.col("item").isNotNull())


def flatten_stashes(stashes: DataFrame) -> DataFrame:
    """Return one typed row per item from `explode_stashes`, with no validation or deduplication."""
    item_id, *item_attributes = json_text.cast_fields(F.col("item"), FEED_ITEM_FIELDS)
    return _explode_items(stashes).select(
        "fetch_id",
        "stash_pos",
        "item_pos",
        "fetched_at",
        item_id,
        *FEED_STASH_FIELDS,
        *item_attributes,
    )


def _record_position() -> list[Column]:
    """Encode an item's feed position as a partition and offset that sort in feed order."""
    offset = F.shiftleft(F.col("stash_pos").cast("bigint"), _ITEM_BITS) + F.col(
        "item_pos"
    )
    return [F.col("fetch_id").alias("msg_partition"), offset.alias("msg_offset")]


def decode_feed_position(partition: Column, offset: Column) -> list[Column]:
    """Decode a partition and offset into `fetch_id`, `stash_pos` and `item_pos`."""
    return [
        partition.alias("fetch_id"),
        F.shiftright(offset, _ITEM_BITS).cast("int").alias("stash_pos"),
        (offset % (1 << _ITEM_BITS)).cast("int").alias("item_pos"),
    ]


def extract_listings(parsed_pages: DataFrame) -> DataFrame:
    """Flatten parsed pages into listings. `seq` is a struct of partition and offset."""
    items = flatten_stashes(explode_stashes(parsed_pages))
    return items.select(
        F.struct(*_record_position()).alias("seq"),
        F.col("fetched_at").alias("ts"),
        *LISTING_RECORD_FIELDS,
    )


def build_item_records(parsed_pages: DataFrame) -> DataFrame:
    """Build one keyed topic record per item from pages parsed with `ITEM_TEXT_TYPE`.

    The key is the fetch timestamp followed by the next cursor. The value is the full item JSON
    plus its seller and stash fields.
    """
    stash_fields = json_text.map_to_json_fields(
        LISTING_RECORD_FIELDS, FEED_STASH_FIELDS
    )
    return _explode_items(explode_stashes(parsed_pages)).select(
        *_record_position(),
        F.col("fetched_at").alias("ts"),
        F.concat(format_utc("fetched_at"), "next_change_id").alias("msg_key"),
        json_text.set_fields(F.col("item"), stash_fields).alias("msg_value"),
    )
