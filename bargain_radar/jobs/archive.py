"""Archive of raw feed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions.json_text import is_json_value
from bargain_radar.operators import feed
from bargain_radar.operators.cursors import INITIAL_CURSOR, page_cursors
from bargain_radar.sources.scratch import scratch_scope
from bargain_radar.sources.tables import UpsertTable

_ARCHIVE_SCHEMA = f"{schemas.FEED_PAGES_SCHEMA}, status string, next_change_id string, item_count bigint"


def open_page_archive(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table that stores each cursor's latest raw JSON response and its parsed metadata."""
    return UpsertTable(spark, path, ["change_id"], schemas.FETCH_ORDER, _ARCHIVE_SCHEMA)


def archive_pages(pages: DataFrame, path: str) -> str:
    """Upsert fetched pages into the archive and return the cursor to resume fetching from.

    Non-JSON responses are dropped, so they never overwrite an archived page. Fetches may be
    duplicated or arrive out of order.
    """
    archive = open_page_archive(pages.sparkSession, path)
    parsed = feed.parse_pages(pages.withColumn("response", F.col("page_text")))
    is_json_object = F.col("status").isin("ok", "incomplete")
    archive.upsert(
        parsed.filter(is_json_object | is_json_value(F.col("response"))).select(
            *("fetch_id", "change_id", "fetched_at", "status", "next_change_id"),
            F.col("response").alias("page_text"),
            feed.item_count().alias("item_count"),
        )
    )
    return find_resume_cursor(archive)


def get_archived_page(archive: UpsertTable, cursor: str) -> str | None:
    """Return a cursor's archived response, or None. The filter is pushed down to the file scan."""
    page = (
        archive.read().filter(F.col("change_id") == cursor).select("page_text").first()
    )
    return None if page is None else page.page_text


def find_resume_cursor(archive: UpsertTable) -> str:
    """Return the next cursor of the most recently fetched chain tail, or else the initial cursor.

    That tail is usually the latest page, in which case the join across all cursors is skipped.
    """
    latest_next_cursor = F.max_by("next_change_id", F.struct(*schemas.FETCH_ORDER))
    with scratch_scope():
        pages = archive.read()
        cursor = pages.filter("status = 'ok'").select(latest_next_cursor).first()[0]
        lookup_key = archive.spark.range(1).select(
            F.lit(cursor).cast("string").alias("change_id")
        )
        if not archive.read(keys_of=lookup_key).filter("status = 'ok'").isEmpty():
            cursor = (
                page_cursors(pages)
                .filter("is_resume")
                .select(latest_next_cursor)
                .first()[0]
            )
    return INITIAL_CURSOR if cursor is None else cursor
