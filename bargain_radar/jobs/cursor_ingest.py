"""Publish landed pages in feed order, with a limit on the number of pages per run."""

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.operators import cursors, feed
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.sources.scratch import scratch_scope
from bargain_radar.sources.tables import AppendTable
from bargain_radar.sources.topics import Topic

# A record's offset is its sequence number in the feed. File-based topics also store its lineage.
NUMBERED_RECORDS_SCHEMA = f"""
    {schemas.RECORDS_SCHEMA}, step_no bigint, change_id string,
    fetch_id bigint, stash_pos int, item_pos int
"""
_STEPS_SCHEMA = """
    step_no bigint, change_id string, fetch_id bigint, next_change_id string, item_count bigint,
    items_so_far bigint
"""


@scratch_scope()
def ingest_from_cursor(
    pages: DataFrame,
    listing_topic: Topic,
    job_folder: str,
    start: str = cursors.INITIAL_CURSOR,
    page_budget: int = cursors.MAX_PAGES,
) -> str:
    """Publish the items of up to `page_budget` pages from `start`, and return the next cursor.

    Runs that share a `job_folder` continue the offset sequence and never publish a page twice, even
    if the feed stalls or loops. Each run records its pages in a write-ahead log before publishing;
    if it is interrupted, the next run publishes only those pages and returns their cursor.
    """
    planned_log = AppendTable(
        pages.sparkSession, f"{job_folder}/planned", _STEPS_SCHEMA
    )
    commit_log = AppendTable(pages.sparkSession, f"{job_folder}/done", _STEPS_SCHEMA)
    max_exprs = (F.zeroifnull(F.max(name)) for name in ("step_no", "items_so_far"))
    steps_done, items_done = commit_log.read().select(*max_exprs).first()
    batch_id = f"after-step-{steps_done:012d}-{zlib.crc32(job_folder.encode()):08x}"

    if not planned_log.has_batch(batch_id):
        unpublished = pages.join(commit_log.read(), "change_id", "anti")
        page_cursors = cursors.page_cursors(
            feed.summarize_pages(feed.parse_pages(unpublished))
        )
        new_steps = cursors.traverse_feed(page_cursors, start, page_budget)
        if new_steps.isEmpty():
            return start
        new_steps = new_steps.withColumn("step_no", F.col("step_no") + steps_done)
        planned_log.append(
            new_steps.withColumn("items_so_far", F.col("items_so_far") + items_done),
            batch_id,
        )

    steps = planned_log.read_batches([batch_id])
    listing_topic.append(_assign_record_offsets(pages, steps), batch_id)
    commit_log.append(steps, batch_id)
    return cursors.get_last_cursor(steps, start)


def _assign_record_offsets(pages: DataFrame, steps: DataFrame) -> DataFrame:
    batch_pages = lookup_join(
        pages, steps.select("fetch_id"), ["fetch_id"], ["fetch_id"]
    )
    records = feed.build_item_records(
        feed.parse_pages(batch_pages, feed.ITEM_TEXT_TYPE)
    ).select(
        *feed.decode_feed_position(F.col("msg_partition"), F.col("msg_offset")),
        *("ts", "msg_key", "msg_value"),
    )
    position_in_page = F.row_number().over(
        Window.partitionBy("fetch_id").orderBy("stash_pos", "item_pos")
    )
    return records.join(steps, "fetch_id").select(
        F.lit(0).cast("bigint").alias("msg_partition"),
        (F.col("items_so_far") - F.col("item_count") + position_in_page).alias(
            "msg_offset"
        ),
        *("ts", "msg_key", "msg_value", "step_no", "change_id"),
        *("fetch_id", "stash_pos", "item_pos"),
    )
