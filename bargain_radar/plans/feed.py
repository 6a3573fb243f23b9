"""Queries on the `feed_pages` table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from bargain_radar.jobs import archive
from bargain_radar.operators import changes, cursors, feed
from bargain_radar.plans.shared import read_pages
from bargain_radar.sources.inputs import repartition_small_scan
from bargain_radar.sources.scratch import create_scratch_folder

_log = logging.getLogger(__name__)


def _read_parsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_pages(repartition_small_scan(read_pages(spark, folder)))


def scan_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and page size of each fetch."""
    return feed.summarize_pages(_read_parsed_pages(spark, folder))


def flatten_stashes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten feed pages into one typed row per listed item, with its seller and stash."""
    return feed.flatten_stashes(feed.explode_stashes(_read_parsed_pages(spark, folder)))


def stash_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items added, removed or repriced in each stash snapshot."""
    return changes.diff_stash_snapshots(
        changes.extract_stash_snapshots(_read_parsed_pages(spark, folder))
    )


def page_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cursor, flagging whether it advanced the feed and whether it is a resume point."""
    return cursors.page_cursors(scan_feed_pages(spark, folder)).select(
        "change_id",
        "fetch_id",
        "next_change_id",
        "fetch_count",
        "advanced",
        "is_resume",
    )


def cursor_chain_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Find the end of the cursor chain for each page."""
    return cursors.find_chain_ends(cursors.page_cursors(scan_feed_pages(spark, folder)))


def replay_from_cursor(
    spark: SparkSession,
    folder: str,
    start: str = cursors.INITIAL_CURSOR,
    page_budget: int = cursors.MAX_PAGES,
) -> DataFrame:
    """Traverse the pages in feed order from the `start` cursor and log the last cursor reached."""
    pages = cursors.page_cursors(scan_feed_pages(spark, folder))
    visited_pages = cursors.traverse_feed(pages, start, page_budget)
    _log.info("last cursor reached: %s", cursors.get_last_cursor(visited_pages, start))
    return visited_pages


def archive_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load all fetches into the page archive, log the resume cursor and return the archive."""
    path = create_scratch_folder(spark, "archive")
    resume_cursor = archive.archive_pages(
        repartition_small_scan(read_pages(spark, folder)), path
    )
    _log.info("resume from cursor %s", resume_cursor)
    archived = archive.open_page_archive(spark, path).read()
    return archived.select("change_id", "fetch_id", "fetched_at", "page_text")
