"""Traverse the feed's pagination chains, in which each page holds the next page's cursor."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.operators.graph import (
    MAX_BROADCAST_NODES,
    find_terminal_nodes,
    traverse_from,
)
from bargain_radar.operators.hot_keys import lookup_join, salted_join
from bargain_radar.operators.ordered import scan_table, sum_before
from bargain_radar.schemas import FETCH_ORDER
from bargain_radar.sources.scratch import materialize

# The feed's first cursor, and the maximum number of pages per ingest run.
INITIAL_CURSOR = "0"
MAX_PAGES = 50_000


def page_cursors(summaries: DataFrame) -> DataFrame:
    """Return the latest valid page for each cursor in the output of `summarize_pages`.

    `advanced` is true if the page points to a different cursor. `is_resume` marks where fetching
    must resume: either the feed stalled there, or the next page has not been ingested.
    """
    page = F.struct(*FETCH_ORDER, "next_change_id", "item_count")
    pages = materialize(
        summaries.groupBy("change_id")
        .agg(
            F.max(F.when(F.col("status") == "ok", page)).alias("page"),
            F.count("*").alias("fetch_count"),
        )
        .filter(F.col("page").isNotNull())
        .select("change_id", "page.*", "fetch_count")
    )
    ingested_cursors = pages.select(
        F.col("change_id").alias("next_change_id"), F.lit(True).alias("landed")
    )
    has_advanced = F.col("next_change_id") != F.col("change_id")
    exceeds_broadcast_limit = pages.count() > MAX_BROADCAST_NODES
    join = (
        partial(salted_join, always_shuffle=True)
        if exceeds_broadcast_limit
        else lookup_join
    )
    return (
        join(pages, ingested_cursors, ["next_change_id"], ["change_id"], "left")
        .withColumns(
            {
                "advanced": has_advanced,
                "is_resume": ~has_advanced | F.col("landed").isNull(),
            }
        )
        .drop("landed")
    )


def _cursor_edges(cursors: DataFrame) -> DataFrame:
    target = F.when(~F.col("is_resume"), F.col("next_change_id"))
    return cursors.select(F.col("change_id").alias("node"), target.alias("target"))


def find_chain_ends(cursors: DataFrame) -> DataFrame:
    """For each page, return its chain's last page, the resume cursor and the hops to that page.

    All three are null for pages that lead into a cycle.
    """
    chain_ends = find_terminal_nodes(_cursor_edges(cursors)).withColumnsRenamed(
        {"node": "change_id", "end": "end_change_id"}
    )
    resume_points = cursors.filter("is_resume").select(
        F.col("change_id").alias("end_change_id"),
        F.col("next_change_id").alias("resume_cursor"),
    )
    return lookup_join(
        chain_ends, resume_points, ["end_change_id"], ["change_id"], "left"
    ).select("change_id", "end_change_id", "resume_cursor", "hops")


def traverse_feed(
    cursors: DataFrame, start: str = INITIAL_CURSOR, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the pages reached by following cursors from `start`, with a cumulative item count."""
    steps = traverse_from(_cursor_edges(cursors), start, max_pages).withColumnRenamed(
        "node", "change_id"
    )
    visited = steps.join(cursors, "change_id").select(
        "step_no", "change_id", "fetch_id", "next_change_id", "item_count"
    )
    item_count = F.col("item_count")
    with_totals = scan_table(
        materialize(visited), "step_no", {"items_so_far": sum_before(item_count)}
    )
    return with_totals.withColumn("items_so_far", F.col("items_so_far") + item_count)


def get_last_cursor(visited_pages: DataFrame, start: str = INITIAL_CURSOR) -> str:
    """Return the next cursor of the last page from `traverse_feed`, or `start` if there is none."""
    return visited_pages.select(
        F.coalesce(F.max_by("next_change_id", "step_no"), F.lit(start))
    ).first()[0]
