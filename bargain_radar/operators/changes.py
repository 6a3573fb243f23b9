"""Change data capture for the item table and for stash contents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.functions.times import shift_timestamp
from bargain_radar.operators.feed import flatten_stashes, explode_stashes
from bargain_radar.operators.ordered import (
    following,
    latest_per_key,
    previous,
    scan,
    top_n_per_key,
)
from bargain_radar.schemas import ITEM_COLUMNS, RECORD_ORDER, SNAPSHOT_ORDER
from bargain_radar.sources.scratch import materialize_if_large


def deduplicate_writes_per_second(writes: DataFrame) -> DataFrame:
    """Keep the latest write for each item and clock second."""
    with_second = writes.withColumn("_second", F.unix_seconds("ts"))
    return latest_per_key(with_second, ["item_id", "_second"], RECORD_ORDER).drop(
        "_second"
    )


def compute_item_transitions(writes: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the row transitions from upserting distinct `writes` into `items` in record order.

    Returns each write's position and the full rows `old_item` and `new_item`. If a stored row has
    the position of its source record, writes at or before that position are dropped as stale.
    """
    is_stored = F.col("is_stored")
    timeline = (
        writes.withColumn("is_stored", F.lit(False))
        .unionByName(
            items.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "item_id",
            *RECORD_ORDER,
            "is_stored",
            F.struct(*ITEM_COLUMNS).alias("new_item"),
        )
    )
    scan_columns = {
        "old_item": previous(F.col("new_item")),
        "is_stale": following(F.when(is_stored, True)),
    }
    return (
        scan(
            materialize_if_large(timeline),
            ["item_id"],
            [*RECORD_ORDER, "is_stored"],
            scan_columns,
        )
        .filter(~is_stored & F.col("is_stale").isNull())
        .select("item_id", *RECORD_ORDER, "old_item", "new_item")
    )


def merge_transitions_per_second(transitions: DataFrame) -> DataFrame:
    """Merge an item's transitions within each clock second, keeping the last one's position."""
    position = F.struct(*RECORD_ORDER)
    merged = transitions.groupBy("item_id", F.unix_seconds("ts")).agg(
        F.max(position).alias("last"),
        F.min_by("old_item", position).alias("old_item"),
        F.max_by("new_item", position).alias("new_item"),
    )
    return merged.select("item_id", "last.*", "old_item", "new_item")


def classify_changes(transitions: DataFrame) -> DataFrame:
    """Drop no-op transitions and label the rest as `insert` or `update` in `change_kind`."""
    new, old = F.col("new_item"), F.col("old_item")
    change_kind = (
        F.when(old.isNull(), "insert").otherwise("update").alias("change_kind")
    )
    return transitions.filter(~new.eqNullSafe(old)).select(
        "item_id", *RECORD_ORDER, change_kind, old, new
    )


def compute_item_changes(writes: DataFrame, items: DataFrame) -> DataFrame:
    """Return the change feed produced by upserting distinct `writes` into `items`."""
    return classify_changes(compute_item_transitions(writes, items))


def with_stats_as_of(
    records: DataFrame, stats: DataFrame, max_age: timedelta | None = None
) -> DataFrame:
    """As-of join each record to the latest statistics for its item name at or before its `ts`.

    Adds `stats_ts`, `avg_price` and `std_price`, which are null if there is no match or the match
    is at least `max_age` old. Statistics with a null `ts` sort first. Both sides are unioned into
    one timeline per name, which avoids the row explosion of a range join.
    """
    stats_struct = F.struct(
        F.col("ts").alias("stats_ts"), "avg_price", "std_price"
    ).alias("_stats")
    timeline = records.withColumn("_asks", F.lit(True)).unionByName(
        stats.select(
            "clean_name", *RECORD_ORDER, F.lit(False).alias("_asks"), stats_struct
        ),
        allowMissingColumns=True,
    )
    order = ("ts", "_asks", "msg_partition", "msg_offset")
    with_stats = scan(
        materialize_if_large(timeline),
        ["clean_name"],
        order,
        {"_stats": previous(F.col("_stats"))},
    )
    if max_age is not None:
        is_fresh = F.col("ts") < shift_timestamp("_stats.stats_ts", max_age)
        with_stats = with_stats.withColumn("_stats", F.when(is_fresh, F.col("_stats")))
    return with_stats.filter("_asks").select(*records.columns, "_stats.*")


def extract_stash_snapshots(parsed_pages: DataFrame) -> DataFrame:
    """Return every stash snapshot that has a stash id. No items means the stash was emptied."""
    return (
        explode_stashes(parsed_pages)
        .filter(F.col("stash_id").isNotNull())
        .drop("next_change_id")
    )


def extract_snapshot_items(snapshots: DataFrame) -> DataFrame:
    """Return the items that have an id, keeping only the first occurrence in each snapshot."""
    items = flatten_stashes(snapshots).filter(F.col("item_id").isNotNull())
    dedup_key = ("stash_id", "fetch_id", "stash_pos", "item_id")
    return top_n_per_key(items, dedup_key, ["item_pos"], 1, "_rank").drop("_rank")


def diff_stash_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the items `added`, `removed` or `repriced` since each stash's previous snapshot."""
    offers = F.transform(
        F.coalesce("items", F.array()),
        lambda item, index: F.struct(
            item["id"].alias("item_id"),
            index.alias("place"),
            item["note"].alias("note"),
        ),
    )
    snapshot_key = ("stash_id", *SNAPSHOT_ORDER)
    snapshot_offers = materialize_if_large(
        snapshots.select(*snapshot_key, offers.alias("new"))
    )
    with_previous = scan(
        snapshot_offers, ["stash_id"], SNAPSHOT_ORDER, {"old": previous(F.col("new"))}
    )

    def first_occurrence(side: str) -> Column:
        return F.min(F.when(F.col("side") == side, F.struct("place", "note"))).alias(
            side
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            F.coalesce(old["note"], F.lit("")) != F.coalesce(new["note"], F.lit("")),
            "repriced",
        )
    )
    return (
        with_previous.filter(~new.eqNullSafe(old))
        .select(
            *snapshot_key,
            F.expr("stack(2, 'old', old, 'new', new)").alias("side", "offers"),
        )
        .select(*snapshot_key, "side", F.inline("offers"))
        .filter(F.col("item_id").isNotNull())
        .groupBy(*snapshot_key, "item_id")
        .agg(first_occurrence("old"), first_occurrence("new"))
        .select(
            *("fetch_id", "stash_pos", "item_id", "stash_id", "fetched_at"),
            change_kind.alias("change_kind"),
            old["note"].alias("old_note"),
            new["note"].alias("new_note"),
        )
        .filter(F.col("change_kind").isNotNull())
    )
