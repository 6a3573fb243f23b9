"""Link similar sets: find candidates with MinHash LSH and verify them by exact Jaccard similarity.

No step emits all pairs in a bucket. Members are first compared with a single pivot, which resolves
a bucket of near-duplicates of any size in linear time. Members that do not match the pivot are
then compared with all others, in tiles of bounded size that each return only a spanning forest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.llm import arrays
from bargain_radar.llm.batches import map_groups
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.ordered import following, previous, scan
from bargain_radar.sources.scratch import materialize, materialize_measuring

_MIN_SET_WEIGHT = 256
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves `recall` at the given `similarity`."""

        def build_banding(rows: int) -> Banding:
            miss_prob = 1 - similarity**rows
            return cls(
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
            )

        candidates = [build_banding(rows) for rows in range(1, 9)]
        within_budget = [
            banding
            for banding in candidates
            if banding.bands * banding.rows <= max_hashes
        ]
        return within_budget[-1] if within_budget else candidates[0]

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for each set of 64-bit hashes. Sets must be non-empty."""
        values = elements.astype(np.uint32)
        seeds = np.arange(1, self.bands * self.rows + 1)
        multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
        keys = np.repeat(
            np.arange(self.bands, dtype=np.uint64)[:, None], len(offsets) - 1, axis=1
        )
        for band_keys, band_multipliers in zip(
            keys, multipliers.reshape(self.bands, self.rows)
        ):
            for multiplier in band_multipliers:
                min_hashes = np.minimum.reduceat(values * multiplier, offsets[:-1])
                band_keys[:] = arrays.mix64(
                    band_keys * arrays.GOLDEN_RATIO_64 + min_hashes
                )
        return keys.T.view(np.int64)


def filter_colliding_keys(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep rows whose `key` occurs more than once, using one shuffle that splits hot keys."""
    neighbour_flags = {"before": previous(F.lit(True)), "after": following(F.lit(True))}
    return (
        scan(df, ["key"], order_by, neighbour_flags)
        .filter("before or after")
        .drop(*neighbour_flags)
    )


def collisions(keyed: DataFrame) -> DataFrame:
    """Return the `item`, `bucket` and `pivot` of each member of a bucket with multiple items.

    `keyed` must have distinct (`item`, `key`) rows. Similar items collide in most bands, so buckets
    with identical members are deduplicated. The pivot is the item with the most `copies`, since it
    is the most likely original of the others.
    """
    colliding_df = materialize(filter_colliding_keys(keyed, ["item"]))
    buckets = colliding_df.groupBy("key").agg(
        F.bit_xor(F.xxhash64("item")).alias("bucket"),
        F.max_by("item", F.struct("copies", "item")).alias("pivot"),
    )
    members = lookup_join(
        colliding_df.drop("copies"), materialize(buckets), ["key"], ["item"]
    )
    return members.drop("key").distinct()


def find_verified_edges(
    members: DataFrame,
    sets: DataFrame,
    similarity: float,
    tile_elements: int = 256 * 1024,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all similar in-bucket pairs.

    `members` is the output of `collisions`, and `sets` has the distinct `elements` of each `item`.
    """
    member_sets = materialize(members.filter("item != pivot").join(sets, "item"))
    pivots = sets.select(
        F.col("item").alias("pivot"), F.col("elements").alias("pivot_elements")
    )
    overlap = F.size(F.array_intersect("elements", "pivot_elements"))
    is_near = _is_similar(
        overlap, F.size("elements") + F.size("pivot_elements"), similarity
    )
    pivot_pairs = lookup_join(member_sets, pivots, ["pivot"], ["item"])
    flagged_df = materialize(
        pivot_pairs.withColumn("is_near", is_near).drop("pivot_elements")
    )

    pivot_edges = flagged_df.filter("is_near").select(
        F.col("item").alias("a"), F.col("pivot").alias("b")
    )
    tile_plan, num_unresolved = materialize_measuring(
        _plan_tiles(flagged_df, tile_elements), F.count("*")
    )
    if not num_unresolved:
        return pivot_edges
    cells = _replicate_to_cells(
        lookup_join(flagged_df, tile_plan, ["bucket"], ["item"])
    )
    find_edges = partial(_find_edges_in_cells, similarity=similarity)
    return pivot_edges.union(
        map_groups(cells, "cell", find_edges, "a bigint, b bigint")
    )


def _is_similar(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, similarity: float
):
    return overlap / (total_size - overlap) >= similarity


def _plan_tiles(flagged_df: DataFrame, tile_elements: int) -> DataFrame:
    """Count the near and far tiles needed for each bucket the pivot comparison left unresolved."""
    weight = F.greatest(F.size("elements"), F.lit(_MIN_SET_WEIGHT))

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / tile_elements)

    tile_counts = flagged_df.groupBy("bucket").agg(
        count_tiles(~F.col("is_near")).alias("far_tiles"),
        count_tiles(F.col("is_near")).alias("near_tiles"),
        F.count("*").alias("members"),
    )
    return tile_counts.filter("far_tiles > 0 and members > 1").drop("members")


def _replicate_to_cells(members: DataFrame) -> DataFrame:
    """Assign each member to a tile and replicate it to every cell (tile pair) that compares it."""
    far_tiles = F.col("far_tiles")
    near_tiles = F.col("near_tiles")
    is_near = F.col("is_near")
    item_hash = F.xxhash64("item")
    own_tile = F.when(is_near, far_tiles + F.pmod(item_hash, near_tiles)).otherwise(
        F.pmod(item_hash, far_tiles)
    )
    other_tiles = F.sequence(
        F.lit(0), F.when(is_near, far_tiles).otherwise(far_tiles + near_tiles) - 1
    )
    tiled_df = members.select(
        "*", own_tile.alias("own"), F.explode(other_tiles).alias("other")
    )
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return tiled_df.select(cell.alias("cell"), "item", "elements")


def _find_edges_in_cells(cells: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    elements, offsets = arrays.unpack_lists(cells["elements"])
    items = cells["item"].to_numpy()
    cell_offsets = arrays.find_run_offsets(cells["cell"].to_numpy())
    roots = np.arange(len(items))
    for start, end in zip(cell_offsets[:-1], cell_offsets[1:]):
        sizes = np.diff(offsets[start : end + 1])
        overlaps = _count_intersections(elements[offsets[start] : offsets[end]], sizes)
        left, right = np.nonzero(np.triu(overlaps >= similarity * sizes - 1, 1))
        is_edge = _is_similar(
            overlaps[left, right], sizes[left] + sizes[right], similarity
        )
        local_roots = arrays.union_components(
            np.arange(end - start), left[is_edge], right[is_edge]
        )
        roots[start:end] = start + local_roots
    is_non_root = roots != np.arange(len(items))
    return pa.record_batch({"a": items[is_non_root], "b": items[roots[is_non_root]]})


def _count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their incidence matrix."""
    order = np.argsort(elements)
    frequencies = np.diff(arrays.find_run_offsets(elements[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    column_offsets = arrays.lengths_to_offsets(frequencies[frequencies > 1])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(column_offsets) - 1, _COLUMNS_PER_BATCH):
        batch_offsets = column_offsets[start : start + _COLUMNS_PER_BATCH + 1]
        incidence = np.zeros((len(sizes), len(batch_offsets) - 1), np.float32)
        incidence[
            rows[batch_offsets[0] : batch_offsets[-1]],
            arrays.offsets_to_segment_ids(batch_offsets),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
