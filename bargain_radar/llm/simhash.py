"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Identical fingerprints are deduplicated first. Two fingerprints that differ in at most `radius` bits
agree on at least two of any `radius + 2` parts, so each is assigned to one bucket per pair of parts.
Oversized buckets are split by the same rule on the remaining free bits, so no matching pair is lost.
Buckets are searched with `bit_slices`, and each task emits only a spanning forest of its matches.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bargain_radar.llm import arrays
from bargain_radar.llm.batches import (
    get_quoted_columns,
    doc_id,
    apply_text_udf,
    join_by_id,
    map_groups,
    repartition_small_corpus,
)
from bargain_radar.llm.bit_slices import BITS, find_pairs_within_radius
from bargain_radar.llm.text import split_words
from bargain_radar.operators.graph import connected_components
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.sources.scratch import (
    materialize,
    materialize_measuring,
    materialize_steps,
)

HASH_SEED = 42
MAX_RADIUS = 4

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 8192
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and near-duplicate `component_id`.

    `component_id` is the lowest `doc_id` in the row's connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set
    in the XXH64 of more than half the shingles, so ties give 0. A text shorter than a shingle forms
    a single shingle. Null or blank texts get fingerprint 0 and are matched like any other.

    Rows with a null `doc_id` are skipped. Rows that share a `doc_id` are assumed to have the same
    text, and each gets the same output. `bucket_rows` limits the work per bucket search and does
    not affect the result.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_rows < 2 ** (radius + 2):
        raise ValueError(
            f"need 0 <= radius <= {MAX_RADIUS} and bucket_rows >= 2 ** (radius + 2)"
        )
    spark = docs.sparkSession
    fingerprint = apply_text_udf(
        spark, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    texts = repartition_small_corpus(
        docs.select(doc_id(), "text").dropna(subset="doc_id")
    )
    fingerprinted = materialize(
        texts.select("doc_id", fingerprint.alias("fingerprint"))
    )

    def label_duplicate_fingerprints() -> DataFrame:
        id_bounds = (F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
        distinct_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(*id_bounds)
        )
        buckets = _assign_buckets(
            distinct_fingerprints.drop("last"), radius, bucket_rows
        )
        find_edges = partial(_spanning_forest_edges, radius=radius)
        components = connected_components(
            map_groups(buckets, "bucket", find_edges, "a bigint, b bigint")
        )
        component_id = F.coalesce("label", "node")
        labelled = distinct_fingerprints.join(components, "node", "left").filter(
            component_id != F.col("last")
        )
        return labelled.select("fingerprint", component_id.alias("label"))

    labels = materialize_steps(spark, label_duplicate_fingerprints)
    return lookup_join(
        fingerprinted, labels, ["fingerprint"], ["doc_id"], "left"
    ).select(
        "doc_id", "fingerprint", F.coalesce("label", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the document with the lowest `doc_id`.

    Rows with a null `doc_id` are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    per_id = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("copies"),
    )
    is_canonical = F.col("stays")
    duplicate_ids, repeated_canonical_count = materialize_measuring(
        per_id.filter(~is_canonical | (F.col("copies") > 1)), F.count_if(is_canonical)
    )
    deduped = join_by_id(docs, duplicate_ids.select("doc_id"), "left_anti")
    if repeated_canonical_count:
        canonical_rows = join_by_id(
            docs, duplicate_ids.filter(is_canonical).select("doc_id"), "left_semi"
        )
        deduped = deduped.union(canonical_rows.dropDuplicates(["doc_id"]))
    return deduped.select(*get_quoted_columns(docs))


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    shingles, shingle_counts = _shingles(texts, shingle_words)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles as UTF-8 bytes, and the number of shingles per text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    lengths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    word_indices = arrays.concat_ranges(
        arrays.concat_ranges(offsets[:-1], shingle_counts), lengths
    )
    word_lists = pa.LargeListArray.from_arrays(
        arrays.lengths_to_offsets(lengths),
        words.cast(pa.large_binary()).take(word_indices),
    )
    joined = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
    return joined.to_numpy(zero_copy_only=False), shingle_counts


def _assign_buckets(nodes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Replicate nodes into buckets of at most `bucket_rows`, so any pair within `radius` shares one."""
    finalized = []
    pending, masks = nodes.withColumn("free", F.lit(-1).cast("bigint")), [-1]
    while True:
        refined_masks = F.lit([_refine_masks(mask, radius) for mask in masks])
        mask_lookup = F.map_from_arrays(F.lit(masks), refined_masks).cast(
            "map<bigint, array<bigint>>"
        )
        fixed_bits = F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        bucketed = pending.withColumn("free", F.explode(mask_lookup[F.col("free")]))
        bucketed = bucketed.withColumn("bucket", F.xxhash64(fixed_bits, "free"))
        bucket_sizes = bucketed.groupBy("bucket", "free").count()
        oversized, masks = materialize_measuring(
            bucket_sizes.filter(F.col("count") > bucket_rows), F.collect_set("free")
        )
        if not masks:
            return reduce(DataFrame.unionByName, finalized, bucketed).drop("free")
        bucketed = lookup_join(
            bucketed, oversized, ["bucket", "free"], ["node"], "left"
        )
        finalized.append(bucketed.filter(F.col("count").isNull()).drop("count"))
        pending = bucketed.filter(F.col("count").isNotNull()).select(
            "node", "fingerprint", "free"
        )
        pending = materialize(pending.distinct())


def _refine_masks(free_mask: int, radius: int) -> list[int]:
    """Split the free bits into `radius + 2` parts and return every mask made of `radius` of them."""
    bits = np.uint64(1) << np.array(
        [bit for bit in range(BITS) if free_mask >> bit & 1], np.uint64
    )
    part_masks = [
        int(part.sum().view(np.int64)) for part in np.array_split(bits, radius + 2)
    ]
    return [sum(subset) for subset in combinations(part_masks, radius)]


def _spanning_forest_edges(buckets: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    nodes, node_indices = np.unique(buckets["node"].to_numpy(), return_inverse=True)
    hashes = buckets["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(nodes))
    for left, right in find_pairs_within_radius(
        hashes, arrays.find_run_offsets(buckets["bucket"].to_numpy()), radius
    ):
        roots = arrays.union_components(roots, node_indices[left], node_indices[right])
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
