"""Approximate nearest neighbour search by inner product, built on `learned_partitions`.

Each vector is assigned to the partition that the router scores highest, and each query is searched
exactly against its top few partitions. The number of probes needed depends on the data, so it is
tuned: a sample of vectors is searched by brute force, and the index probes as many partitions as
it takes to reach the target recall on that sample.

To handle skew, large partitions are split into shards and their queries into blocks, and each
(shard, block) pair is processed as a separate cell. This limits each task to `cell_rows` vectors
and `cell_rows` queries, even if a third of all vectors are identical.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargain_radar.llm import arrays
from bargain_radar.llm.batches import map_batches
from bargain_radar.llm.learned_partitions import Router
from bargain_radar.shipping import ship_package
from bargain_radar.sources.scratch import materialize, materialize_measuring

_MATCHES_SCHEMA = (
    "query_id bigint, nearest array<struct<vec_id: bigint, score: double, part: int>>"
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_OVERSAMPLING = 4
_SAMPLE_ROWS_PER_PART = 16
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class NeighbourIndex:
    """Index of valid vectors as (`vec_id`, `embedding`, `part`) rows, with its query router."""

    vectors: DataFrame
    dimensions: int
    router: Router | None
    part_sizes: np.ndarray
    probes: int
    measured_recall: float


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    sample_rows: int = 16_000,
    max_tuning_queries: int = 400,
) -> NeighbourIndex:
    """Build an index of (`vec_id`, `embedding`) rows, tuned to reach `target_recall` at `k`.

    The router is trained on at most `sample_rows` distinct vectors, which also limits the number of
    partitions. Recall is measured against all rows, using at most `max_tuning_queries` held-out
    vectors.

    Rows are dropped if their id is null, or if their vector is null, all zeros, contains a null or
    non-finite value, or does not have the most common dimension (ties go to the larger dimension).
    """
    ship_package(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("dimensions")).count()
    most_common = dimension_counts.orderBy(
        F.desc("count"), F.desc("dimensions")
    ).first()
    if most_common is None:
        return NeighbourIndex(
            valid_df.withColumn("part", F.lit(0)), 0, None, np.zeros(0), 0, 1.0
        )
    dimensions = most_common.dimensions
    deduplicated_df = valid_df.filter(F.size("embedding") == dimensions).dropDuplicates(
        ["vec_id"]
    )
    valid_df, row_count = materialize_measuring(deduplicated_df, F.count("*"))

    sample_modulus = max(
        row_count // (_OVERSAMPLING * (sample_rows + max_tuning_queries)), 1
    )
    sampled_df = valid_df.filter(F.hash("vec_id") % sample_modulus == 0)
    tuning_table = (
        sampled_df.orderBy(F.xxhash64("vec_id"))
        .limit(min(max_tuning_queries, row_count // 4))
        .toArrow()
    )
    train_df = sampled_df.filter(
        ~F.col("vec_id").isin(tuning_table["vec_id"].to_pylist())
    ).select("embedding")
    shuffled_df = train_df.distinct().orderBy(F.xxhash64("embedding"))
    train_matrix = _get_embedding_matrix(shuffled_df.limit(sample_rows).toArrow())
    num_partitions = max(
        min(math.isqrt(row_count), len(train_matrix) // _SAMPLE_ROWS_PER_PART), 1
    )
    router = Router.learn(train_matrix, num_partitions)

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_embeddings_to_matrix(embeddings)).argmax(axis=1), pa.int32()
        )

    indexed_df = materialize(
        valid_df.withColumn("part", F.arrow_udf(assign_partition, "int")("embedding"))
    )
    num_probes, measured_recall = _tune_probes(
        indexed_df, router, tuning_table, k, target_recall
    )
    return NeighbourIndex(
        indexed_df,
        dimensions,
        router,
        _count_per_partition(indexed_df, num_partitions),
        num_probes,
        measured_recall,
    )


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, cell_rows: int = 20_000
) -> DataFrame:
    """Find the `k` nearest neighbours of each (`vec_id`, `embedding`) query, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id`, and `score`, the double-precision inner product.
    Ties go to the smaller `vec_id`. A query returns fewer than `k` rows only if the index has no
    more candidates. Invalid queries are dropped, and queries are deduplicated by `vec_id`.
    """
    if index.router is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    router = index.router
    partition_sizes = index.part_sizes
    num_probes = index.probes

    def route_queries(embeddings: pa.Array) -> pa.Array:
        ranked_partitions = router.ranked_parts(_embeddings_to_matrix(embeddings))
        preceding_rows = (
            partition_sizes[ranked_partitions].cumsum(axis=1)
            - partition_sizes[ranked_partitions]
        )
        is_probed = (np.arange(router.parts) < num_probes) | (preceding_rows <= k)
        query_idx, rank = np.nonzero(
            is_probed & (partition_sizes[ranked_partitions] > 0)
        )
        return arrays.build_list_array(
            len(ranked_partitions),
            query_idx,
            ranked_partitions[query_idx, rank].astype(np.int32),
        )

    valid_df = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimensions
    )
    valid_df = valid_df.dropDuplicates(["vec_id"])
    routed_df = materialize(
        valid_df.withColumn(
            "parts", F.arrow_udf(route_queries, "array<int>")("embedding")
        )
    )
    probes_df = routed_df.select(
        "vec_id", "embedding", F.explode("parts").alias("part")
    )
    num_shards, num_blocks = (
        F.lit(np.ceil(counts / cell_rows).astype(np.int32).clip(1))[F.col("part")]
        for counts in (partition_sizes, _count_per_partition(probes_df, router.parts))
    )
    cell_keys = ("part", "shard", "block")
    cells = (
        _replicate_to_cells(probes_df, ("block", num_blocks), ("shard", num_shards))
        .groupBy(*cell_keys)
        .cogroup(
            _replicate_to_cells(
                index.vectors, ("shard", num_shards), ("block", num_blocks)
            ).groupBy(*cell_keys)
        )
    )
    matches_df = cells.applyInArrow(
        lambda cell_queries, stored: _search_exact_knn(cell_queries, stored, k),
        _MATCHES_SCHEMA,
    )
    return _select_top_k(matches_df, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), embedding.alias("embedding")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.dropna().filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _count_per_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = df.groupBy("part").count().toArrow()
    return np.bincount(counts["part"], counts["count"], num_partitions).astype(np.int64)


def _replicate_to_cells(
    df: DataFrame, salt_axis: tuple[str, Column], replica_axis: tuple[str, Column]
) -> DataFrame:
    """Salt rows by id hash along one axis of their partition's grid and replicate along the other.

    Each axis is a (column name, bucket count) pair.
    """
    salted_df = df.withColumn(salt_axis[0], F.pmod(F.hash("vec_id"), salt_axis[1]))
    return salted_df.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), replica_axis[1] - 1))
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", F.inline("nearest")).withColumn(
        "rank", rank
    )
    return ranked_df.filter(F.col("rank") <= k)


def _tune_probes(
    indexed_df: DataFrame,
    router: Router,
    queries: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the smallest probe count that reaches `target_recall`, and its measured recall."""
    if not len(queries) or router.parts == 1:
        return router.parts, 1.0

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in map(
            partial(_search_exact_knn, queries, k=k), map(pa.table, batches)
        ):
            yield from matches.to_batches()

    ground_truth = (
        _select_top_k(map_batches(indexed_df, search_batches, _MATCHES_SCHEMA), k)
        .select("query_id", "part")
        .toArrow()
    )
    query_idx = pc.index_in(ground_truth["query_id"], queries["vec_id"]).to_numpy()
    partition_ranks = np.argsort(
        router.ranked_parts(_get_embedding_matrix(queries)), axis=1
    )
    cumulative_recall = np.bincount(
        partition_ranks[query_idx, ground_truth["part"].to_numpy()]
    ).cumsum() / len(ground_truth)
    cutoff_rank = int(np.searchsorted(cumulative_recall, min(target_recall, 1.0)))
    return cutoff_rank + 1, float(cumulative_recall[cutoff_rank])


def _embeddings_to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _get_embedding_matrix(table: pa.Table) -> np.ndarray:
    return _embeddings_to_matrix(table["embedding"].combine_chunks())


def _search_exact_knn(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """Return the exact `k` nearest neighbours of each query among the `stored` rows."""
    query_ids = queries["vec_id"].to_numpy()
    stored_ids = stored["vec_id"].to_numpy()
    batch_results = [(np.arange(0), np.arange(0), np.zeros(0))]
    if len(query_ids) and len(stored_ids):
        query_matrix = _get_embedding_matrix(queries)
        stored_matrix = _get_embedding_matrix(stored)
        batch_size = max(_SCORES_PER_BATCH // len(stored_ids), 1)
        for start in range(0, len(query_matrix), batch_size):
            batch = slice(start, start + batch_size)
            query_idx, stored_idx, scores = _rerank(
                query_matrix[batch], query_ids[batch], stored_matrix, stored_ids, k
            )
            batch_results.append((query_idx + start, stored_idx, scores))
    query_idx, stored_idx, scores = map(np.concatenate, zip(*batch_results))
    nearest = arrays.build_struct_array(
        vec_id=stored_ids[stored_idx],
        score=scores,
        part=stored["part"].to_numpy()[stored_idx],
    )
    nearest_per_query = arrays.build_list_array(len(queries), query_idx, nearest)
    return pa.table({"query_id": query_ids, "nearest": nearest_per_query})


def _rerank(
    query_matrix: np.ndarray,
    query_ids: np.ndarray,
    stored_matrix: np.ndarray,
    stored_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, stored row indices and scores of each query's top `k` matches.

    Matrix multiplication can round the scores of identical vectors differently, which would make
    tie-breaking nondeterministic. It is only used to select candidates, with a tolerance for
    rounding error. The candidates are then rescored using a fixed summation order.
    """
    is_not_self = query_ids[:, None] != stored_ids
    approx_scores = np.where(is_not_self, query_matrix @ stored_matrix.T, -np.inf)
    kth = len(stored_ids) - min(k, len(stored_ids))
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(stored_matrix).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, stored_idx = np.nonzero(
        is_not_self & ~(approx_scores < threshold[:, None])
    )
    scores = sum(
        left[query_idx] * right[stored_idx]
        for left, right in zip(query_matrix.T, stored_matrix.T)
    )
    order = np.lexsort((stored_ids[stored_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], stored_idx[top_k], scores[top_k]
