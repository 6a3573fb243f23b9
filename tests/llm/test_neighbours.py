from collections import defaultdict

import numpy as np
import pytest

from bargain_radar.llm import learned_partitions, neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, part string"


def table(spark, vectors, ids=None):
    rows = zip(range(len(vectors)) if ids is None else ids, vectors)
    return spark.createDataFrame([(*row, "clash") for row in rows], VECTOR_SCHEMA)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(25, 16))[rng.integers(25, size=count)] + rng.normal(
        0, 0.5, (count, 16)
    )


def test_partitions_are_balanced_with_low_edge_cut():
    points = learned_partitions.l2_normalize(make_clustered_vectors(2000))
    graph = learned_partitions.build_knn_graph(points)
    partition_ids = learned_partitions.partition_graph(points, graph, 10)
    assert np.bincount(partition_ids).max() <= 210
    assert np.mean(partition_ids[graph[:, 1:]] != partition_ids[:, None]) < 0.15


@pytest.mark.parametrize("cell_rows", [20_000, 40])
def test_recall_when_one_third_of_vectors_are_duplicates(spark, cell_rows):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors.tolist())
    index = neighbours.build_index(vectors_df, sample_rows=1000)
    assert index.part_sizes.sum() == 3000
    assert index.probes <= len(index.part_sizes) / 2

    results = defaultdict(list)
    for row in sorted(
        neighbours.search(
            index, vectors_df.filter("vec_id % 20 = 0"), 20, cell_rows
        ).collect()
    ):
        results[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(results[row.query_id])
        assert row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]
    hits = 0
    for query_id in range(0, 3000, 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ground_truth = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:20]
        assert (
            results[query_id] == sorted(results[query_id])
            and len(results[query_id]) == 20
        )
        hits += len(set(ground_truth) & set(results[query_id]))
    assert hits >= 0.9 * 20 * 150


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [2.0, 1.0],
        [2.0, 5.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
        [9.0, 9.0],
    ]
    vectors_df = table(
        spark, valid_vectors + invalid_vectors, [0, 1, 2, 3, 3, None, *range(10, 17)]
    )
    results = sorted(
        map(
            tuple,
            neighbours.search(neighbours.build_index(vectors_df), vectors_df).collect(),
        )
    )
    assert len(results) == 12
    assert results[:3] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, vectors):
    vectors_df = table(spark, vectors)
    assert (
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).count() == 0
    )
