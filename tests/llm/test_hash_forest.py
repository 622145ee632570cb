"""Tests for LSH forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm.hash_forest import (
    LSHForest,
    Tiling,
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tests.rows import collect_sorted_tuples


def embeddings(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def generate_point_cloud(kind: str, n_rows: int = 2000) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.standard_normal((n_rows, 24))
    if kind == "clusters":
        points = (
            0.2 * points + rng.standard_normal((40, 24))[rng.integers(40, size=n_rows)]
        )
    if kind == "uneven lengths":
        points *= rng.lognormal(size=(n_rows, 1))
    if kind == "copies":
        points[::3] = points[0]
    return points.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("kind", ["noise", "clusters", "uneven lengths", "copies"])
def test_recall_and_scores_against_brute_force(spark, kind):
    points = generate_point_cloud(kind)
    vectors = embeddings(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours = collect_sorted_tuples(
        nearest_neighbours(vectors, queries, 10, tiling=Tiling(700, 40))
    )
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 2000, 20) for rank in range(1, 11)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))

    hits = 0
    for query_id, _, neighbour_id, score in neighbours:
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        assert score == pytest.approx(scores[neighbour_id], rel=1e-12)
        hits += neighbour_id in np.argsort(-scores, kind="stable")[:10]
    assert hits / len(neighbours) >= 0.9


def test_search_scans_few_candidates_on_clustered_data():
    points = generate_point_cloud("clusters", 20_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = LSHForest(points, trees=32, seed=0)
    keys = forest.hash_queries(points[:20])
    candidate_counts = [
        len(forest.search(points[i], keys[i], i, 10, 0.95)[0]) for i in range(20)
    ]
    assert max(candidate_counts) < len(points) / 20


def test_search_stops_early_at_target_recall():
    points = generate_point_cloud("noise", 20_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = LSHForest(points, trees=64, seed=0)
    (keys,) = forest.hash_queries(points[:1])
    candidate_counts = [
        len(forest.search(points[0], keys, 0, 10, recall)[0])
        for recall in (0.9, 0.93, 0.95)
    ]
    assert candidate_counts[0] < candidate_counts[1] < candidate_counts[2]


def test_ranks_scores_indistinguishable_in_float32(spark):
    rows = [(vec_id, [1, vec_id * 2.0**-40]) for vec_id in range(1, 200)]
    result_df = nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, [(0, [1, 1])]), 3
    )
    assert collect_sorted_tuples(result_df) == [
        (0, rank, 200 - rank, 1 + (200 - rank) / 2**40) for rank in (1, 2, 3)
    ]


def test_replicates_shards_only_for_memory_limits_or_idle_cores():
    assert Tiling().cut(60_000, 3000, cores=1000) == (1, 3)
    assert Tiling().cut(600_000, 30_000, cores=8) == (10, 1)
    assert Tiling().cut(6_000_000, 300_000, cores=8) == (92, 10)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [2, 5]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    vectors = embeddings(
        spark, [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    )
    vectors = vectors.selectExpr("*", "'x' AS shard", "'y' AS score", "'z' AS query_id")
    queries = vectors.filter("vec_id NOT IN (2, 3, 4)")
    approx_df = nearest_neighbours(vectors, queries)
    exact_df = exact_neighbours(vectors, queries)
    assert (
        collect_sorted_tuples(approx_df)
        == collect_sorted_tuples(exact_df)
        == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )
    assert measure_recall(approx_df.filter("rank < 3"), exact_df) == pytest.approx(
        2 / 3
    )


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1, 2])])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(vectors, queries).isEmpty()
