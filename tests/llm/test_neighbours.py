import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from squadlake.llm import neighbours, projection_forest, queries
from squadlake.llm.projection_forest import Forest
from squadlake.workspace import materialize_with_size
from tests.llm.support import with_passthrough_columns, make_df, read_parquet_records
from tests.support.comparing import to_sorted_tuples

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidate_ids = (
            i
            for i in vectors
            if i != query_id and len(vectors[i]) == len(vectors[query_id])
        )
        top_k = sorted(
            (-np.dot(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )[:k]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_nearest_vectors_reaches_90_percent_recall_with_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_records(sample_dir, "embeddings")
    }
    expected = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = to_sorted_tuples(queries.nearest_vectors(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[query_id], vectors[i]) for query_id, _, i, _ in actual],
        abs=1e-12,
    )


def test_maintains_recall_with_multiple_shards_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors_df = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = neighbours.build_index(
        vectors_df, n_trees=8, leaf_size=16, shard_bytes=1000 * 24 * 8
    )
    queries_df = vectors_df.where("vec_id % 10 = 0")
    exact_df = neighbours.search_exact(index, queries_df, 10, block_bytes=200 * 24 * 8)
    assert index.forests.count() == 3
    assert (
        neighbours.compute_recall(
            neighbours.search(index, queries_df, 10, block_bytes=200 * 24 * 8), exact_df
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("n_queries", "n_shards", "n_blocks"), [(100, 1, 1), (3000, 2, 3), (150_000, 94, 5)]
)
def test_block_count_limits_forest_replication_in_large_searches(
    spark, n_queries, n_shards, n_blocks
):
    queries_df = spark.range(n_queries).selectExpr("64L AS dimensions")
    shards = materialize_with_size(
        spark.range(1).selectExpr("64L AS dimensions", f"{n_shards}L AS n_parts")
    )
    assert to_sorted_tuples(
        neighbours._n_blocks(queries_df, shards, 16 << 20).rows
    ) == [(64, n_blocks)]


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((100, 32))
    points = np.repeat(centroids, 60, axis=0) + 0.2 * rng.standard_normal((6000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(np.arange(6000), points, 16, 32, rng)
    n_leaves = forest.leaves_for_recall(points[::97], 10, 0.96)
    n_hits = 0
    for query in points[7::60]:
        candidates = forest.candidates(query, n_leaves, 10)
        assert len(candidates) < 300
        n_hits += np.isin(
            forest.rerank(query, -1, candidates, 10)[0],
            np.argsort(points @ query)[-10:],
        ).sum()
    assert n_hits >= 900


def test_leaves_are_ordered_by_cumulative_margin_penalty():
    rng = np.random.default_rng(3)
    forest = Forest.grow(np.arange(64), rng.standard_normal((64, 8)), 3, 4, rng)
    query = np.eye(8)[0]
    margins = forest.normals @ query - forest.offsets

    def compute_penalty(tree: int, node: int) -> float:
        if node == 1:
            return 0.0
        margin = margins[tree, node // 2]
        return compute_penalty(tree, node // 2) + max(
            -margin if node % 2 else margin, 0.0
        )

    expected = sorted(
        (compute_penalty(tree, 16 + leaf), tree, leaf)
        for tree, leaf in np.ndindex(3, 16)
    )
    assert [leaf.tolist() for leaf in forest.leaves(query)] == [
        forest.members[tree, 4 * leaf : 4 * leaf + 4].tolist()
        for _, tree, leaf in expected
    ]


@pytest.mark.parametrize("k", [1, 3, 7, 20])
def test_k_smallest_indices_match_stable_argsort(k):
    values = np.array([2.0, np.nan, 0.0, 2.0, -np.inf, -0.0, np.nan, 0.0])
    assert list(projection_forest._find_k_smallest_indices(values, k)) == list(
        np.argsort(values, kind="stable")[:k]
    )


@pytest.mark.parametrize(
    ("dimensions", "n_leaves"), [(1, 40), (24, 1), (24, 40), (100, 40)]
)
def test_batch_rerank_matches_per_query_rerank(dimensions, n_leaves):
    rng = np.random.default_rng(4)
    # Multiples of 0.1 make many scores tie or differ only by rounding. Each vector appears twice.
    vectors = np.repeat(rng.integers(1, 4, (300, dimensions)) / 10, 2, axis=0)
    ids = np.arange(len(vectors))
    forest = Forest.grow(ids, vectors, 4, 16, rng)
    get_candidates = partial(forest.candidates, n_leaves=n_leaves, n_points=6)
    expected = [
        forest.rerank(vectors[query_id], query_id, get_candidates(vectors[query_id]), 5)
        for query_id in ids[::7]
    ]
    assert np.array_equal(
        list(forest.rerank_all(vectors[::7], ids[::7], get_candidates, 5)), expected
    )


def test_reranks_overlapping_candidates_without_copying_points():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((4000, 64))
    ids = np.arange(4000)
    forest = Forest.grow(ids, vectors, 1, 1000, rng)
    tracemalloc.start()
    try:
        results = list(forest.rerank_all(vectors[:100], ids[:100], lambda _: ids, 5))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(results) == 100
    assert peak_bytes < 0.75 * forest.points.nbytes


def test_handles_invalid_vectors_ties_and_many_duplicates(spark, at_any_size):
    valid_vectors = {i: [2.0, 1.0] for i in range(10, 70)} | {
        1: [1.0, 0.0],
        2: [-1.0, 0.0],
        3: [0.0, 9.0],
    }
    valid_vectors |= {4: [1.0, 2.0, 3.0], 5: [1.0, 0.0, 0.0], 6: [4.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [5.0, 5.0]),
        (1, [1.0, 0.0]),
        (1, [7.0, 7.0]),
    ]
    vectors_df = with_passthrough_columns(make_df(spark, rows, VECTORS_SCHEMA))
    index = neighbours.build_index(vectors_df, n_trees=2, leaf_size=2, shard_bytes=400)
    assert to_sorted_tuples(
        neighbours.search(index, vectors_df, 3, recall=1)
    ) == brute_force(valid_vectors, valid_vectors, 3)


def test_empty_index_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    queries_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        neighbours.search(neighbours.build_index(empty_df), queries_df, 3).collect()
        == []
    )
