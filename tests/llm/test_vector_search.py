"""Tests that k-d tree search matches brute force and prunes comparisons where the data allows."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from clickmill.llm import vector_search
from clickmill.llm.kd_tree import NO_SCORE, search
from clickmill.llm.vector_search import ShardingConfig, quantize, top_inner_products
from clickmill.sources.tables import create_local_df
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_knn(rows: list, queries: list, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return expected


def test_matches_brute_force_across_shards_and_blocks_with_ties_and_skew(spark):
    points = np.random.default_rng(0).integers(-3, 4, (600, 5))
    points[::3] = 3
    rows = list(enumerate(points.tolist()))
    sharding = ShardingConfig(shard_vectors=100, leaf_vectors=4, block_queries=30)
    result_df = top_inner_products(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[::7]),
        5,
        sharding=sharding,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, rows[::7], 5)


def test_queries_skip_most_shards_of_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    routed_counts = []
    original_meet = vector_search._ShardedVectors.meet
    centres = rng.normal(size=(32, 12))
    points = (1000 * centres / np.linalg.norm(centres, axis=1, keepdims=True)).repeat(
        60, axis=0
    )
    rows = list(
        enumerate((points + rng.normal(0, 20, points.shape)).astype(int).tolist())
    )

    def meet_spy(index, routed_df, block_queries):
        routed_counts.append(routed_df.count())
        return original_meet(index, routed_df, block_queries)

    monkeypatch.setattr(vector_search._ShardedVectors, "meet", meet_spy)
    monkeypatch.setattr(vector_search, "_OUTLINES_PER_TASK", 20)
    queries = rows[::32]
    sharding = ShardingConfig(shard_vectors=60)
    result_df = top_inner_products(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, queries),
        5,
        sharding=sharding,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, queries, 5)
    assert routed_counts[0] == len(queries) and routed_counts[1] < 0.3 * 32 * len(
        queries
    )


def test_handles_null_duplicate_and_variable_length_vectors(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 3, 1]),
        (3, [-1]),
        (4, []),
        (5, [1, 1, 9]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [5, 5])]
    vectors_df = make_vectors_df(spark, [*valid_rows, valid_rows[2], *invalid_rows])
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_knn([*valid_rows, valid_rows[2]], valid_rows, 9)


def test_large_vectors_are_searched_and_overflow_raises_only_in_top_k(spark):
    rows = [
        (1, [256, 0]),
        (2, [256 * 10**7, 0]),
        (3, [-(2**62), 2**62]),
        (4, [2, 1]),
        (5, [2**50 + 1, -(2**62)]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    query_df = make_vectors_df(spark, rows[:1])
    assert collect_sorted_rows(
        top_inner_products(vectors_df, query_df, 3)
    ) == brute_force_knn(rows, rows[:1], 3)
    with pytest.raises(PySparkException, match="score of 3 for query 1 does not fit"):
        top_inner_products(
            vectors_df, query_df, 4, sharding=ShardingConfig(leaf_vectors=1)
        ).collect()


def test_empty_input_returns_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        collect_sorted_rows(top_inner_products(empty_df, non_empty_df, 3))
        == collect_sorted_rows(top_inner_products(non_empty_df, empty_df, 3))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_local_df(
        spark, [([0.999, -0.001, float("nan"), float("-inf"), None],)], "x array<float>"
    )
    assert df.select(quantize(col("x"), 256)).first()[0] == [255, -1, None, None, None]


@pytest.mark.parametrize("width", [0, 3, 64, 1024, 4096])
@pytest.mark.parametrize(
    ("vector_cnt", "query_cnt"),
    [(0, 0), (100_000, 2000), (3_000_000, 60_000), (10**9, 10**7)],
)
def test_task_size_is_bounded_and_queries_are_replicated_no_more_than_vectors(
    vector_cnt, query_cnt, width
):
    shard_cnt, block_cnt = ShardingConfig().shards_and_blocks(
        vector_cnt, query_cnt, width
    )
    assert (
        max(vector_cnt / shard_cnt, query_cnt / block_cnt) * width
        <= ShardingConfig().max_components
    )
    assert query_cnt * (shard_cnt - 1) <= 1.001 * vector_cnt * block_cnt


def test_query_ids_and_min_scores_stay_aligned_across_traversal_batches():
    points = np.random.default_rng(2).integers(-9, 10, (5000, 4))
    ids = np.arange(5000)
    scores = points @ points[:300].T
    scores[ids[:300], ids[:300]] = -(10**6)
    expected_ids = np.argsort(-scores, kind="stable")[::-1, :3]
    min_scores = np.take_along_axis(scores[::-1], expected_ids, 1)[:, -1]
    assert (
        search(points[:300], ids[:300], points[::-1], ids[::-1], min_scores, 3, 8).ids
        == expected_ids
    ).all()


def test_bounding_boxes_and_min_scores_prune_most_comparisons():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (20_000, 3))
    queries = rng.integers(-1000, 1000, (50, 3))
    result = search(
        points, np.arange(len(points)), queries, None, np.full(50, NO_SCORE), 5, 16
    )
    assert (result.scores == -np.sort(-queries @ points.T)[:, :5]).all()
    assert result.comparisons < 0.1 * len(points) * len(queries)
    bounded_result = search(
        points, np.arange(len(points)), queries, None, result.scores[:, -1], 5, 16
    )
    assert (
        bounded_result.ids == result.ids
    ).all() and bounded_result.comparisons < result.comparisons
