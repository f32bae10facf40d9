import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.top_k import BallTreeNode, BallTreeSearch, top_k_inner_products
from tests.llm.support import sort_rows, table, collect_sorted_tuples

COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows, element_type="bigint"):
    conflicting_columns = dict.fromkeys(
        ["shard", "block", "floor", "score", "query_id"], F.lit("extra")
    )
    return table(
        spark, f"vec_id bigint, embedding array<{element_type}>", rows
    ).withColumns(conflicting_columns)


def brute_force_top_k(queries, candidates, k):
    matches = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sort_rows(matches)


def test_matches_brute_force_with_many_shards_blocks_and_ties(strained_spark):
    points = np.random.default_rng(0).integers(-4, 5, (600, 3))
    points[::3] = [4, 4, 4]
    rows = list(enumerate(points.tolist(), -300))
    vectors_df = make_vectors_df(strained_spark, rows)
    top_k_df = top_k_inner_products(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        7,
        rows_per_task=50,
        leaf_rows=4,
    )
    assert collect_sorted_tuples(top_k_df, *COLUMNS) == brute_force_top_k(
        rows[::4], rows, 7
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(vec_id, [2**31, vec_id % 5, 1]) for vec_id in range(30)]
    top_k_df = top_k_inner_products(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, [*rows, (99, [2**40, 0, 0])]),
        8,
        leaf_rows=2,
    )
    assert collect_sorted_tuples(top_k_df, *COLUMNS) == brute_force_top_k(rows, rows, 8)


def test_handles_invalid_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1.5, -2.0]), (2, [0.5]), (3, []), (4, [-1.0, 1.0, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (2, [0.5]),
        (2, [7.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, "float")
    assert sorted(
        collect_sorted_tuples(
            top_k_inner_products(vectors_df, vectors_df, 10), *COLUMNS
        )
    ) == sorted(brute_force_top_k(valid_rows, valid_rows, 10))


def test_bounds_and_shared_score_threshold_prune_most_candidates():
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 8)).repeat(100, axis=0) + rng.normal(size=(4000, 8)) / 50
    )
    tree = BallTreeNode.around(points, np.arange(4000), 16)
    queries = rng.normal(size=(50, 8))
    sentinel_ids = np.full(50, -1)
    scores = np.sort(queries @ points.T)

    baseline_search = BallTreeSearch(
        queries, sentinel_ids, np.full(50, -np.inf), sentinel_ids, 5
    )
    assert baseline_search.run(tree)["score"].to_pylist() == pytest.approx(
        scores[:, :-6:-1].ravel()
    )
    assert baseline_search.scores_computed < scores.size / 5

    thresholded_search = BallTreeSearch(
        queries, sentinel_ids, scores[:, -1] + 3, sentinel_ids, 5
    )
    assert len(thresholded_search.run(tree)) == 0
    assert thresholded_search.scores_computed < baseline_search.scores_computed / 2
