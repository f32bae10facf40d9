"""Exact top-k search by inner product, with branch and bound over a ball tree per shard.

For a query `q`, scores in a ball with centre `c` and radius `r` are at most `dot(q, c) + |q| * r`. The search visits
the child with the higher bound first, and prunes any node whose bound is below the query's current k-th score.

Shards are searched in rounds: each query searches one shard, then seven more, then 56 more, and so on. Results are
merged after each round, and the k-th score becomes the threshold for the next. Shards prune against it and return
only better results. Queries are partitioned into blocks, so neither side is broadcast or fully loaded into memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.llm.arrays import (
    list_values,
    lengths_to_offsets,
    positions_in_runs,
    run_indices,
)
from skyledger.sources.folders import materialize

_ROUND_GROWTH_FACTOR = 8
_QUERIES_PER_BATCH = 8192
# Widens each bound by more than its rounding error.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_task: int = 65_536,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. Scores are exact bigints if both sides hold integers, and doubles otherwise.
    Shorter vectors, including empty ones, are zero-padded. Duplicate ids keep the lexicographically smallest vector.
    A row is dropped if its id, its vector or a component is null or not finite, or if its inner product with itself
    would overflow. Each task holds about `rows_per_task` rows from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        materialize(_prepare_embeddings(df, score_type)) for df in (queries, candidates)
    )
    num_queries = queries.count()
    spark = queries.sparkSession
    num_shards = max(
        math.ceil(candidates.count() / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, leaf_rows)

    result_schema = f"query_id bigint, vec_id bigint, score {score_type}"
    top_k = spark.createDataFrame([], f"{result_schema}, rank int").limit(0)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    round_start = 0
    while round_start < num_shards:
        round_end = min(max(round_start * _ROUND_GROWTH_FACTOR, 1), num_shards)
        num_blocks = max(
            math.ceil(
                num_queries * (round_end - round_start) / num_shards / rows_per_task
            ),
            1,
        )
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor", "vec_id AS floor_id"
        )
        sharded_queries = (
            queries.withColumnRenamed("vec_id", "query_id")
            .join(thresholds, "query_id", "left")
            .withColumn(
                "step", F.explode(F.sequence(F.lit(round_start), F.lit(round_end - 1)))
            )
            .withColumn(
                "shard",
                (F.pmod(F.xxhash64("query_id"), num_shards) + F.col("step"))
                % num_shards,
            )
            .withColumn("block", F.pmod(F.hash("query_id"), num_blocks))
        )
        sharded_candidates = candidates.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), num_shards)
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        cogrouped = sharded_queries.groupBy("shard", "block").cogroup(
            sharded_candidates.groupBy("shard", "block")
        )
        results = cogrouped.applyInArrow(search, result_schema).unionByName(
            top_k.drop("rank")
        )
        top_k = materialize(
            results.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= k
            )
        )
        round_start = round_end
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_embeddings(df: DataFrame, element_type: str) -> DataFrame:
    # The limit check also drops invalid vectors: a null component makes the sum null, and NaN sorts above any number.
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    limit = float(
        _INT64_INFO.max if element_type == "bigint" else np.finfo(float).max / 8
    ) * (1 - _TOLERANCE)
    valid_rows = df.filter(F.isnotnull("vec_id") & (squared_norm < limit))
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.col("embedding").cast(f"array<{element_type}>")).alias("embedding")
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, leaf_rows: int
) -> pa.Table:
    score_type = queries["floor"].type
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        ).empty_table()
    ]
    if len(queries) and len(shard):
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(table["embedding"])).as_py()
                for table in (queries, shard)
            ),
        )
        tree = BallTreeNode.around(
            _to_matrix(shard["embedding"], dim), shard["vec_id"].to_numpy(), leaf_rows
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(start, _QUERIES_PER_BATCH)
            kth_scores = (
                batch["floor"]
                .fill_null(
                    _INT64_INFO.min + 1 if pa.types.is_integer(score_type) else -np.inf
                )
                .to_numpy()
            )
            kth_ids = batch["floor_id"].fill_null(_INT64_INFO.max).to_numpy()
            search = BallTreeSearch(
                _to_matrix(batch["embedding"], dim),
                batch["query_id"].to_numpy(),
                kth_scores,
                kth_ids,
                k,
            )
            results.append(search.run(tree))
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = list_values(vectors.combine_chunks())
    values = values.to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[run_indices(offsets), positions_in_runs(offsets)] = values
    return matrix


@dataclass(frozen=True)
class BallTreeNode:
    """A ball tree node. Internal nodes have two children in `halves`; leaves have `points` and their `ids`."""

    centre: np.ndarray
    radius: float
    halves: tuple[BallTreeNode, ...] = ()
    points: np.ndarray | None = None
    ids: np.ndarray | None = None

    @classmethod
    def around(
        cls, points: np.ndarray, ids: np.ndarray, leaf_rows: int
    ) -> BallTreeNode:
        """Build a tree by splitting at the median along the axis between two distant points.

        The tree stays balanced even if all points are equal.
        """
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(points) <= leaf_rows:
            return cls(centre, radius, points=points, ids=ids)
        left_pivot = points[distances.argmax()].astype(float)
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        splits = np.array_split(np.argsort(points @ (right_pivot - left_pivot)), 2)
        return cls(
            centre,
            radius,
            tuple(
                cls.around(points[indices], ids[indices], leaf_rows)
                for indices in splits
            ),
        )


class BallTreeSearch:
    """A batched search of one ball tree. Each query's top-k is initialised with `k` copies of its prior k-th result."""

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        k: int,
    ):
        self._vectors = vectors
        self._ids = ids
        self._floors = kth_scores
        self._floor_ids = kth_ids
        self._floats = vectors.astype(float)
        self._lengths = np.linalg.norm(self._floats, axis=1)
        self._best_scores = np.repeat(kth_scores[:, None], k, axis=1)
        self._best_ids = np.repeat(kth_ids[:, None], k, axis=1)
        self.scores_computed = 0

    def run(self, tree: BallTreeNode) -> pa.Table:
        all_queries = np.arange(len(self._ids))
        self._visit(tree, all_queries, self._bounds(tree, all_queries))
        is_new = (self._best_scores != self._floors[:, None]) | (
            self._best_ids != self._floor_ids[:, None]
        )
        query_ids = np.repeat(self._ids, is_new.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._best_ids[is_new],
                "score": self._best_scores[is_new],
            }
        )

    def _bounds(self, node: BallTreeNode, queries: np.ndarray) -> np.ndarray:
        return (
            self._floats[queries] @ node.centre + self._lengths[queries] * node.radius
        )

    def _visit(
        self, node: BallTreeNode, queries: np.ndarray, bounds: np.ndarray
    ) -> None:
        queries = queries[bounds >= self._best_scores[queries, -1]]
        if not len(queries):
            return
        if not node.halves:
            self._scan(node, queries)
            return
        left, right = node.halves
        left_bounds = self._bounds(left, queries)
        right_bounds = self._bounds(right, queries)
        left_first = left_bounds >= right_bounds
        self._visit(left, queries[left_first], left_bounds[left_first])
        self._visit(right, queries, right_bounds)
        self._visit(left, queries[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: BallTreeNode, queries: np.ndarray) -> None:
        # Matrix multiplication is much faster on doubles than on integers, and is exact below 2**53.
        if (
            self._lengths[queries].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < 2**52
        ):
            scores = (self._floats[queries] @ leaf.points.T.astype(float)).astype(
                leaf.points.dtype
            )
        else:
            scores = self._vectors[queries] @ leaf.points.T
        self.scores_computed += scores.size
        kth_scores = self._best_scores[queries, -1:]
        kth_ids = self._best_ids[queries, -1:]
        is_better = (
            (scores > kth_scores) | ((scores == kth_scores) & (leaf.ids < kth_ids))
        ) & (leaf.ids != self._ids[queries, None])
        rows, columns = np.nonzero(is_better)
        updated_queries, match_counts = np.unique(queries[rows], return_counts=True)

        k = self._best_ids.shape[1]
        query_indices = np.concatenate([np.repeat(updated_queries, k), queries[rows]])
        scores = np.concatenate(
            [self._best_scores[updated_queries].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate(
            [self._best_ids[updated_queries].ravel(), leaf.ids[columns]]
        )
        top_indices = np.lexsort((ids, -scores, query_indices))[
            lengths_to_offsets(match_counts + k)[:-1, None] + np.arange(k)
        ]
        self._best_scores[updated_queries], self._best_ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
