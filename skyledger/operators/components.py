"""Connected components by iterative local contraction.

Each task computes local components from the edges in its partition. Local components that share a node
form a smaller graph, which is the input to the next iteration. Representatives are chosen by a hash that is
reseeded each iteration, so even a long chain shrinks by a constant factor per iteration.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import join_lookup
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

_EDGES_PER_BATCH = 2_000_000

register_module_by_value(__name__)


def connected_components(
    edges: DataFrame, edges_at_once: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Label each bigint `node` in the edges (`a`, `b`) with its `component`, the ID of a representative node."""
    levels = []
    while True:
        seed = F.lit(len(levels))
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        ranked = symmetric_edges.hint("rebalance", "a").select(
            "a",
            "b",
            F.xxhash64("a", seed).alias("rank_a"),
            F.xxhash64("b", seed).alias("rank_b"),
        )
        local_components = ranked.mapInArrow(
            partial(_find_local_components, limit=edges_at_once),
            "node bigint, piece bigint",
        )
        # A node is in at most one local component per edge batch, so the set is bounded by the task count.
        memberships = materialize(
            local_components.groupBy("node").agg(
                F.min_by("piece", F.xxhash64("piece", seed)).alias("component"),
                F.collect_set("piece").alias("pieces"),
            )
        )
        levels.append(memberships.select("node", "component"))
        boundary_nodes = memberships.filter(F.size("pieces") > 1)
        if boundary_nodes.isEmpty():
            break
        edges = (
            boundary_nodes.selectExpr("component AS a", "explode(pieces) AS b")
            .filter("a != b")
            .distinct()
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        labels = join_lookup(
            level_labels, label_mapping, ["component"], ["node"], "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return labels


def spanning_edges(
    edges: DataFrame, edges_at_once: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Reduce each batch of edges (`a`, `b`) to at most one per node, preserving connectivity without a shuffle."""
    ranked = edges.select(
        "a", "b", F.col("a").alias("rank_a"), F.col("b").alias("rank_b")
    )
    local_components = ranked.mapInArrow(
        partial(_find_local_components, limit=edges_at_once),
        "node bigint, piece bigint",
    )
    return local_components.filter("node != piece").selectExpr(
        "node AS a", "piece AS b"
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the trees containing `a[i]` and `b[i]` under their lowest node, using hooking and pointer jumping."""
    roots = roots.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= limit:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked member of its local component (`piece`)."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.split(np.argsort(rank_order)[inverse_indices], 2)
    return pa.record_batch(
        {"node": nodes, "piece": nodes[merge_roots(np.arange(len(nodes)), a, b)]}
    )
