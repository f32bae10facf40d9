"""Fixed-radius spatial operators: neighbourhood sums and medians, and single-linkage clustering."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.functions.frames import union_all
from skyledger.functions.geo import chord_km, arc_to_chord, site_to_cartesian
from skyledger.operators.cell_tree import CellTree
from skyledger.operators.components import connected_components, spanning_edges
from skyledger.operators.grid import (
    max_distance_to_box,
    join_within_radius,
    min_distance_to_box,
    containing_cube,
    explode_to_nearby_cubes,
)
from skyledger.operators.skew import fits_broadcast, join_lookup, repartition_by_size
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

_CELLS_PER_RADIUS = 8
_SITES_PER_BLOCK = 128
# Cells with more points than this are considered dense and are not compared pairwise.
_MAX_PAIRWISE_POINTS = 16
# Histogram bucket widths for successive passes of the median search. The last is below rounding error.
_BUCKET_WIDTHS = [16.0**-exponent for exponent in range(-1, 12)]


class Neighbourhoods:
    """A precomputed index of the sites within a radius of each site, built without enumerating every pair.

    A cell entirely within a site's radius is stored as a single link, regardless of how many sites it contains.
    A cell that crosses the boundary is expanded and its children are tested in turn. The number of links per
    site therefore scales with the circumference, or roughly the square root of its neighbour count.
    """

    def __init__(self, sites: DataFrame, radius_km: float):
        chord_radius = arc_to_chord(radius_km)
        side = chord_radius / _CELLS_PER_RADIUS
        points = (
            sites.select(*SITE_KEY).distinct().withColumn("point", site_to_cartesian())
        )
        # Sort for spatial locality so that sites in the same block share most of their cells.
        tree = CellTree(
            points.orderBy(*[containing_cube(side * scale) for scale in (256, 16, 1)]),
            side,
        )
        members = tree.members.withColumn(
            "block", floor_div("ordinal", _SITES_PER_BLOCK)
        )
        intersects = min_distance_to_box("point", "point", "near.box") <= chord_radius
        is_contained = max_distance_to_box("point", "near.box") <= chord_radius

        links = []
        frontier = join_within_radius(
            members.select(*SITE_KEY, "block", "point"),
            tree.roots(),
            chord_radius + 2 * side,
        ).filter(intersects)
        for remaining_levels in range(tree.height - 1, 0, -1):
            if remaining_levels > 1:
                frontier = materialize(frontier)
            links.append(frontier.filter(is_contained))
            frontier = tree.descend(
                frontier.filter(~is_contained), "near", list(SITE_KEY)
            ).filter(intersects)
        self._members = members.select(*SITE_KEY, "block", "path")
        self._height = tree.height
        self._links = materialize(
            union_all(
                level.select(*SITE_KEY, "block", "near.cell")
                for level in [*links, frontier]
            )
        )

    def totals(
        self, df: DataFrame, on: Sequence[str], values: Mapping[str, Column]
    ) -> DataFrame:
        """Sum `values` over each site's neighbourhood, including the site itself, grouped by site and `on`.

        For small inputs, the per-cell sums are broadcast, so the links are scanned without a shuffle.
        Otherwise each cell's sums are shuffled once per block of nearby sites that needs them. Each task then
        aggregates only its own blocks, and the partition count scales with the input size.
        """
        sum_exprs = [F.sum(name).alias(name) for name in values]

        def sum_by_cell(member_rows: DataFrame) -> DataFrame:
            exploded = member_rows.withColumns(dict(values)).withColumn(
                "cell", F.explode("path")
            )
            return exploded.groupBy("cell", *on).agg(*sum_exprs)

        member_rows = df.join(self._members, list(SITE_KEY))
        if fits_broadcast(df, copies=self._height * len(values)):
            return (
                self._links.join(F.broadcast(sum_by_cell(member_rows)), "cell")
                .groupBy(*SITE_KEY, *on)
                .agg(*sum_exprs)
            )

        partition_keys = ["block", *on]
        value_count = df.count() * (len(SITE_KEY) + len(on) + len(values))
        cell_sums = sum_by_cell(
            repartition_by_size(member_rows, partition_keys, value_count)
        )
        block_links = self._links.groupBy("block", "cell").agg(
            F.collect_list(F.struct(*SITE_KEY)).alias("centres")
        )
        joined = repartition_by_size(
            join_lookup(block_links, cell_sums, ["cell"], ["block"]),
            partition_keys,
            value_count,
        )
        return (
            joined.select(*partition_keys, *values, F.inline("centres"))
            .groupBy(*SITE_KEY, *partition_keys)
            .agg(*sum_exprs)
            .drop("block")
        )

    def pairs(self, centres: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Join each centre to its neighbours' rows that match its `on` keys, returned in the `near` struct.

        The centre's own site is excluded. Intended for centres with few neighbours.
        """
        candidates = self._in_cells(df).select(
            "cell", *on, F.struct(*df.drop(*on).columns).alias("near")
        )
        joined = centres.join(self._links.drop("block"), list(SITE_KEY)).join(
            candidates, ["cell", *on]
        )
        return joined.filter(
            "latitude != near.latitude OR longitude != near.longitude"
        ).drop("cell")

    def medians(
        self, centres: DataFrame, df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Add the `median` of `value` over the other sites in each centre's neighbourhood, without enumerating them.

        `df` must have one `value` per site and `on`. `centres` is a subset of those rows with a `neighbours`
        count. Per-cell histograms locate the bucket containing each middle rank, and that bucket is subdivided
        until all its values are equal.
        """
        middle_ranks = F.expr("array((neighbours + 1) div 2, neighbours div 2 + 1)")
        queries = centres.select(
            "*",
            F.posexplode(middle_ranks).alias("side", "rank"),
            F.expr("0L AS bucket"),
        )
        query_keys = [*centres.columns, "side"]
        candidates = self._in_cells(df).selectExpr("cell", *on, "value", "0L AS bucket")
        bucket_aggs = [
            F.sum("count").alias("count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        ]
        results = []
        for width in _BUCKET_WIDTHS:
            target_buckets = materialize(queries.select(*on, "bucket").distinct())
            candidates = materialize(
                join_lookup(
                    candidates,
                    target_buckets,
                    [*on, "bucket"],
                    ["cell", "value"],
                    "left_semi",
                )
            )
            sub_bucket = F.floor(F.col("value") / width)
            histogram = candidates.withColumns(
                {"count": F.lit(1), "low": F.col("value"), "high": F.col("value")}
            )
            histogram = materialize(
                histogram.groupBy("cell", *on, "bucket", sub_bucket.alias("finer")).agg(
                    *bucket_aggs
                )
            )
            preceding_count = F.sum("count").over(
                Window.partitionBy(*query_keys).orderBy("finer")
            ) - F.col("count")
            refined = materialize(
                join_lookup(
                    queries.join(self._links, list(SITE_KEY)),
                    histogram,
                    ["cell", *on, "bucket"],
                    SITE_KEY,
                )
                .groupBy(*query_keys, "rank", "finer")
                .agg(*bucket_aggs)
                .withColumn(
                    "count", F.col("count") - (F.col("finer") == sub_bucket).cast("int")
                )
                .withColumns(
                    {"rank": F.col("rank") - preceding_count, "bucket": F.col("finer")}
                )
                .filter("rank BETWEEN 1 AND count")
            )
            has_converged = (F.col("low") == F.col("high")) | (
                width == _BUCKET_WIDTHS[-1]
            )
            results.append(refined.filter(has_converged))
            queries = refined.filter(~has_converged).select(
                *query_keys, "rank", "bucket"
            )
            if queries.isEmpty():
                break
            candidates = candidates.withColumn("bucket", sub_bucket)
        return (
            union_all(results)
            .groupBy(*centres.columns)
            .agg(F.avg("low").alias("median"))
        )

    def _in_cells(self, df: DataFrame) -> DataFrame:
        return df.join(self._members.drop("block"), list(SITE_KEY)).withColumn(
            "cell", F.explode("path")
        )


def cluster_by_distance(
    points: DataFrame, id_column: str, radius_km: float, step: str | None = None
) -> DataFrame:
    """Add a cluster ID, `group`, shared by all points transitively connected by edges of at most `radius_km`.

    If the integer column `step` is given, edges only join points with equal or consecutive steps. Cells are small
    enough that all their points are connected, so the graph has one node per cell and step. A dense cell thus
    becomes a single node with few edges, however many point pairs it contains. Only dense cells and nearby
    points are searched with a `CellTree`. Other points have few neighbours and need only a single radius join.
    """
    chord_radius = arc_to_chord(radius_km)
    side = chord_radius / math.sqrt(3)
    step_offsets = [0, 1] if step else [0]
    step_expr = (F.col(step) if step else F.lit(0)).alias("step")
    numbered = materialize(
        points.withColumn("ordinal", F.monotonically_increasing_id())
    )
    indexed = numbered.withColumn("point", site_to_cartesian()).withColumn(
        "cell", F.struct(containing_cube(side), step_expr)
    )
    nodes = indexed.groupBy("cell").agg(
        F.min("ordinal").alias("node"),
        (F.count("*") > _MAX_PAIRWISE_POINTS).alias("in_crowd"),
    )
    members = materialize(
        join_lookup(indexed, nodes, ["cell"], ["ordinal"]).select(
            *points.columns, "node", "in_crowd"
        )
    )

    node_points = members.select(
        "node", "in_crowd", step_expr, site_to_cartesian().alias("point")
    )
    edges = _build_point_edges(
        node_points.filter("NOT in_crowd").drop("in_crowd"), chord_radius, step_offsets
    )
    if not members.filter("in_crowd").isEmpty():
        edges = edges.unionByName(
            _build_dense_edges(node_points, chord_radius, side, step_offsets)
        )
    clustered = join_lookup(
        members, connected_components(edges), ["node"], [id_column], "left"
    )
    return clustered.select(
        *points.columns, F.coalesce("component", "node").alias("group")
    )


def _build_point_edges(
    points: DataFrame, radius: float, step_offsets: list[int]
) -> DataFrame:
    """Connect nodes with points within `radius` of each other, reducing to spanning edges (`a`, `b`) pre-shuffle."""
    shifted = _explode_step_offsets(
        points.withColumn("own_step", F.col("step")), step_offsets
    )
    pairs = join_within_radius(points, shifted, radius, ["step"], widening=2).filter(
        "near.own_step < step OR node < near.node"
    )
    return spanning_edges(pairs.selectExpr("node AS a", "near.node AS b"))


def _build_dense_edges(
    points: DataFrame, radius: float, side: float, step_offsets: list[int]
) -> DataFrame:
    """Build edges (`a`, `b`) between nodes, including every edge incident to a dense (`in_crowd`) node."""
    cubes = (
        explode_to_nearby_cubes(points.filter("in_crowd"), radius, radius)
        .select("cube", "step")
        .distinct()
    )
    search_cubes = materialize(
        _explode_step_offsets(
            cubes, range(-max(step_offsets), max(step_offsets) + 1)
        ).distinct()
    )
    candidates = join_lookup(
        points.withColumn("cube", containing_cube(radius)),
        search_cubes,
        ["cube", "step"],
        ["point"],
        "left_semi",
    )
    tree = CellTree(candidates.select("node", "step", "point"), side, "step")
    edges = _build_cell_edges(tree, radius, step_offsets)
    for endpoint in ("a", "b"):
        nodes = tree.members.select(F.col("ordinal").alias(endpoint), "node")
        edges = (
            edges.join(nodes, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return edges


def _explode_step_offsets(df: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Explode each row into one row per offset, adding the offset to `step`."""
    return df.withColumn(
        "step", F.explode(F.array(*[F.col("step") + offset for offset in offsets]))
    )


def _build_cell_edges(
    tree: CellTree, radius: float, step_offsets: list[int]
) -> DataFrame:
    """Build edges (`a`, `b`) between root cells that have at least one pair of points within `radius`.

    Bounding boxes prune most non-matching cell pairs, and representative points confirm most matches. Unresolved
    pairs are expanded into their children, stopping as soon as any descendant pair matches.
    """
    cells = tree.roots().withColumn("step", F.col("cell.step"))
    shifted = _explode_step_offsets(cells, step_offsets)
    # A cell's representative is within `radius` of all its points, so search three times the radius.
    pairs = (
        join_within_radius(cells, shifted, 3 * radius, ["step"])
        .filter("near.cell.step < step OR ordinal < near.ordinal")
        .selectExpr(
            "ordinal AS a",
            "near.ordinal AS b",
            "struct(cell, box, point) AS own",
            "near",
        )
    )
    is_candidate = (
        min_distance_to_box("own.box.low", "own.box.high", "near.box") <= radius
    )
    is_match = chord_km("own.point", "near.point") <= radius

    edges = []
    for _ in range(tree.height):
        candidates = pairs.filter(is_candidate).withColumn("is_sure", is_match)
        pairs = materialize(
            candidates.selectExpr(
                "a", "b", "struct(own.cell) own", "struct(near.cell) near", "is_sure"
            )
        )
        edges.append(pairs.filter("is_sure").select("a", "b").distinct())
        unresolved = pairs.filter("NOT is_sure").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        pairs = tree.descend(
            tree.descend(unresolved, "own", ["a", "b", "near"]),
            "near",
            ["a", "b", "own"],
        )
    return union_all(edges)
