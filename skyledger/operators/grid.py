"""A 3D grid index over the globe that turns radius searches into equi-joins.

Input DataFrames have a Cartesian `point` column, and radii are chord lengths in km.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_km, length
from skyledger.operators.skew import fits_broadcast, join_lookup

# When cubes are as wide as the search sphere, it intersects at most two per axis.
_CUBES_PER_SEARCH = 8


def containing_cube(side: Column | float) -> Column:
    """Return the grid coordinates of the cube containing the row's point, for cubes `side` km wide."""
    return F.struct(
        *[F.floor(F.col(f"point.{axis}") / side).alias(axis) for axis in AXES]
    )


def explode_to_nearby_cubes(
    points: DataFrame, radius: Column | float, side: Column | float
) -> DataFrame:
    """Explode each point into one row per `cube` within `radius` of it."""
    exploded = points.withColumns({"_reach": F.lit(radius), "_side": F.lit(side)})
    for axis in AXES:
        index_range = f"sequence(floor((point.{axis} - _reach) / _side), floor((point.{axis} + _reach) / _side))"
        exploded = exploded.selectExpr("*", f"explode({index_range}) AS _{axis}")
    distance_to_cube = length(
        "greatest(_{axis} * _side - point.{axis}, point.{axis} - (_{axis} + 1) * _side, 0D)"
    )
    cube = F.struct(*[F.col(f"_{axis}").alias(axis) for axis in AXES])
    return exploded.filter(distance_to_cube <= F.col("_reach")).select(
        *points.columns, cube.alias("cube")
    )


def join_within_radius(
    centres: DataFrame,
    candidates: DataFrame,
    radius: float,
    on: Sequence[str] = (),
    widening: int = 1,
) -> DataFrame:
    """Join each centre to the `candidates` within `radius` that match its `on` keys, returned in the `near` struct.

    Cubes are `widening` times the search diameter. Wider cubes mean less replication but more distance checks.
    """
    side = 2 * radius * widening
    near = F.struct(*[name for name in candidates.columns if name not in on]).alias(
        "near"
    )
    indexed = candidates.select(containing_cube(side).alias("cube"), *on, near)
    if not fits_broadcast(centres, copies=_CUBES_PER_SEARCH):
        # Force a sort-merge join: the planner underestimates the exploded centres and might broadcast them.
        indexed = indexed.hint("merge")
    pairs = join_lookup(
        explode_to_nearby_cubes(centres, radius, side),
        indexed,
        ["cube", *on],
        ["point"],
    )
    return pairs.filter(chord_km("point", "near.point") <= radius).drop("cube")


def bounding_box() -> Column:
    """Aggregate a group's points into a bounding `box` with corners `low` and `high`."""
    corners = [
        F.struct(*[agg_func(f"point.{axis}").alias(axis) for axis in AXES]).alias(
            corner
        )
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    return F.struct(*corners).alias("box")


def min_distance_to_box(low: str, high: str, box: str) -> Column:
    """Return the minimum chord distance to `box` from the box with corners `low` and `high`, which may coincide."""
    return length(
        f"greatest({box}.low.{{axis}} - {high}.{{axis}}, {low}.{{axis}} - {box}.high.{{axis}}, 0D)"
    )


def max_distance_to_box(point: str, box: str) -> Column:
    """Return the maximum chord distance from `point` to any point in `box`."""
    return length(
        f"greatest({box}.high.{{axis}} - {point}.{{axis}}, {point}.{{axis}} - {box}.low.{{axis}})"
    )
