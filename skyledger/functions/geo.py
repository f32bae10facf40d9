"""Geometry on a spherical Earth.

Spatial searches use 3D Cartesian points, so the antimeridian and the poles need no special handling. Chord distance,
the Euclidean distance between two points, ranks pairs in the same order as great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
_Z_ORDER_BITS = 30


def has_valid_coordinates() -> Column:
    """Check whether the row's `latitude` and `longitude` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def distance_km(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute great-circle distance with the haversine formula. The result is symmetric in the two points."""
    sin_half_dlat = F.sin(F.radians(as_column(latitude_b) - as_column(latitude_a)) / 2)
    sin_half_dlon = F.sin(
        F.radians(as_column(longitude_b) - as_column(longitude_a)) / 2
    )
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    haversine = sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def site_to_cartesian() -> Column:
    """Convert the row's coordinates to a struct of `x`, `y` and `z`, in km from the Earth's centre."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    )


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def length(component_sql: str) -> Column:
    """Return the Euclidean norm of the vector whose components are `component_sql` evaluated for each `{axis}`."""
    return F.sqrt(
        F.expr(
            " + ".join(f"pow({component_sql.format(axis=axis)}, 2)" for axis in AXES)
        )
    )


def chord_km(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    point_a, point_b = as_column(point_a), as_column(point_b)
    return F.sqrt(sum((point_a[axis] - point_b[axis]) ** 2 for axis in AXES))


def z_order_index() -> Column:
    """Return the site's index on a Z-order curve, which tends to sort nearby sites together."""

    def spread_bits(degrees: Column) -> Column:
        grid_index = F.floor(
            (degrees.cast("double") + 180) / 360 * (2**_Z_ORDER_BITS - 1)
        )
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(grid_index), 4, 10).cast("bigint")

    return spread_bits(F.col("latitude")) * 2 + spread_bits(F.col("longitude"))
