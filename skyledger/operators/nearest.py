"""Exact k-nearest-neighbour search on the sphere."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import integer_array
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    chord_km,
    z_order_index,
    distance_km,
    site_to_cartesian,
)
from skyledger.operators.grid import containing_cube, explode_to_nearby_cubes
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

_METRE_IN_KM = 0.001


def nearest_neighbours(sites: DataFrame, id_column: str, k: int) -> DataFrame:
    """Return each site's `k` nearest neighbours at any distance, as `nearness`, `neighbour_id` and `distance_km`.

    Neighbours are ranked by distance rounded to metres, with ties broken by lowest ID. Each site gets a radius
    guaranteed to contain `k` other sites, then probes a grid sized for that radius: fine in dense areas and
    coarse in sparse ones.
    """
    points = sites.select(id_column, *SITE_KEY, site_to_cartesian().alias("point"))
    grid_level = F.ceil(F.log(4.0, F.col("reach") / _METRE_IN_KM))
    queries = materialize(
        _with_search_radius(points, id_column, k).withColumn("level", grid_level)
    )
    side = F.pow(4.0, "level") * _METRE_IN_KM

    # Co-located sites always tie on distance, so only the k + 1 lowest IDs can be nearest neighbours.
    rank_in_location = F.row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy(id_column)
    )
    # Cube width grows 4x per level, so there are at most 13 levels from one metre to the whole Earth.
    levels = [level for (level,) in queries.select("level").distinct().collect()]
    indexed = (
        points.withColumn("seniority", rank_in_location)
        .filter(F.col("seniority") <= k + 1)
        .withColumn("level", F.explode(integer_array(levels)))
        .withColumns(
            {
                "cube": containing_cube(side),
                "neighbour_id": F.col(id_column),
                "near": F.struct(*SITE_KEY, "point"),
            }
        )
        .select("level", "cube", "neighbour_id", "near")
    )
    probes = explode_to_nearby_cubes(queries, F.col("reach"), side)
    pairs = join_lookup(indexed, probes, ["level", "cube"], ["neighbour_id"]).filter(
        (F.col("neighbour_id") != F.col(id_column))
        & (chord_km("point", "near.point") <= F.col("reach"))
    )

    distance = distance_km(*SITE_KEY, "near.latitude", "near.longitude")
    distance_window = Window.partitionBy(id_column).orderBy(
        F.round(F.col("distance_km") * 1000), "neighbour_id"
    )
    return (
        pairs.select(id_column, "neighbour_id", distance.alias("distance_km"))
        .select(
            id_column,
            F.row_number().over(distance_window).alias("nearness"),
            "neighbour_id",
            "distance_km",
        )
        .filter(F.col("nearness") <= k)
    )


def _with_search_radius(points: DataFrame, id_column: str, k: int) -> DataFrame:
    """Add the search radius `reach`: the k-th smallest distance to a site's neighbours along a Z-order curve."""
    partitioned = (
        points.withColumn("position", z_order_index())
        .repartitionByRange("position", id_column)
        .withColumn("stretch", F.spark_partition_id())
    )
    z_order_window = (
        Window.partitionBy("stretch").orderBy("position", id_column).rowsBetween(-k, k)
    )
    with_neighbours = partitioned.withColumn(
        "around", F.collect_list("point").over(z_order_window)
    )
    distances = F.array_sort(
        F.transform("around", lambda neighbour: chord_km("point", neighbour))
    )
    # Index 0 is the site itself. The margin includes all sites that tie after rounding to metres.
    radius = (
        F.coalesce(F.get(distances, k), F.lit(2 * EARTH_RADIUS_KM)) + 2 * _METRE_IN_KM
    )
    return with_neighbours.select(*points.columns, radius.alias("reach"))
