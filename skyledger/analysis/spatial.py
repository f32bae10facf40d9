"""Spatial analysis: grid interpolation, rain system clustering and imputation for sites with missing data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.frames import union_all
from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, has_valid_coordinates
from skyledger.lake.series import (
    daily_mean_temperatures,
    slot,
    slot_start,
    filter_valid_readings,
)
from skyledger.operators.proximity import Neighbourhoods, cluster_by_distance
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

_NODES_PER_DEGREE = 2


def interpolate_grid(readings: DataFrame, radius_km: float = 50) -> DataFrame:
    """Interpolate daily mean temperatures onto a half-degree grid using inverse squared distance weighting.

    Distances are clamped to a minimum of 1 km. Each site is exploded into its nearby grid nodes, which avoids
    building or joining the full grid.
    """
    radius_rad = radius_km / EARTH_RADIUS_KM
    latitude = F.col("latitude").cast("double")
    longitude = F.col("longitude").cast("double")
    max_row = 90 * _NODES_PER_DEGREE - 1
    num_cols = 360 * _NODES_PER_DEGREE

    def get_node_indices(centre, radius_deg):
        first = F.floor((centre - radius_deg) * _NODES_PER_DEGREE)
        return F.sequence(
            first,
            F.least(
                F.ceil((centre + radius_deg) * _NODES_PER_DEGREE), first + num_cols - 1
            ),
        )

    # A search circle that contains a pole spans all longitudes.
    cos_lat = F.cos(F.radians(latitude))
    lon_delta = F.when(
        cos_lat > math.sin(radius_rad),
        F.degrees(F.asin(math.sin(radius_rad) / cos_lat)),
    ).otherwise(180)
    wrapped = F.pmod(F.col("column") + num_cols // 2, F.lit(num_cols)) - num_cols // 2
    nodes = (
        daily_mean_temperatures(readings.filter(has_valid_coordinates()))
        .withColumn(
            "row", F.explode(get_node_indices(latitude, math.degrees(radius_rad)))
        )
        .filter(F.abs("row") <= max_row)
        .withColumn("column", F.explode(get_node_indices(longitude, lon_delta)))
        .withColumns(
            {
                "node_latitude": F.col("row") / _NODES_PER_DEGREE,
                "node_longitude": wrapped / _NODES_PER_DEGREE,
            }
        )
        .withColumn(
            "distance",
            distance_km(latitude, longitude, "node_latitude", "node_longitude"),
        )
        .filter(F.col("distance") <= radius_km)
    )

    weight = 1 / F.pow(F.greatest("distance", F.lit(1.0)), 2)
    estimate = F.sum(weight * F.col("temperature")) / F.sum(weight)
    return (
        nodes.groupBy("node_latitude", "node_longitude", "observed_date")
        .agg(F.count("*").alias("site_count"), estimate.alias("temperature"))
        .withColumns(
            {
                name: F.col(name).cast("decimal(4,1)")
                for name in ("node_latitude", "node_longitude")
            }
        )
    )


def find_rain_systems(
    readings: DataFrame, radius_km: float = 50, min_intensity: float = 0.5
) -> DataFrame:
    """Cluster rain readings into systems by linking sites within `radius_km` in the same or adjacent slots."""
    rain_df = filter_valid_readings(readings, "rainintensity").filter(
        has_valid_coordinates() & (F.col("rainintensity") >= min_intensity)
    )
    cells = rain_df.groupBy(*SITE_KEY, slot()).agg(
        F.min("reading_id").alias("cell_id"), F.max("rainintensity").alias("peak")
    )
    return (
        cluster_by_distance(cells, "cell_id", radius_km, step="slot")
        .groupBy("group")
        .agg(
            F.min("cell_id").alias("system_id"),
            slot_start(F.min("slot")).alias("first_slot"),
            slot_start(F.max("slot")).alias("last_slot"),
            F.count("*").alias("cells"),
            F.count_distinct(*SITE_KEY).alias("site_count"),
            F.max("peak").alias("peak_intensity"),
        )
        .drop("group")
    )


def impute_missing_sites(
    readings: DataFrame, locations: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Return daily temperatures for reporting sites and impute them for sites reachable through neighbours.

    Values propagate breadth-first, and `fill_round` is the hop count. A missing site gets the mean of its neighbours
    that have a value. These are all in the latest hop, because otherwise the site would already have been imputed.
    """
    sites = locations.filter(has_valid_coordinates()).select(
        "localisation_id", *SITE_KEY
    )
    join_keys = [*SITE_KEY, "observed_date"]
    neighbourhoods = Neighbourhoods(sites, radius_km)
    hops = []
    frontier = daily_mean_temperatures(readings)
    while True:
        hops.append(
            materialize(
                frontier.join(sites, list(SITE_KEY)).withColumn(
                    "fill_round", F.lit(len(hops))
                )
            )
        )
        if hops[-1].isEmpty():
            return union_all(hops).select(
                "localisation_id", "observed_date", "temperature", "fill_round"
            )
        totals = neighbourhoods.totals(
            hops[-1],
            ["observed_date"],
            {"sites": F.lit(1), "total": F.col("temperature")},
        )
        # Neighbours of the frontier are either unvisited or in the last two hops, so only those hops need excluding.
        unvisited = totals.join(union_all(hops[-2:]), join_keys, "left_anti")
        frontier = unvisited.selectExpr(*join_keys, "total / sites AS temperature")
