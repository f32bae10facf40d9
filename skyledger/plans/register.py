"""Jobs that process the site register and the site dimension."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.geo import has_valid_coordinates
from skyledger.operators.constraints import write_validated_rows
from skyledger.operators.nearest import nearest_neighbours
from skyledger.plans.sql_parts import VALID_COORDINATES, distance
from skyledger.schemas import SITE_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import new_job_folder
from skyledger.warehouse.dimensions import merge_locations
from skyledger.warehouse.model import LOCATION_DIMENSION
from skyledger.warehouse.register import (
    cluster_nearby_sites,
    join_register_as_of,
    build_site_versions,
)
from skyledger.warehouse.store import Warehouse

_VALIDATED_SITES = """(
    SELECT *, concat_ws(',',
        CASE WHEN ville IS NULL THEN 'ville_null' END, CASE WHEN length(ville) > 100 THEN 'ville_too_long' END,
        CASE WHEN length(region) > 100 THEN 'region_too_long' END,
        CASE WHEN pays IS NULL THEN 'pays_null' END, CASE WHEN length(pays) > 100 THEN 'pays_too_long' END,
        CASE WHEN latitude IS NULL THEN 'latitude_null' END, CASE WHEN longitude IS NULL THEN 'longitude_null' END,
        CASE WHEN length(type_zone) > 20 THEN 'type_zone_too_long' END) AS violations
    FROM sites)"""

CURRENT_SITES = f"""(
    SELECT * FROM {_VALIDATED_SITES} WHERE violations = ''
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY entry_id DESC) = 1)"""


def validate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate register entries against the site dimension's constraints and report any violations."""
    validated_df = write_validated_rows(
        read_table(spark, data_dir, "sites"),
        LOCATION_DIMENSION,
        new_job_folder(spark, "checked-sites"),
    )
    return validated_df.select("entry_id", "is_valid", "violations")


SITE_VIOLATIONS_SQL = (
    f"SELECT entry_id, violations = '' AS is_valid, violations FROM {_VALIDATED_SITES}"
)


def upsert_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the register into a copy of the site dimension, preserving the surrogate keys that facts reference."""
    return merge_locations(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, "sites")
    )


# Excludes `localisation_id`, since the loader assigns new surrogate keys.
MERGED_LOCATIONS_SQL = f"""
SELECT latitude, longitude, ville, region, pays, type_zone, 'unchanged' AS outcome
FROM dim_localisation ANTI JOIN {CURRENT_SITES} USING (latitude, longitude)
UNION ALL
SELECT latitude, longitude, s.ville, s.region, s.pays, s.type_zone,
       CASE WHEN localisation_id IS NULL THEN 'inserted'
            WHEN (s.ville, s.region, s.pays, s.type_zone) IS DISTINCT FROM (d.ville, d.region, d.pays, d.type_zone)
            THEN 'updated' ELSE 'unchanged' END
FROM {CURRENT_SITES} s LEFT JOIN dim_localisation d USING (latitude, longitude)
"""


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 site history from the register, with contiguous, non-overlapping validity periods."""
    return build_site_versions(read_table(spark, data_dir, "sites"))


_EFFECTIVE_ENTRIES = """(
    SELECT * FROM sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, valid_from ORDER BY entry_id DESC) = 1)"""

SITE_VERSIONS_SQL = f"""
SELECT latitude, longitude, (row_number() OVER site)::INT AS version_no, ville, region, pays, type_zone,
       valid_from, lead(valid_from) OVER site AS valid_to
FROM (
    SELECT * FROM {_EFFECTIVE_ENTRIES}
    QUALIFY [ville, region, pays, type_zone] IS DISTINCT FROM
            lag([ville, region, pays, type_zone]) OVER (PARTITION BY latitude, longitude ORDER BY valid_from))
WINDOW site AS (PARTITION BY latitude, longitude ORDER BY valid_from)
"""


def readings_with_site_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its site's register entry as of the observation time."""
    readings = read_table(spark, data_dir, "lake_readings").select(
        "reading_id", *SITE_KEY, "observed_at"
    )
    enriched_df = join_register_as_of(readings, read_table(spark, data_dir, "sites"))
    return enriched_df.select("reading_id", "entry_id", "ville", "pays", "type_zone")


LABELLED_READINGS_SQL = """
SELECT reading_id, entry_id, ville, pays, type_zone
FROM lake_readings r
LEFT JOIN sites s ON r.latitude = s.latitude AND r.longitude = s.longitude AND valid_from <= observed_at
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY valid_from DESC, entry_id DESC) = 1
"""


def group_nearby_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate sites with slightly different coordinates, which a unique key cannot detect."""
    return cluster_nearby_sites(read_table(spark, data_dir, "sites"))


SITE_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (SELECT latitude, longitude, min(entry_id) AS id FROM sites WHERE {VALID_COORDINATES} GROUP BY ALL),
links AS (SELECT a.id AS a, b.id AS b FROM pairs a, pairs b WHERE {distance('a', 'b')} <= 1),
reach(id, other) AS (SELECT id, id FROM pairs UNION SELECT id, b FROM reach JOIN links ON other = a)
SELECT latitude, longitude, min(other) AS group_id, count(*) AS group_size
FROM pairs JOIN reach USING (id) GROUP BY ALL
"""


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbours, for use as fallback sources during an outage."""
    return nearest_neighbours(
        read_table(spark, data_dir, "dim_localisation").filter(has_valid_coordinates()),
        "localisation_id",
        3,
    )


NEAREST_SITES_SQL = f"""
WITH placed AS (SELECT * FROM dim_localisation WHERE {VALID_COORDINATES})
SELECT localisation_id,
       (row_number() OVER (PARTITION BY localisation_id ORDER BY round(distance_km * 1000), neighbour_id))::INT
       AS nearness, neighbour_id, distance_km
FROM (
    SELECT a.localisation_id, b.localisation_id AS neighbour_id, {distance('a', 'b')} AS distance_km
    FROM placed a JOIN placed b ON a.localisation_id <> b.localisation_id)
QUALIFY nearness <= 3
"""
