"""Reporting jobs that query the star schema."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.sql_parts import DAILY_MEANS, FACT_MEASURES, STAR_JOIN
from skyledger.schemas import DEFAULT_LATITUDE, DEFAULT_LONGITUDE
from skyledger.sources.dataset import read_table
from skyledger.warehouse import reports
from skyledger.warehouse.model import StarTables
from skyledger.warehouse.reports import BoundingBox

AREAS = {
    "point": BoundingBox(
        south=DEFAULT_LATITUDE,
        north=DEFAULT_LATITUDE,
        west=DEFAULT_LONGITUDE,
        east=DEFAULT_LONGITUDE,
    ),
    "box": BoundingBox(south=0, north=70, west=-30, east=30),
    "date_line": BoundingBox(south=-40, north=0, west=170, east=-170),
}
_TEMPERATURE_IN_RANGE = "temperature BETWEEN -90 AND 60"


def measures_by_time_and_place(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 3, 1),
    last: date = date(2024, 1, 31),
) -> DataFrame:
    """Aggregate each measure by site and day within a date range. This is the typical warehouse query."""
    return reports.aggregate_by_site(
        StarTables.from_dataset(spark, data_dir), dates=(first, last)
    )


DAILY_STATISTICS_SQL = f"""
SELECT localisation_id, date_complete, ville, pays, count(*) AS facts, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, max(wind_speed) AS max_wind_speed, avg(temperature) AS mean_temperature,
       avg(humidity) AS mean_humidity, avg(wind_speed) AS mean_wind_speed, avg(cloud_cover) AS mean_cloud_cover,
       avg(rain_intensity) AS mean_rain_intensity
FROM {STAR_JOIN} WHERE date_complete BETWEEN DATE '2023-03-01' AND DATE '2024-01-31' GROUP BY ALL
"""


def measures_in_area(
    spark: SparkSession, data_dir: str, areas: Mapping[str, BoundingBox] = AREAS
) -> DataFrame:
    """Return the facts in each area: by default one site, a bounding box and a box crossing the antimeridian."""
    return reports.get_facts_in_areas(StarTables.from_dataset(spark, data_dir), areas)


AREA_FACTS_SQL = f"""
SELECT area, mesure_id, latitude, longitude, timestamp_complet, {FACT_MEASURES}
FROM {STAR_JOIN}, unnest(['point', 'box', 'date_line']) a(area)
WHERE CASE area WHEN 'point' THEN latitude = 14.6937 AND longitude = -17.4441
                WHEN 'box' THEN latitude BETWEEN 0 AND 70 AND longitude BETWEEN -30 AND 30
                ELSE latitude BETWEEN -40 AND 0 AND abs(longitude) BETWEEN 170 AND 180 END
"""


def season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperatures by season from town level to the whole network for drill-down reporting."""
    return reports.roll_up_seasons(StarTables.from_dataset(spark, data_dir))


SEASON_ROLLUP_SQL = f"""
SELECT CASE grouping(pays, region, ville) WHEN 0 THEN 'ville' WHEN 1 THEN 'region' WHEN 3 THEN 'pays' ELSE 'all' END
       AS place_level, pays, region, ville, saison, count(*) AS facts, count(DISTINCT localisation_id) AS site_count,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM {STAR_JOIN} WHERE {_TEMPERATURE_IN_RANGE} GROUP BY ROLLUP (pays, region, ville), ROLLUP (saison) HAVING count(*) > 0
"""


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the diurnal temperature profiles of urban, rural and coastal sites in local solar time."""
    return reports.aggregate_by_solar_hour(StarTables.from_dataset(spark, data_dir))


DIURNAL_PROFILE_SQL = f"""
SELECT CASE WHEN zone IN ('urbain', 'rural', 'cotier') THEN zone ELSE 'autre' END AS zone_kind, saison,
       (heure + floor((longitude + 7.5) / 15)::INT + 240) % 24 AS solar_hour, count(*) AS facts,
       avg(temperature) AS mean_temperature, median(temperature::DOUBLE) AS median_temperature
FROM (SELECT *, lower(strip_accents(trim(type_zone, ' '))) AS zone FROM {STAR_JOIN}) WHERE {_TEMPERATURE_IN_RANGE} GROUP BY ALL
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly mean temperature with the same month of the previous year."""
    return reports.compare_year_over_year(StarTables.from_dataset(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
WITH months AS (
    SELECT localisation_id, year(date_complete)::INT AS annee, month(date_complete)::INT AS mois,
           count(*)::INT AS day_count, avg(mean) AS mean_temperature
    FROM (
        SELECT localisation_id, date_complete, avg(temperature) AS mean
        FROM fait_mesures_meteo JOIN dim_temps USING (temps_id) WHERE {_TEMPERATURE_IN_RANGE} GROUP BY ALL)
    GROUP BY ALL)
SELECT m.*, p.day_count AS previous_day_count, p.mean_temperature AS previous_mean
FROM months m LEFT JOIN months p ON p.localisation_id = m.localisation_id AND p.mois = m.mois AND p.annee = m.annee - 1
"""


def hottest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three sites with the highest temperature in each country and month."""
    return reports.rank_hottest_sites(StarTables.from_dataset(spark, data_dir))


HOTTEST_SITES_SQL = f"""
SELECT pays, annee, mois,
       (row_number() OVER (PARTITION BY pays, annee, mois ORDER BY temperature DESC, localisation_id))::INT
       AS heat_rank, localisation_id, ville, temperature AS peak_temperature, timestamp_complet AS peak_hour
FROM (
    SELECT * FROM {STAR_JOIN} WHERE {_TEMPERATURE_IN_RANGE}
    QUALIFY row_number() OVER (
        PARTITION BY localisation_id, annee, mois ORDER BY temperature DESC, timestamp_complet) = 1)
QUALIFY heat_rank <= 3
"""


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which each site set a new record high temperature."""
    return reports.find_record_highs(StarTables.from_dataset(spark, data_dir))


RECORD_HIGHS_SQL = f"""
WITH highs AS (
    SELECT localisation_id, date_complete, max(temperature) AS high
    FROM fait_mesures_meteo JOIN dim_temps USING (temps_id) WHERE {_TEMPERATURE_IN_RANGE} GROUP BY ALL)
SELECT localisation_id, h.date_complete, h.high AS high_temperature, max(p.high) AS previous_record,
       first(p.date_complete ORDER BY p.high DESC, p.date_complete) AS previous_date
FROM highs h JOIN highs p USING (localisation_id) WHERE p.date_complete < h.date_complete
GROUP BY 1, 2, 3 HAVING h.high > max(p.high)
"""


def departure_from_normal(
    spark: SparkSession, data_dir: str, baseline_year: int = 2023
) -> DataFrame:
    """Compute daily temperature anomalies against each site's mean for the same month of `baseline_year`."""
    readings = read_table(spark, data_dir, "lake_readings")
    return reports.compare_with_normals(
        readings, StarTables.from_dataset(spark, data_dir), baseline_year
    )


TEMPERATURE_ANOMALIES_SQL = f"""
SELECT localisation_id, observed_date, mean AS day_mean, normal_facts, normal_mean, normal_stddev,
       mean - normal_mean AS departure
FROM {DAILY_MEANS} JOIN (
    SELECT localisation_id, latitude, longitude, mois, count(*) AS normal_facts, avg(temperature) AS normal_mean,
           stddev_samp(temperature) AS normal_stddev
    FROM {STAR_JOIN} WHERE {_TEMPERATURE_IN_RANGE} AND annee = 2023 GROUP BY ALL
) USING (latitude, longitude)
WHERE mois = month(observed_date) AND normal_facts >= 10
"""


def monthly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each site's monthly heating and cooling degree days (base 18 Celsius), a standard proxy for energy demand."""
    return reports.sum_degree_days(StarTables.from_dataset(spark, data_dir))


DEGREE_DAYS_SQL = f"""
SELECT localisation_id, annee, mois, count(*)::INT AS day_count,
       coalesce(sum(18 - t) FILTER (t < 18), 0) AS heating_degree_days,
       coalesce(sum(t - 18) FILTER (t > 18), 0) AS cooling_degree_days
FROM (
    SELECT localisation_id, annee, mois, date_complete, (min(temperature) + max(temperature))::DOUBLE / 2 AS t
    FROM fait_mesures_meteo JOIN dim_temps USING (temps_id) WHERE {_TEMPERATURE_IN_RANGE} GROUP BY ALL)
GROUP BY ALL
"""
