"""Weather analysis jobs over lake readings: time series, aggregates, maps and event detection."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import spatial, time_series
from skyledger.plans.sql_parts import (
    DAILY_MEANS,
    LATEST_PER_OBSERVATION,
    MEASURE_VALUES,
    VALID_COORDINATES,
    PLAUSIBLE_TEMPERATURE,
    SLOT_START,
    distance,
)
from skyledger.sources.dataset import read_table


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's irregular temperature readings to hourly intervals for comparison across sites."""
    return time_series.interpolate_hourly_temperatures(
        read_table(spark, data_dir, "lake_readings")
    )


HOURLY_TEMPERATURES_SQL = f"""
WITH segments AS (
    SELECT latitude, longitude, observed_at AS t0, temperature::DOUBLE AS v0,
           lead(observed_at) OVER s AS t1, lead(temperature::DOUBLE) OVER s AS v1
    FROM (FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} QUALIFY {LATEST_PER_OBSERVATION})
    WINDOW s AS (PARTITION BY latitude, longitude ORDER BY observed_at))
SELECT latitude, longitude, t0 AS hour_start, v0 AS temperature, false AS interpolated
FROM segments WHERE t0 = date_trunc('hour', t0)
UNION ALL
SELECT latitude, longitude, h, v0 + (v1 - v0) * (epoch_us(h) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)), true
FROM (SELECT *, date_trunc('hour', t0) + to_hours(n) AS h FROM segments, range(1, 7) r(n))
WHERE t1 <= t0 + INTERVAL 6 HOUR AND h < t1
"""


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's rolling 24-hour mean, min and max temperature at every reading, for chart smoothing."""
    return time_series.rolling_temperature_stats(
        read_table(spark, data_dir, "lake_readings")
    )


TRAILING_TEMPERATURES_SQL = f"""
SELECT reading_id, count(*) OVER w AS readings, avg(temperature::DOUBLE) OVER w AS mean_temperature,
       min(temperature) OVER w AS min_temperature, max(temperature) OVER w AS max_temperature
FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE}
WINDOW w AS (
    PARTITION BY latitude, longitude ORDER BY epoch_us(observed_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""


def daily_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate rain intensity (mm/h) into daily rainfall per site, with hours of data coverage."""
    return time_series.daily_rain(read_table(spark, data_dir, "lake_readings"))


DAILY_RAIN_SQL = f"""
WITH periods AS (
    SELECT latitude, longitude, rainintensity::DOUBLE AS rate, observed_at AS t0, least(
        lead(observed_at) OVER (PARTITION BY latitude, longitude ORDER BY observed_at), t0 + INTERVAL 2 HOUR) AS t1
    FROM (
        FROM lake_readings WHERE observed_at IS NOT NULL AND rainintensity BETWEEN 0 AND 500
        QUALIFY {LATEST_PER_OBSERVATION}))
SELECT latitude, longitude, rain_date, sum(hours) AS covered_hours,
       coalesce(sum(hours) FILTER (rate > 0), 0) AS wet_hours, sum(rate * hours) AS rain_mm
FROM (
    SELECT *, t0::DATE + n AS rain_date,
           (least(epoch_us(t1), epoch_us(rain_date + 1)) - greatest(epoch_us(t0), epoch_us(rain_date))) / 36e8 AS hours
    FROM periods, unnest([0, 1]) d(n))
WHERE hours > 0 GROUP BY ALL
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves per site: three or more consecutive days with a high of at least 32 degrees Celsius."""
    return time_series.find_heat_waves(read_table(spark, data_dir, "lake_readings"))


HEAT_WAVES_SQL = f"""
WITH hot AS (
    SELECT latitude, longitude, observed_at::DATE AS day, max(temperature) AS high
    FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} GROUP BY ALL HAVING high >= 32)
SELECT latitude, longitude, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS hot_days,
       max(high) AS peak_temperature, first(day ORDER BY high DESC, day) AS peak_date
FROM (SELECT *, day - (row_number() OVER (PARTITION BY latitude, longitude ORDER BY day))::INT AS wave FROM hot)
GROUP BY latitude, longitude, wave HAVING count(*) >= 3
"""


def daily_heat_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily heat stress per site using the humidex, which combines temperature and humidity."""
    return time_series.daily_humidex(read_table(spark, data_dir, "lake_readings"))


HEAT_STRESS_SQL = f"""
SELECT latitude, longitude, observed_at::DATE AS observed_date, count(*) AS readings, avg(humidex) AS mean_humidex,
       max(humidex) AS max_humidex, count(*) FILTER (humidex >= 40) AS stress_readings
FROM (
    SELECT *, temperature::DOUBLE AS t,
           t + (6.112 * exp(17.62 * t / (243.12 + t)) * humidity / 100 - 10) * 5 / 9 AS humidex
    FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} AND humidity BETWEEN 0 AND 100)
GROUP BY ALL
"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the five measures for each site."""
    return time_series.correlate_measures(read_table(spark, data_dir, "lake_readings"))


CORRELATIONS_SQL = f"""
WITH checked AS (SELECT *, CASE WHEN v BETWEEN low AND high THEN v::DOUBLE END AS x FROM {MEASURE_VALUES})
SELECT a.latitude, a.longitude, a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS pairs,
       CASE WHEN pairs >= 3 AND isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM checked a JOIN checked b USING (reading_id) WHERE a.place < b.place GROUP BY 1, 2, 3, 4
"""


def grid_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the sites' daily mean temperatures onto a regular grid for mapping."""
    return spatial.interpolate_grid(read_table(spark, data_dir, "lake_readings"))


GRID_TEMPERATURES_SQL = f"""
WITH means AS {DAILY_MEANS},
nodes AS (SELECT r / 2 AS latitude, c / 2 AS longitude FROM range(-179, 180) a(r), range(-360, 360) b(c)),
weights AS (
    SELECT s.*, n.latitude::DECIMAL(4,1) AS node_latitude, n.longitude::DECIMAL(4,1) AS node_longitude,
           {distance('s', 'n')} AS km, pow(greatest(km, 1), -2) AS weight
    FROM (SELECT DISTINCT latitude, longitude FROM means WHERE {VALID_COORDINATES}) s
    JOIN nodes n ON n.latitude BETWEEN s.latitude - 1 AND s.latitude + 1 WHERE km <= 50)
SELECT node_latitude, node_longitude, observed_date, count(*) AS site_count,
       sum(weight * mean) / sum(weight) AS temperature
FROM means JOIN weights USING (latitude, longitude) GROUP BY ALL
"""


def track_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rain readings close in space and time into systems, with their extent, duration and peak intensity."""
    return spatial.find_rain_systems(read_table(spark, data_dir, "lake_readings"))


RAIN_SYSTEMS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT latitude, longitude, {SLOT_START} AS slot, min(reading_id) AS id, max(rainintensity) AS peak
    FROM lake_readings WHERE observed_at IS NOT NULL AND rainintensity BETWEEN 0.5 AND 500 AND {VALID_COORDINATES} GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM cells a, cells b
    WHERE b.slot BETWEEN a.slot - INTERVAL 2 HOUR AND a.slot + INTERVAL 2 HOUR AND {distance('a', 'b')} <= 50),
reach(seed, id) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT seed, b FROM reach JOIN links ON id = a AND b > seed)
SELECT system_id, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS cells,
       count(DISTINCT (latitude, longitude)) AS site_count, max(peak) AS peak_intensity
FROM cells JOIN (SELECT id, min(seed) AS system_id FROM reach GROUP BY id) USING (id) GROUP BY ALL
"""


def fill_silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures from neighbouring sites to fill gaps in map coverage."""
    readings = read_table(spark, data_dir, "lake_readings")
    return spatial.impute_missing_sites(
        readings, read_table(spark, data_dir, "dim_localisation")
    )


FILLED_TEMPERATURES_SQL = f"""
WITH RECURSIVE placed AS (FROM dim_localisation WHERE {VALID_COORDINATES}),
links AS MATERIALIZED (
    SELECT a.localisation_id AS a, b.localisation_id AS b FROM placed a, placed b WHERE {distance('a', 'b')} <= 25),
filled(localisation_id, observed_date, temperature, fill_round) USING KEY (localisation_id, observed_date) AS (
    SELECT localisation_id, observed_date, mean, 0 FROM {DAILY_MEANS} JOIN placed USING (latitude, longitude)
    UNION ALL
    SELECT b, observed_date, avg(temperature), max(fill_round) + 1
    FROM filled f JOIN links ON localisation_id = a
    WHERE NOT EXISTS (FROM recurring.filled k WHERE k.localisation_id = b AND k.observed_date = f.observed_date)
    GROUP BY ALL)
FROM filled
"""
