"""Modeling jobs on lake readings. Jobs with a `cutoff` train on earlier data and predict on the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import forecasts, imputation, site_models
from skyledger.analysis.climates import cluster_sites_by_climate
from skyledger.analysis.clipping import compute_sigma_clipped_baselines
from skyledger.plans.sql_parts import PLAUSIBLE_TEMPERATURE, SLOT_START
from skyledger.sources.dataset import read_table

HOLDOUT_START = datetime(2024, 3, 25, tzinfo=UTC)
TREND_ORIGIN = datetime(2024, 3, 1, tzinfo=UTC)


def clipped_site_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and humidity baselines per site, using sigma clipping to exclude outliers."""
    return compute_sigma_clipped_baselines(read_table(spark, data_dir, "lake_readings"))


def fit_daily_cycle(
    spark: SparkSession, data_dir: str, origin: datetime = TREND_ORIGIN
) -> DataFrame:
    """Decompose each site's temperature into a trend and a daily cycle."""
    return site_models.fit_trend_and_cycle(
        read_table(spark, data_dir, "lake_readings"), origin
    )


def score_unusual_readings(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Score readings for multivariate anomalies per site, even when each measure is individually normal."""
    return site_models.score_anomalies(
        read_table(spark, data_dir, "lake_readings"), cutoff
    )


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast each site's temperature one collection interval ahead, returning predictions and actuals."""
    return forecasts.forecast_temperatures(
        read_table(spark, data_dir, "lake_readings"), cutoff
    )


# The queries in this module return the examples and their known values, not the model output.
TEMPERATURE_EXAMPLES_SQL = f"""
WITH slots AS (
    SELECT latitude, longitude, {SLOT_START} AS slot_start, avg(temperature::DOUBLE) AS actual
    FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} GROUP BY ALL)
SELECT s.*, p.actual AS previous FROM slots s JOIN slots p USING (latitude, longitude)
WHERE p.slot_start = s.slot_start - INTERVAL 2 HOUR AND s.slot_start >= TIMESTAMPTZ '{HOLDOUT_START}'
"""


def predict_rain(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each site's predicted rain probability for the next collection interval and the actual outcome."""
    return forecasts.forecast_rain(read_table(spark, data_dir, "lake_readings"), cutoff)


RAIN_EXAMPLES_SQL = f"""
WITH slots AS (
    SELECT latitude, longitude, {SLOT_START} AS slot_start, max(rainintensity) > 0 AS rained
    FROM lake_readings WHERE rainintensity BETWEEN 0 AND 500 GROUP BY ALL)
SELECT s.* FROM slots s JOIN slots p USING (latitude, longitude)
WHERE p.slot_start = s.slot_start - INTERVAL 2 HOUR AND s.slot_start >= TIMESTAMPTZ '{HOLDOUT_START}'
"""


def next_slot_outlook(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Forecast each site's temperature and rain probability for the unobserved slot beginning at `start`."""
    return forecasts.forecast_next_slot(
        read_table(spark, data_dir, "lake_readings"), start
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Impute missing and out-of-range humidity, and predict known holdout values to measure the error."""
    return imputation.estimate_humidity(
        read_table(spark, data_dir, "lake_readings"), cutoff
    )


HUMIDITY_EXAMPLES_SQL = f"""
SELECT reading_id, CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS known_humidity FROM lake_readings
WHERE {PLAUSIBLE_TEMPERATURE} AND cloudcover BETWEEN 0 AND 100
      AND (known_humidity IS NULL OR observed_at >= TIMESTAMPTZ '{HOLDOUT_START}')
"""


def cluster_site_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four climate types so that similar sites can be compared."""
    return cluster_sites_by_climate(read_table(spark, data_dir, "lake_readings"))


CLIMATE_FEATURES_SQL = """
SELECT latitude, longitude, avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature,
       avg(humidity) AS mean_humidity, avg(windspeed) AS mean_windspeed
FROM lake_readings
WHERE temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AND windspeed BETWEEN 0 AND 400
GROUP BY ALL HAVING count(*) >= 24
"""
