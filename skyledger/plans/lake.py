"""Jobs that profile the lake and build the dashboard's datasets."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.lake.coverage import (
    SKETCH_COLUMNS,
    estimate_coverage,
    build_daily_sketches,
)
from skyledger.lake.dashboard import downsample, get_latest_readings, time_series
from skyledger.lake.inspection import (
    describe_readings,
    preview,
    sample_per_site,
    weekly_quantiles,
)
from skyledger.plans.sql_parts import LAKE_MEASURES, MEASURE_VALUES
from skyledger.schemas import SITE_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import new_job_folder
from skyledger.sources.table import Table


def inspect_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a preview of the lake and return its row count with summary statistics for each measure."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    preview(readings_df).show(truncate=False)
    return describe_readings(readings_df)


MEASURE_STATISTICS_SQL = f"""
SELECT measure, count(reading_id) AS total_rows, count(v) AS non_null, count(v) - count(finite) AS non_finite,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
       min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(v) THEN v::DOUBLE END AS finite FROM {MEASURE_VALUES})
RIGHT JOIN unnest(string_split('{LAKE_MEASURES}', ', ')) m(measure) USING (measure) GROUP BY ALL
"""


def dashboard_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently observed readings for the dashboard table."""
    return get_latest_readings(read_table(spark, data_dir, "lake_readings"))


LATEST_READINGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY observed_at DESC, reading_id DESC))::INT AS recency,
       reading_id, latitude, longitude, observed_at, {LAKE_MEASURES}
FROM lake_readings WHERE observed_at IS NOT NULL QUALIFY recency <= 20
"""


def dashboard_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and humidity per site and hour for the dashboard chart."""
    return time_series(read_table(spark, data_dir, "lake_readings")).withColumnRenamed(
        "bucket_start", "hour_start"
    )


HOURLY_SERIES_SQL = """
SELECT latitude, longitude, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity
FROM lake_readings WHERE observed_at IS NOT NULL GROUP BY ALL
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each site's series to its daily first, last, min and max points, so long charts keep every peak."""
    return downsample(read_table(spark, data_dir, "lake_readings"))


CHART_POINTS_SQL = f"""
SELECT measure, reading_id, latitude, longitude, observed_at, v AS measure_value
FROM {MEASURE_VALUES} WHERE measure IN ('temperature', 'humidity') AND observed_at IS NOT NULL AND isfinite(v)
WINDOW d AS (PARTITION BY measure, latitude, longitude, observed_at::DATE)
QUALIFY 1 IN (row_number() OVER (d ORDER BY observed_at, reading_id),
              row_number() OVER (d ORDER BY observed_at DESC, reading_id),
              row_number() OVER (d ORDER BY v, reading_id), row_number() OVER (d ORDER BY v DESC, reading_id))
"""


def sample_readings_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 readings per site so that high-volume sites do not dominate the preview."""
    sample_df = sample_per_site(read_table(spark, data_dir, "lake_readings"))
    return sample_df.select(
        *SITE_KEY, "draw_no", "site_rows", "reading_id", "observed_at", "temperature"
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly quantiles for each measure across the whole lake without sorting it."""
    return weekly_quantiles(read_table(spark, data_dir, "lake_readings"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small sketch per ingestion date, and estimate daily and weekly coverage from the sketches."""
    sketch_table = Table(new_job_folder(spark, "coverage-sketches"), SKETCH_COLUMNS)
    sketch_table.append(
        build_daily_sketches(read_table(spark, data_dir, "lake_readings"))
    )
    return estimate_coverage(sketch_table.read())


# The exact counts that `approx_distinct_coverage` estimates.
EXACT_COVERAGE_SQL = """
WITH timed AS (
    SELECT ingested_at::DATE AS day, (latitude, longitude) AS site, (latitude, longitude, observed_at) AS observation
    FROM lake_readings WHERE observed_at IS NOT NULL)
SELECT ingest_date, count(*) FILTER (day = ingest_date) AS readings,
       count(DISTINCT site) FILTER (day = ingest_date) AS sites_day,
       count(DISTINCT observation) FILTER (day = ingest_date) AS observations_day,
       count(DISTINCT site) AS sites_week, count(DISTINCT observation) AS observations_week
FROM (SELECT DISTINCT day AS ingest_date FROM timed) JOIN timed ON day BETWEEN ingest_date - 6 AND ingest_date
GROUP BY ALL
"""
