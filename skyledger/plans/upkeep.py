"""Maintenance jobs for the lake and its derived tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.lake.derived import CleanReadings, DailySummary
from skyledger.lake.store import open_dated_lake
from skyledger.lake.upkeep import (
    summarise_retention,
    compact,
    describe_layout,
    archive_expired_readings,
)
from skyledger.plans.sql_parts import (
    LAKE_MEASURES,
    LATEST_PER_OBSERVATION,
    PARSED_MESSAGES,
)
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import new_job_folder


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small streaming output files by observation date and return the new layout."""
    lake = open_dated_lake(new_job_folder(spark, "compacted-lake"))
    compact(read_table(spark, data_dir, "lake_readings"), lake)
    return describe_layout(lake)


# Excludes `files_written`, which depends on the target file size.
LAKE_BY_DATE_SQL = """
SELECT observed_at::DATE AS observed_date, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
       min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id
FROM lake_readings GROUP BY ALL
"""


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Archive readings older than `cutoff` from a copy of the lake and summarise retention per site."""
    folder = new_job_folder(spark, "retention")
    lake = open_dated_lake(folder / "lake")
    archive = open_dated_lake(folder / "archive")
    compact(read_table(spark, data_dir, "lake_readings"), lake)
    archive_expired_readings(lake, archive, cutoff)
    lake.discard_own_superseded()
    return summarise_retention(lake.read(), archive.read())


RETENTION_SQL = """
SELECT latitude, longitude, count(*) FILTER (expired) AS archived, count(*) FILTER (NOT expired) AS kept,
       min(age_time) FILTER (NOT expired) AS oldest_kept
FROM (
    SELECT *, coalesce(observed_at, ingested_at) AS age_time,
           age_time < TIMESTAMPTZ '2024-03-01 12:00:00+00' AS expired
    FROM lake_readings)
GROUP BY ALL
"""


def merge_topic_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by site and observation time, then upsert new and corrected readings from the topic."""
    clean_readings = CleanReadings(new_job_folder(spark, "clean-readings"))
    clean_readings.build(read_table(spark, data_dir, "lake_readings"))
    clean_readings.merge(read_table(spark, data_dir, "topic_messages"))
    return clean_readings.read()


CLEAN_READINGS_SQL = f"""
WITH stored AS (
    SELECT latitude, longitude, observed_at, {LAKE_MEASURES}
    FROM lake_readings WHERE observed_at IS NOT NULL QUALIFY {LATEST_PER_OBSERVATION}),
sent AS (
    SELECT latitude, longitude, observed_at, {LAKE_MEASURES} FROM {PARSED_MESSAGES} WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, observed_at ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC) = 1)
SELECT *, 'lake' AS origin FROM stored ANTI JOIN sent USING (latitude, longitude, observed_at)
UNION ALL SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (latitude, longitude, observed_at)
UNION ALL SELECT *, 'replaced' FROM sent SEMI JOIN stored USING (latitude, longitude, observed_at)
"""


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """Build the daily summary as of `built_at`, then incrementally refresh it with readings ingested since."""
    readings = read_table(spark, data_dir, "lake_readings")
    summary = DailySummary(new_job_folder(spark, "daily-summary"))
    summary.build(readings.filter(F.col("ingested_at") < built_at))
    summary.refresh(
        readings, arrivals=readings.filter(F.col("ingested_at") >= built_at)
    )
    return summary.read()


DAILY_SUMMARY_SQL = """
SELECT latitude, longitude, observed_at::DATE AS observed_date, count(*) AS readings,
       min(t) AS min_temperature, max(t) AS max_temperature, avg(t) AS mean_temperature,
       max(windspeed) FILTER (windspeed BETWEEN 0 AND 400) AS max_windspeed,
       max(ingested_at) >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS refreshed
FROM (
    SELECT *, CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS t
    FROM lake_readings WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, observed_at ORDER BY ingested_at DESC, reading_id DESC) = 1)
GROUP BY ALL
"""
