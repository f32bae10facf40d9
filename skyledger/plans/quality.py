"""Data quality jobs that detect missing, late and invalid readings in the lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.lake.coverage import daily_delays, find_gaps
from skyledger.lake.neighbours import find_spatial_outliers, find_level_shifts
from skyledger.lake.quality import (
    classify_values,
    count_duplicates,
    find_spikes,
    find_stuck_values,
)
from skyledger.plans.sql_parts import (
    DAILY_MEANS,
    LAKE_MEASURES,
    LATEST_PER_OBSERVATION,
    MEASURE_VALUES,
    VALID_COORDINATES,
    PLAUSIBLE_TEMPERATURE,
    SLOT_START,
    distance,
)
from skyledger.sources.dataset import read_table


def collection_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 5, tzinfo=UTC),
    end: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Find collection gaps for each site, including sites that never reported."""
    readings = read_table(spark, data_dir, "lake_readings")
    return find_gaps(
        readings, read_table(spark, data_dir, "dim_localisation"), start, end
    )


COLLECTION_GAPS_SQL = f"""
WITH missed AS (
    SELECT *, epoch(slot_start) / 7200 - row_number() OVER (PARTITION BY latitude, longitude ORDER BY slot_start) AS gap
    FROM (SELECT latitude, longitude FROM lake_readings UNION SELECT latitude, longitude FROM dim_localisation)
    CROSS JOIN range(TIMESTAMPTZ '2024-02-05', TIMESTAMPTZ '2024-04-01', INTERVAL 2 HOUR) s(slot_start)
    ANTI JOIN (SELECT *, {SLOT_START} AS slot_start FROM lake_readings) USING (latitude, longitude, slot_start))
SELECT latitude, longitude, min(slot_start) AS gap_start, max(slot_start) + INTERVAL 2 HOUR AS gap_end,
       count(*)::INT AS missed_slots
FROM missed GROUP BY latitude, longitude, gap
"""


def ingestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion delay and out-of-order statistics to help set the allowed lateness."""
    return daily_delays(read_table(spark, data_dir, "lake_readings"))


INGESTION_DELAY_SQL = """
WITH delays AS (
    SELECT ingested_at::DATE AS ingest_date, (epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6 AS delay,
           observed_at < max(observed_at) OVER (
               PARTITION BY latitude, longitude ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM lake_readings WHERE observed_at IS NOT NULL)
SELECT ingest_date, count(*) AS readings, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 21600) AS late, count(*) FILTER (overtaken) AS out_of_order,
       min(delay) FILTER (at_or_below * 100 >= n * 50) AS p50_delay,
       min(delay) FILTER (at_or_below * 100 >= n * 99) AS p99_delay, max(delay) AS max_delay
FROM (
    SELECT *, count(*) OVER (PARTITION BY ingest_date) AS n,
           count(*) OVER (PARTITION BY ingest_date ORDER BY delay) AS at_or_below
    FROM delays)
GROUP BY ALL
"""


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and out-of-range values per site to identify sensors that need maintenance."""
    return classify_values(read_table(spark, data_dir, "lake_readings"))


VALUE_CLASSES_SQL = f"""
SELECT latitude, longitude, measure, count(*) FILTER (v IS NULL) AS missing,
       count(*) FILTER (NOT isfinite(v)) AS non_finite, count(*) FILTER (isfinite(v) AND v < low) AS too_low,
       count(*) FILTER (isfinite(v) AND v > high) AS too_high, count(*) FILTER (v BETWEEN low AND high) AS plausible
FROM {MEASURE_VALUES} GROUP BY ALL
"""


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and revisions separately to show where keep-first deduplication would lose corrections."""
    return count_duplicates(read_table(spark, data_dir, "lake_readings"))


DUPLICATE_OBSERVATIONS_SQL = f"""
SELECT latitude, longitude, observed_at::DATE AS observed_date, count(*) FILTER (versions = 1) AS resent,
       count(*) FILTER (versions > 1) AS revised, sum(copies - 1)::BIGINT AS surplus_rows
FROM (
    SELECT latitude, longitude, observed_at, count(*) AS copies, count(DISTINCT ({LAKE_MEASURES})) AS versions
    FROM lake_readings WHERE observed_at IS NOT NULL GROUP BY ALL)
WHERE copies > 1 GROUP BY ALL
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag physically implausible temperature spikes relative to both the previous and next readings."""
    return find_spikes(read_table(spark, data_dir, "lake_readings"))


SPIKES_SQL = f"""
SELECT reading_id, latitude, longitude, observed_at, temperature,
       lag(temperature) OVER s AS previous_temperature, lead(temperature) OVER s AS next_temperature
FROM (SELECT *, temperature::DOUBLE AS t FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} QUALIFY {LATEST_PER_OBSERVATION})
WINDOW s AS (PARTITION BY latitude, longitude ORDER BY observed_at)
QUALIFY lag(observed_at) OVER s >= observed_at - INTERVAL 3 HOUR
    AND lead(observed_at) OVER s <= observed_at + INTERVAL 3 HOUR
    AND (t - previous_temperature > 8 AND t - next_temperature > 8
         OR previous_temperature - t > 8 AND next_temperature - t > 8)
"""


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical temperature or wind speed values per site, which suggest a stuck sensor."""
    return find_stuck_values(read_table(spark, data_dir, "lake_readings"))


STUCK_RUNS_SQL = f"""
WITH series AS (
    SELECT * FROM {MEASURE_VALUES}
    WHERE measure IN ('temperature', 'windspeed') AND observed_at IS NOT NULL AND isfinite(v)
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, measure, observed_at ORDER BY reading_id DESC) = 1)
SELECT latitude, longitude, measure, min(observed_at) AS first_at, max(observed_at) AS last_at,
       count(*) AS readings, v AS stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, measure ORDER BY observed_at)
              - row_number() OVER (PARTITION BY latitude, longitude, measure, v ORDER BY observed_at) AS run
    FROM series)
GROUP BY latitude, longitude, measure, v, run HAVING count(*) >= 4
"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spatial outliers: in-range temperatures that deviate from those of neighbouring sites."""
    return find_spatial_outliers(read_table(spark, data_dir, "lake_readings"))


NEIGHBOUR_DISAGREEMENTS_SQL = f"""
WITH means AS (
    SELECT latitude, longitude, {SLOT_START} AS slot_start, avg(temperature::DOUBLE) AS mean
    FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} AND {VALID_COORDINATES} GROUP BY ALL)
SELECT a.latitude, a.longitude, slot_start, a.mean AS site_temperature, median(b.mean) AS neighbour_median,
       count(*) AS neighbours
FROM means a JOIN means b USING (slot_start)
WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude) AND {distance('a', 'b')} <= 50
GROUP BY 1, 2, 3, 4 HAVING neighbours >= 3 AND abs(site_temperature - neighbour_median) > 8
"""


def detect_site_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates of level shifts relative to neighbouring sites, e.g. after a relocation or sensor change."""
    return find_level_shifts(read_table(spark, data_dir, "lake_readings"))


SITE_SHIFTS_SQL = f"""
WITH means AS {DAILY_MEANS},
offsets AS (
    SELECT a.latitude, a.longitude, observed_date AS day, a.mean - avg(b.mean) AS gap
    FROM means a JOIN means b USING (observed_date)
    WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude) AND {distance('a', 'b')} <= 50
    GROUP BY 1, 2, 3, a.mean HAVING count(*) >= 2),
splits AS (
    SELECT latitude, longitude, s.day AS shift_date,
           (count(*) FILTER (o.day < s.day))::INT AS days_before, (count(*) FILTER (o.day >= s.day))::INT AS days_after,
           avg(o.gap) FILTER (o.day >= s.day) - avg(o.gap) FILTER (o.day < s.day) AS shift_degrees
    FROM offsets s JOIN offsets o USING (latitude, longitude) GROUP BY 1, 2, 3)
SELECT * FROM splits WHERE days_before >= 5 AND days_after >= 5
QUALIFY abs(shift_degrees) >= 1 AND row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY days_before * days_after * pow(shift_degrees, 2) DESC, shift_date) = 1
"""
