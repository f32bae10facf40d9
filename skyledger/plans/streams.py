"""Streaming jobs that run over a dataset's historical data.

Order-sensitive jobs replay the lake in arrival order across several micro-batches.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import MEASURES
from skyledger.plans.monitoring import INDEX_START
from skyledger.plans.sql_parts import (
    INDEXED_READINGS,
    LAKE_MEASURES,
    PARSED_MESSAGES,
    WITHIN_ALLOWED_LATENESS,
)
from skyledger.schemas import SITE_KEY
from skyledger.sources.dataset import read_table, stream_table
from skyledger.sources.folders import new_job_folder
from skyledger.sources.segments import replay
from skyledger.streaming import aggregates, matching, rain, silence, wind

_ARRIVAL_ORDER = ("ingested_at", "reading_id")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings so that consumers see each observation once."""
    return aggregates.deduplicate(
        _replay_in_arrival_order(spark, data_dir, *MEASURES),
        new_job_folder(spark, "deduplicated"),
    )


FIRST_ARRIVALS_SQL = f"""
SELECT reading_id, latitude, longitude, observed_at, {LAKE_MEASURES} FROM lake_readings WHERE {WITHIN_ALLOWED_LATENESS}
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, observed_at ORDER BY ingested_at, reading_id) = 1
"""


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site statistics over six-hour event-time windows, updating them as late readings arrive."""
    return aggregates.site_windows(
        _replay_in_arrival_order(spark, data_dir, *MEASURES),
        new_job_folder(spark, "site-windows"),
    )


SITE_WINDOWS_SQL = f"""
SELECT latitude, longitude, time_bucket(INTERVAL 6 HOUR, observed_at) AS window_start, count(*) AS readings,
       avg(t) AS mean_temperature, min(t) AS min_temperature, max(t) AS max_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
FROM (SELECT *, CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS t FROM lake_readings)
WHERE {WITHIN_ALLOWED_LATENESS} GROUP BY ALL
"""


def stream_country_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rain and wind per country over six-hour windows that slide by one collection interval."""
    return aggregates.country_windows(
        _replay_in_arrival_order(spark, data_dir, "windspeed", "rainintensity"),
        read_table(spark, data_dir, "dim_localisation"),
        new_job_folder(spark, "country-windows"),
        history=read_table(spark, data_dir, "lake_readings"),
    )


COUNTRY_WINDOWS_SQL = f"""
SELECT coalesce(pays, 'inconnu') AS pays, time_bucket(INTERVAL 2 HOUR, observed_at) - to_hours(back) AS window_start,
       count(*) AS readings, count(*) FILTER (rainintensity > 0 AND rainintensity <= 500) AS wet_readings,
       max(windspeed) FILTER (windspeed BETWEEN 0 AND 400) AS max_windspeed
FROM lake_readings LEFT JOIN dim_localisation USING (latitude, longitude), unnest([0, 2, 4]) b(back)
WHERE {WITHIN_ALLOWED_LATENESS} GROUP BY 1, 2
"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each site's latest known values. Late readings never overwrite newer ones."""
    readings = stream_table(spark, data_dir, "lake_readings")
    return aggregates.current_conditions(readings, new_job_folder(spark, "conditions"))


_LAST_FINITE = "first({0} ORDER BY observed_at DESC, reading_id DESC) FILTER (isfinite({0})) AS {0}"
CURRENT_CONDITIONS_SQL = f"""
SELECT latitude, longitude, count(*) AS readings, max(observed_at) AS last_observed_at,
       {', '.join(map(_LAST_FINITE.format, MEASURES))}
FROM lake_readings WHERE observed_at IS NOT NULL GROUP BY ALL
"""


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic's hourly volume and alert when a producer starts sending malformed messages."""
    return aggregates.topic_health(
        stream_table(spark, data_dir, "topic_messages"),
        new_job_folder(spark, "topic-health"),
    )


TOPIC_HEALTH_SQL = f"""
SELECT partition_id, date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes, count(*) FILTER (j IS NULL) AS unreadable,
       unreadable * 50 > messages AS alert
FROM {PARSED_MESSAGES} GROUP BY 1, 2
"""


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a wind alert at 40 km/h and clear it below 25 km/h. The hysteresis prevents flapping during gusts."""
    return wind.wind_alerts(
        _replay_in_arrival_order(spark, data_dir, "windspeed"),
        new_job_folder(spark, "wind-alerts"),
    )


WIND_ALERTS_SQL = f"""
WITH winds AS (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY observed_at, reading_id) AS n
    FROM lake_readings WHERE {WITHIN_ALLOWED_LATENESS} AND windspeed BETWEEN 0 AND 400),
switches AS (
    FROM winds WHERE windspeed >= 40 OR windspeed < 25
    QUALIFY (windspeed >= 40) <> lag(windspeed >= 40, 1, false) OVER (PARTITION BY latitude, longitude ORDER BY n)),
opened AS (
    SELECT *, lead(n) OVER s AS closing_n, lead(observed_at) OVER s AS closed_at FROM switches
    WINDOW s AS (PARTITION BY latitude, longitude ORDER BY n) QUALIFY windspeed >= 40)
SELECT o.reading_id AS opening_id, latitude, longitude, o.observed_at AS opened_at, closed_at, count(*) AS readings,
       max(w.windspeed) AS peak_windspeed
FROM opened o JOIN winds w USING (latitude, longitude)
WHERE w.n >= o.n AND (closing_n IS NULL OR w.n < closing_n) GROUP BY ALL
"""


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's readings with positive rain intensity into rain episodes as they arrive."""
    return rain.rain_episodes(
        _replay_in_arrival_order(spark, data_dir, "rainintensity"),
        new_job_folder(spark, "rain-episodes"),
    )


RAIN_EPISODES_SQL = f"""
WITH wet AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY latitude, longitude ORDER BY observed_at)
                            + INTERVAL 3 HOUR AS starts
    FROM lake_readings WHERE {WITHIN_ALLOWED_LATENESS} AND rainintensity > 0 AND rainintensity <= 500)
SELECT latitude, longitude, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS wet_readings,
       max(rainintensity) AS peak_intensity
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY latitude, longitude ORDER BY observed_at) AS n FROM wet)
GROUP BY latitude, longitude, n
"""


def stream_silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a site has sent no readings for five hours, and record when reporting resumes."""
    return silence.silences(
        _replay_in_arrival_order(spark, data_dir), new_job_folder(spark, "silences")
    )


SITE_OUTAGES_SQL = """
SELECT latitude, longitude, ingested_at AS last_heard_at,
       lead(ingested_at) OVER (PARTITION BY latitude, longitude ORDER BY ingested_at) AS resumed_at
FROM (SELECT DISTINCT latitude, longitude, ingested_at FROM lake_readings)
QUALIFY coalesce(resumed_at, max(ingested_at) OVER ()) > last_heard_at + INTERVAL 5 HOUR
"""


def stream_match_index(
    spark: SparkSession, data_dir: str, since: datetime = INDEX_START
) -> DataFrame:
    """Join the lake and index streams to verify that each reading was indexed for monitoring on time."""
    readings = read_table(spark, data_dir, "lake_readings").filter(
        F.col("ingested_at") >= since
    )
    return matching.index_matches(
        replay(
            readings.select(*_ARRIVAL_ORDER, *SITE_KEY, "observed_at"), _ARRIVAL_ORDER
        ),
        replay(read_table(spark, data_dir, "index_docs"), ["indexed_at", "doc_id"]),
        new_job_folder(spark, "index-matches"),
    )


INDEX_MATCHES_SQL = f"""
SELECT reading_id, count(indexed_at) AS matches, min(indexed_at) AS first_indexed_at
FROM lake_readings r LEFT JOIN {INDEXED_READINGS} d
ON r.latitude = d.latitude AND r.longitude = d.longitude AND r.observed_at = d.observed_at
   AND indexed_at BETWEEN ingested_at - INTERVAL 3 HOUR AND ingested_at + INTERVAL 1 HOUR
WHERE r.observed_at IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2024-03-30 00:00:00+00' GROUP BY ALL
"""


def _replay_in_arrival_order(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    readings = read_table(spark, data_dir, "lake_readings").select(
        *_ARRIVAL_ORDER, *SITE_KEY, "observed_at", *measures
    )
    return replay(readings, _ARRIVAL_ORDER)
