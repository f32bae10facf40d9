"""Jobs that collect readings from the weather service and publish them to the topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.collection.collector import (
    fetch_observations,
    publish_readings,
    store_responses,
)
from skyledger.collection.messages import encode_messages, parse_readings
from skyledger.collection.responses import summarise_failures, summarise_runs
from skyledger.collection.scheduled_run import Locations, run_collection
from skyledger.functions.frames import union_all
from skyledger.functions.json_text import key_count, decode_utf8
from skyledger.functions.measures import MEASURES
from skyledger.operators.skew import repartition_small_input
from skyledger.plans.sql_parts import (
    RESPONSE_READINGS,
    CLASSIFIED_RESPONSES,
    VALID_COORDINATES,
    json_number,
)
from skyledger.schemas import SITE_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import new_job_folder
from skyledger.sources.topic import FolderTopic
from skyledger.sources.weather_service import Service, recorded_service


def fetch_site_observations(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Call the weather service once per registered site and store the raw responses.

    Replays the dataset's recorded responses unless a `service`, such as `live_service`, is provided.
    """
    service = service or recorded_service(read_table(spark, data_dir, "api_responses"))
    responses_df = fetch_observations(read_table(spark, data_dir, "sites"), service)
    return store_responses(
        responses_df, new_job_folder(spark, "responses"), run_label="all-sites"
    )


SITE_OBSERVATIONS_SQL = f"""
SELECT latitude, longitude, CASE WHEN response_id IS NULL THEN 404 ELSE http_status END AS http_status, body
FROM (SELECT DISTINCT latitude, longitude FROM sites WHERE {VALID_COORDINATES})
LEFT JOIN (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY requested_at DESC, response_id DESC) = 1
) USING (latitude, longitude)
"""


def collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message per valid response, store failures separately and return the topic's readings."""
    job_dir = new_job_folder(spark, "collection")
    topic = FolderTopic(job_dir / "topic")
    publish_readings(
        read_table(spark, data_dir, "api_responses"),
        topic,
        job_dir / "failures",
        run_label="all",
    )
    return parse_readings(topic.read(), keep=["time_text"]).select(
        *SITE_KEY, "time_text", *MEASURES
    )


PUBLISHED_READINGS_SQL = f"SELECT * FROM {RESPONSE_READINGS}"


def scheduled_collection_run(
    spark: SparkSession,
    data_dir: str,
    second_run_start: datetime = datetime(2024, 4, 13, tzinfo=UTC),
) -> DataFrame:
    """Process the responses in two scheduled runs and return per-stage row counts after each run."""
    locations = Locations.under(new_job_folder(spark, "service"))
    topic = FolderTopic(locations.topic)
    responses_df = read_table(spark, data_dir, "api_responses")
    is_first_run = F.col("run_at") < second_run_start
    reports = []
    for run_no, run_filter in enumerate((is_first_run, ~is_first_run), start=1):
        stage_counts_df = run_collection(
            responses_df.filter(run_filter), topic, locations, f"run-{run_no}"
        )
        reports.append(stage_counts_df.select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(reports)


STAGE_COUNTS_SQL = f"""
SELECT run_no, stage, (
    SELECT count(*) FROM {CLASSIFIED_RESPONSES}
    WHERE (run_no = 2 OR run_at < TIMESTAMPTZ '2024-04-13 00:00:00+00') AND CASE stage
        WHEN 'responses' THEN true
        WHEN 'failed' THEN reason IS NOT NULL
        WHEN 'lake_with_temperature' THEN reason IS NULL AND {json_number('$.data.values.temperature')} IS NOT NULL
        ELSE reason IS NULL END) AS row_count
FROM unnest([1, 2]) r(run_no),
     unnest(['responses', 'failed', 'published', 'index', 'list', 'lake', 'lake_with_temperature']) s(stage)
"""


def replay_lake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the lake's readings to backfill a new consumer, and return the decoded messages."""
    topic = FolderTopic(new_job_folder(spark, "replayed-topic"))
    topic.publish(
        encode_messages(
            repartition_small_input(read_table(spark, data_dir, "lake_readings"))
        )
    )
    messages_df = topic.read().withColumn(
        "key_count", key_count(decode_utf8("msg_value"))
    )
    return parse_readings(messages_df, keep=["key_count"]).select(
        *SITE_KEY, "observed_at", *MEASURES, "key_count"
    )


REPLAYED_READINGS_SQL = f"""
SELECT latitude, longitude, observed_at,
       {', '.join(f'CASE WHEN isfinite({name}) THEN {name} END AS {name}' for name in MEASURES)}, 8 AS key_count
FROM lake_readings
"""


def report_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise API calls that produced no reading by date, failure reason and HTTP status."""
    return summarise_failures(read_table(spark, data_dir, "api_responses"))


FAILED_RESPONSES_SQL = f"""
SELECT requested_at::DATE AS request_date, reason, coalesce(http_status, 0) AS http_status,
       count(*) AS responses, count(DISTINCT (latitude, longitude)) AS site_count,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM {CLASSIFIED_RESPONSES} WHERE reason IS NOT NULL GROUP BY ALL
"""


def api_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API latency, throttling and retry outcomes for each scheduled run."""
    return summarise_runs(read_table(spark, data_dir, "api_responses"))


RUN_HEALTH_SQL = """
SELECT run_at, count(*) AS calls, count(*) FILTER (http_status = 429) AS throttled,
       count(DISTINCT site) FILTER (http_status = 200 AND attempt = 1) AS sites_ok,
       count(DISTINCT site) FILTER (http_status = 200) - sites_ok AS sites_recovered,
       count(DISTINCT site) - sites_ok - sites_recovered AS sites_failed,
       min(latency_ms) FILTER (at_or_below * 100 >= timed * 95) AS p95_latency_ms
FROM (
    SELECT *, (latitude, longitude) AS site, count(latency_ms) OVER (PARTITION BY run_at) AS timed,
           count(latency_ms) OVER (PARTITION BY run_at ORDER BY latency_ms) AS at_or_below
    FROM api_responses)
GROUP BY run_at
"""
