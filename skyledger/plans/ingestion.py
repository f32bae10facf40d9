"""Jobs that stream the topic into a lake."""

import math

from pyspark.sql import DataFrame, SparkSession

from skyledger.collection.offsets import reconcile_ingestion, get_committed_offsets
from skyledger.functions.measures import MEASURES
from skyledger.lake.inspection import verify_write
from skyledger.lake.store import read_lake, with_batch_numbers
from skyledger.plans.sql_parts import LAKE_MEASURES, PARSED_MESSAGES
from skyledger.schemas import POSITION_KEY, SITE_KEY
from skyledger.sources.dataset import read_table, load_retained_topic
from skyledger.sources.folders import new_job_folder
from skyledger.sources.segments import SEGMENT_ROWS
from skyledger.sources.topic import FolderTopic, Subscription
from skyledger.streaming.ingest import ingest
from skyledger.streaming.runner import AVAILABLE_NOW, Pace


def ingest_topic_to_lake(
    spark: SparkSession, data_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the topic into a lake from the earliest offsets and return the parsed rows, one per message.

    By default the query stops once the topic is consumed; `Pace()` polls every 5 seconds for a minute.
    """
    job_dir = new_job_folder(spark, "ingestion")
    ingest(
        load_retained_topic(spark, data_dir),
        job_dir / "lake",
        job_dir / "progress",
        pace=pace,
    )
    readings_df = read_lake(job_dir / "lake").select(
        *POSITION_KEY, *SITE_KEY, "observed_at", *MEASURES
    )
    verify_write(readings_df)
    return readings_df


INGESTED_READINGS_SQL = f"""
SELECT partition_id, msg_offset, latitude, longitude, observed_at, {LAKE_MEASURES} FROM {PARSED_MESSAGES}
"""


def ingest_from_stored_offsets(
    spark: SparkSession, data_dir: str, consumer_group: str = "lake_writer"
) -> DataFrame:
    """Resume ingestion from a consumer group's last committed offsets and report any offsets lost since then."""
    job_dir = new_job_folder(spark, "resumed-consumer")
    topic = load_retained_topic(spark, data_dir)
    start_offsets = get_committed_offsets(
        read_table(spark, data_dir, "consumer_commits"), consumer_group
    )
    ingest(
        topic,
        job_dir / "lake",
        job_dir / "progress",
        Subscription(start=start_offsets, fail_on_loss=False),
        AVAILABLE_NOW,
    )
    report_df = reconcile_ingestion(
        topic.read(), read_lake(job_dir / "lake"), start_offsets
    )
    return report_df.select(
        "partition_id", "start_offset", "lake_rows", "first_offset", "lost_offsets"
    )


RESUMED_OFFSETS_SQL = """
WITH starts AS (
    SELECT partition_id, coalesce((
        SELECT next_offset FROM consumer_commits c
        WHERE consumer_group = 'lake_writer' AND c.partition_id = m.partition_id
        ORDER BY committed_at DESC, next_offset DESC LIMIT 1), min(msg_offset)) AS start_offset
    FROM topic_messages m GROUP BY partition_id)
SELECT partition_id, start_offset, count(*) FILTER (msg_offset >= start_offset) AS lake_rows,
       min(msg_offset) FILTER (msg_offset >= start_offset) AS first_offset,
       greatest(0, max(msg_offset) + 1 - start_offset - lake_rows) AS lost_offsets
FROM topic_messages JOIN starts USING (partition_id) GROUP BY 1, 2
"""


def ingest_rate_limited(
    spark: SparkSession, data_dir: str, max_per_batch: int | None = None
) -> DataFrame:
    """Ingest a backlog in micro-batches of at most `max_per_batch` messages (default: a quarter of the backlog).

    Returns each message's partition, offset and timestamp with the number of the batch that wrote it.
    """
    job_dir = new_job_folder(spark, "capped-ingestion")
    backlog_df = read_table(spark, data_dir, "topic_messages")
    max_per_batch = max_per_batch or max(math.ceil(backlog_df.count() / 4), 1)
    # Use several segments per batch so that each batch runs on all cores.
    segment_rows = min(
        max(max_per_batch // spark.sparkContext.defaultParallelism, 1), SEGMENT_ROWS
    )
    topic = FolderTopic(job_dir / "topic", segment_rows=segment_rows)
    topic.mirror(backlog_df)
    ingest(
        topic,
        job_dir / "lake",
        job_dir / "progress",
        Subscription(max_per_batch=max_per_batch),
        AVAILABLE_NOW,
    )
    return with_batch_numbers(read_lake(job_dir / "lake")).select(
        *POSITION_KEY, "msg_time", "batch_no"
    )
