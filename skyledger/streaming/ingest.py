"""Ingest the topic into the lake. Every message, even a malformed one, produces exactly one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.collection.messages import parse_readings
from skyledger.schemas import POSITION_KEY
from skyledger.sources.folders import Folder
from skyledger.sources.topic import Subscription, Topic
from skyledger.streaming.runner import Pace, parquet_writer, run_streams


def ingest(
    topic: Topic,
    lake: Folder,
    checkpoint: Folder,
    subscription: Subscription = Subscription(),
    pace: Pace = Pace(),
) -> None:
    """Parse unconsumed messages and append them to the lake."""
    readings = parse_readings(
        topic.stream(checkpoint, subscription), keep=[*POSITION_KEY, "msg_time"]
    )
    write_lake(readings, lake, checkpoint, pace)


def write_lake(
    readings: DataFrame, lake: Folder, checkpoint: Folder, pace: Pace = Pace()
) -> None:
    """Append each batch without a shuffle. A batch written just before a crash is not duplicated on restart.

    Every row's `ingested_at` is set to the start time of its batch.
    """
    run_streams(
        parquet_writer(
            readings.withColumn("ingested_at", F.current_timestamp()), lake, checkpoint
        ),
        pace=pace,
    )
