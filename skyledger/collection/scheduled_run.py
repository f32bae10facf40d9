"""The entry point that a scheduler calls every collection interval."""

import logging
from dataclasses import dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.collection.collector import publish_readings, store_responses
from skyledger.functions.frames import union_all
from skyledger.functions.times import COLLECTION_INTERVAL
from skyledger.lake.inspection import verify_write
from skyledger.lake.store import read_lake
from skyledger.monitoring.fan_out import MonitoringStores, fan_out
from skyledger.monitoring.search import summarise_indices
from skyledger.sources.folders import Folder
from skyledger.sources.table import Table
from skyledger.sources.topic import Topic
from skyledger.sources.weather_service import RESPONSE_COLUMNS
from skyledger.streaming.ingest import ingest
from skyledger.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Storage locations for a service's tables and checkpoints. `topic` is unused if the topic is in Kafka."""

    responses: Folder
    failures: Folder
    topic: Folder
    monitoring: Folder
    lake: Folder
    lake_progress: Folder
    watches: Folder
    warehouse: Folder

    @classmethod
    def under(cls, home: Folder) -> "Locations":
        return cls(*[home / location.name for location in fields(cls)])


def make_run_label(started_at: datetime) -> str:
    """Label a run by the start of its collection interval, so retries within the interval share a label."""
    interval_start = (
        started_at - (started_at - datetime.fromtimestamp(0, UTC)) % COLLECTION_INTERVAL
    )
    return f"{interval_start.astimezone(UTC):%Y%m%dT%H%M}Z"


def collect(
    responses: DataFrame, topic: Topic, locations: Locations, run_label: str
) -> None:
    """Store a run's responses, publish their readings and record the failures."""
    publish_readings(
        store_responses(responses, locations.responses, run_label),
        topic,
        locations.failures,
        run_label,
    )


def run_collection(
    responses: DataFrame, topic: Topic, locations: Locations, run_label: str
) -> DataFrame:
    """Collect and publish readings, write to the monitoring sinks, list the indices, and ingest into the lake.

    Returns the cumulative `row_count` of each `stage`. If collection fails, messages from earlier runs still reach
    monitoring and the lake before the error is re-raised. Retrying with the same `run_label` is idempotent:
    it completes the remaining work without writing duplicates.
    """
    stores = MonitoringStores(locations.monitoring)
    try:
        collect(responses, topic, locations, run_label)
    except Exception:
        log.error(
            "collection failed in run %s; going on with the messages already published",
            run_label,
        )
        raise
    finally:
        fan_out(topic, stores.sinks(), stores.progress)
        summarise_indices(stores.index.read()).show(truncate=False)
        ingest(topic, locations.lake, locations.lake_progress, pace=AVAILABLE_NOW)

    lake = read_lake(locations.lake)
    verify_write(lake)
    stages = {
        "responses": Table(locations.responses, RESPONSE_COLUMNS).read(),
        "failed": Table(locations.failures, RESPONSE_COLUMNS).read(),
        "published": topic.read(),
        "index": stores.index.read(),
        "list": stores.list.read(),
        "lake": lake,
        "lake_with_temperature": lake.filter("temperature IS NOT NULL"),
    }
    return union_all(
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )
