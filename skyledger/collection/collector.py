"""Call the weather service, store its responses and publish the readings."""

from pyspark.sql import DataFrame

from skyledger.collection.messages import encode_messages
from skyledger.collection.responses import (
    extract_reading,
    split_responses,
    validate_responses,
)
from skyledger.functions.frames import cached
from skyledger.functions.geo import has_valid_coordinates
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import Folder
from skyledger.sources.table import Table
from skyledger.sources.topic import Topic
from skyledger.sources.weather_service import Service


def fetch_observations(sites: DataFrame, service: Service) -> DataFrame:
    """Call the service once per distinct site with valid coordinates. Calls are deferred until an action runs."""
    return service(sites.filter(has_valid_coordinates()).select(*SITE_KEY).distinct())


def store_responses(responses: DataFrame, folder: Folder, run_label: str) -> DataFrame:
    """Write a run's responses idempotently and read them back, so later actions do not call the service again."""
    table = Table(folder, responses.schema)
    table.append(responses, run_label)
    return table.read_commit(run_label)


def publish_readings(
    responses: DataFrame, topic: Topic, failures_folder: Folder, run_label: str
) -> None:
    """Publish one message per accepted response, and store failed responses with their status and reason."""
    with cached(validate_responses(responses)) as validated:
        accepted, failed = split_responses(validated)
        topic.publish(encode_messages(extract_reading(accepted)), run_label)
        Table(failures_folder, failed.schema).append(failed, run_label)
