"""Exactly-once stream writers, trigger policies and graceful query shutdown."""

import time
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.folders import Folder, has_checkpoint, temporary_tables

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Pace:
    """Trigger a micro-batch every `interval`, and stop between batches once `time_limit` has elapsed.

    With no time limit the query runs indefinitely. With no interval it processes all available data and stops.
    """

    interval: timedelta | None = timedelta(seconds=5)
    time_limit: timedelta | None = timedelta(seconds=60)


AVAILABLE_NOW = Pace(interval=None, time_limit=None)


@dataclass(frozen=True)
class Batch:
    """Micro-batch identifiers. A batch replayed after a failure has the same rows, `number` and `label`.

    The label includes the consumer name, so a new consumer's batches are not mistaken for replays.
    """

    number: int
    label: str


def parquet_writer(
    stream: DataFrame, folder: Folder, checkpoint: Folder
) -> DataStreamWriter:
    """Build a writer that appends Parquet through Spark's file sink, whose log excludes uncommitted batches."""
    if (folder / "_spark_metadata").names() and not has_checkpoint(checkpoint):
        # The sink would treat the new query's first batches as replays and silently drop them.
        raise FileExistsError(
            f"{folder.path} was written by a stream whose progress is not in {checkpoint.path}"
        )
    return stream.writeStream.format("parquet").options(
        path=folder.path, checkpointLocation=checkpoint.path
    )


def batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None], checkpoint: Folder
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `handler`, which must be idempotent per batch label."""
    consumer_name = _get_consumer_name(checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            handler(batch_df, Batch(batch_id, f"{consumer_name}-{batch_id}"))

    return stream.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(process_batch)


def run_streams(*writers: DataStreamWriter, pace: Pace = AVAILABLE_NOW) -> None:
    """Run queries concurrently from their checkpoints. The first error stops all queries and is re-raised."""
    deadline = (
        float("inf")
        if pace.time_limit is None
        else time.monotonic() + pace.time_limit.total_seconds()
    )
    with ExitStack() as cleanup:
        queries = []
        for writer in writers:
            queries.append(_apply_trigger(writer, pace.interval).start())
            cleanup.callback(queries[-1].stop)
        while queries and time.monotonic() < deadline:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
        for query in queries:
            _stop_between_batches(query)


def _apply_trigger(
    writer: DataStreamWriter, interval: timedelta | None
) -> DataStreamWriter:
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def _get_consumer_name(checkpoint: Folder) -> str:
    marker = checkpoint / "consumer"
    if not marker.names():
        (marker / uuid.uuid4().hex[:12]).create()
    return marker.names()[0]


def _stop_between_batches(query: StreamingQuery) -> None:
    def get_last_trigger_time() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_trigger = get_last_trigger_time()
    while get_last_trigger_time() == initial_trigger and (
        initial_trigger is None or query.status["isTriggerActive"]
    ):
        if query.awaitTermination(_POLL_SECONDS):
            break
    query.stop()
