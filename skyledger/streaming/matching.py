"""Match lake readings to index documents, with each stream in its own arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import shift_time
from skyledger.monitoring.documents import indexed_readings
from skyledger.operators.temporal import count_in_range
from skyledger.schemas import SITE_KEY, SITE_COLUMNS
from skyledger.sources.folders import Folder, materialize
from skyledger.streaming.fold import StepResult, run_stateful_batches
from skyledger.streaming.lateness import get_max_timestamps
from skyledger.streaming.runner import AVAILABLE_NOW, Pace

_MATCH_SCHEMA = "reading_id bigint, matches bigint, first_indexed_at timestamp"
_ARRIVAL_SCHEMA = (
    f"reading_id bigint, {SITE_COLUMNS}, observed_at timestamp, arrived_at timestamp"
)


def index_matches(
    readings: DataFrame,
    docs: DataFrame,
    folder: Folder,
    lookback: timedelta = timedelta(hours=3),
    lookahead: timedelta = timedelta(hours=1),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count each reading's documents indexed between `lookback` before and `lookahead` after its ingestion.

    A stream-stream join would fan out on duplicate readings and documents, and would delay emitting the latest
    unmatched readings. Here a reading's result is finalized once both streams have advanced past it.
    """
    join_keys = [*SITE_KEY, "observed_at"]
    is_reading = F.col("reading_id").isNotNull()
    arrived_at = F.col("arrived_at")

    def update_state(batch_df: DataFrame, state_df: DataFrame) -> StepResult:
        events = materialize(batch_df.unionByName(state_df))
        arrival_times = F.when(is_reading, arrived_at), F.when(~is_reading, arrived_at)
        max_ingested_at, max_indexed_at = get_max_timestamps(events, *arrival_times)
        both_started = max_ingested_at.isNotNull() & max_indexed_at.isNotNull()
        watermark = F.least(max_ingested_at, shift_time(max_indexed_at, -lookahead))
        # A reading expires once no more matching documents can arrive, and a document once no reading can match it.
        is_expired = both_started & (
            arrived_at
            < F.when(is_reading, watermark).otherwise(shift_time(watermark, -lookback))
        )

        pending = events.filter(is_reading)
        indexed = events.filter(~is_reading)
        match_counts = count_in_range(
            pending,
            indexed,
            join_keys,
            "arrived_at",
            ["reading_id"],
            lookback,
            lookahead,
        )
        matches = materialize(
            match_counts.withColumnRenamed("first_match", "first_indexed_at")
        )
        return StepResult(
            matches.filter(is_expired),
            matches.filter(~is_expired),
            events.filter(~is_expired),
        )

    lake_stream = readings.filter("observed_at IS NOT NULL")
    lake_stream = lake_stream.selectExpr(
        "reading_id", *join_keys, "ingested_at AS arrived_at"
    )
    index_stream = indexed_readings(docs).withColumnRenamed("indexed_at", "arrived_at")
    combined_stream = lake_stream.unionByName(index_stream, allowMissingColumns=True)
    return run_stateful_batches(
        combined_stream, update_state, _MATCH_SCHEMA, _ARRIVAL_SCHEMA, folder, pace
    )
