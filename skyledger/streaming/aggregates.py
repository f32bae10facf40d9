"""Streaming jobs built on Spark's native stateful aggregations.

Partial aggregation combines a hot site's rows before the shuffle. The jobs run in update mode, so the latest
windows appear in the result before the watermark closes them. Each job stores its table and checkpoint
under `folder`, resumes from there, and returns a snapshot of the table when the run ends.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.collection.messages import payload_bytes
from skyledger.functions.json_text import is_object, decode_utf8
from skyledger.functions.measures import MEASURES, is_finite, plausible
from skyledger.functions.times import HOUR, floor_time
from skyledger.operators.merging import get_latest_by_key, upsert
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import Folder, materialize
from skyledger.sources.table import Table
from skyledger.streaming.lateness import late_side_output, filter_late_and_watermark
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    Batch,
    Pace,
    batch_writer,
    run_streams,
)

UNKNOWN_COUNTRY = "inconnu"


def deduplicate(
    readings: DataFrame, folder: Folder, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate readings by site and observation time, keeping the first to arrive.

    `dropDuplicates` would keep an arbitrary row within a batch and shuffle all duplicates to one task.
    """
    observations = (
        filter_late_and_watermark(readings)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SITE_KEY, "observed_at")
        .agg(
            F.min(F.struct("ingested_at", "reading_id", *MEASURES)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    columns = [
        "first.reading_id",
        *SITE_KEY,
        "observed_at",
        *[f"first.{name}" for name in MEASURES],
    ]
    deduplicated = observations.filter("is_new").select(*columns)
    table = Table(folder / "readings", deduplicated.schema)
    writer = _build_update_writer(
        deduplicated,
        table,
        lambda df, batch: table.append_batch(df, batch.label),
        folder,
    )
    run_streams(writer, late_side_output(readings, folder), pace=pace)
    return table.read()


def site_windows(
    readings: DataFrame,
    folder: Folder,
    width: str = "6 hours",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute temperature and humidity statistics per site over tumbling event-time windows."""
    temperature = plausible("temperature")
    windows = (
        filter_late_and_watermark(readings)
        .groupBy(*SITE_KEY, F.window("observed_at", width))
        .agg(
            F.count("*").alias("readings"),
            F.avg(temperature).alias("mean_temperature"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(plausible("humidity")).alias("mean_humidity"),
        )
    )
    side_outputs = [late_side_output(readings, folder)]
    return _write_changelog(
        _with_window_start(windows),
        [*SITE_KEY, "window_start"],
        folder,
        pace,
        side_outputs,
    )


def country_windows(
    readings: DataFrame,
    locations: DataFrame,
    folder: Folder,
    width: str = "6 hours",
    slide: str = "2 hours",
    history: DataFrame | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate rain and wind per country over sliding windows. Past readings in `history` identify hot sites."""
    countries = locations.groupBy(*SITE_KEY).agg(
        F.min_by("pays", "localisation_id").alias("pays")
    )
    enriched = join_lookup(
        readings, countries, SITE_KEY, ["reading_id"], "left", keys_like=history
    )
    windows = (
        filter_late_and_watermark(enriched.fillna({"pays": UNKNOWN_COUNTRY}))
        .groupBy("pays", F.window("observed_at", width, slide))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(plausible("rainintensity") > 0).alias("wet_readings"),
            F.max(plausible("windspeed")).alias("max_windspeed"),
        )
    )
    return _write_changelog(
        _with_window_start(windows), ["pays", "window_start"], folder, pace
    )


def current_conditions(
    readings: DataFrame, folder: Folder, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track each site's latest finite value of every measure by event time, regardless of arrival order."""
    recency = F.struct("observed_at", "reading_id")
    conditions = (
        readings.filter("observed_at IS NOT NULL")
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max("observed_at").alias("last_observed_at"),
            *[
                F.max_by(name, F.when(is_finite(name), recency)).alias(name)
                for name in MEASURES
            ],
        )
    )
    table = Table(folder / "conditions", conditions.schema)

    def upsert_changes(changes: DataFrame, batch: Batch) -> None:
        upsert(table, materialize(changes), SITE_KEY, batch.label)
        table.discard_own_superseded()

    run_streams(
        _build_update_writer(conditions, table, upsert_changes, folder), pace=pace
    )
    return table.read()


def topic_health(
    messages: DataFrame,
    folder: Folder,
    messages_per_unreadable: int = 50,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute hourly volume per partition, setting `alert` if over 1 in 50 messages (by default) is unreadable.

    Late messages are always counted, so there is no watermark. The state holds one row per partition and hour.
    """
    hourly_stats = (
        messages.groupBy(
            "partition_id", floor_time("msg_time", HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            F.count_if(~is_object(decode_utf8("msg_value"), allow_nan=True)).alias(
                "unreadable"
            ),
        )
        .withColumn(
            "alert", F.col("unreadable") * messages_per_unreadable > F.col("messages")
        )
    )
    return _write_changelog(hourly_stats, ["partition_id", "hour_start"], folder, pace)


def _with_window_start(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def _write_changelog(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    pace: Pace,
    side_outputs: Sequence[DataStreamWriter] = (),
) -> DataFrame:
    """Append each batch's updated aggregates to a changelog and return the latest version for each key."""
    table = Table(
        folder / "changes",
        agg_df.withColumn("batch_no", F.lit(0).cast("bigint")).schema,
    )

    def append_changes(changes: DataFrame, batch: Batch) -> None:
        table.append_batch(
            changes.withColumn("batch_no", F.lit(batch.number)), batch.label
        )

    run_streams(
        _build_update_writer(agg_df, table, append_changes, folder),
        *side_outputs,
        pace=pace,
    )
    return get_latest_by_key(table.read(), keys, ["batch_no"]).select(*agg_df.columns)


def _build_update_writer(
    agg_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Batch], None],
    folder: Folder,
) -> DataStreamWriter:
    def process_batch(changes: DataFrame, batch: Batch) -> None:
        if table.has_commit(batch.label):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            changes.write.format("noop").mode("append").save()
        else:
            write_batch(changes, batch)

    return batch_writer(agg_df, process_batch, folder / "progress").outputMode("update")
