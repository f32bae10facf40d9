"""Late data handling and watermarks for the streaming jobs.

Lateness is measured against each row's own `ingested_at`, so it does not depend on batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.times import to_micros, micros_between, shift_time
from skyledger.sources.folders import Folder
from skyledger.streaming.runner import parquet_writer

ALLOWED_LATENESS = timedelta(hours=24)


def is_within_allowed_lateness() -> Column:
    """Return whether the reading has an event time and arrived within the allowed lateness; never null."""
    return (
        micros_between("observed_at", "ingested_at") <= to_micros(ALLOWED_LATENESS)
    ).eqNullSafe(True)


def filter_late_and_watermark(readings: DataFrame) -> DataFrame:
    """Filter late rows out of an arrival-ordered stream and set a watermark that drops no remaining rows.

    A future-dated reading is kept but cannot advance the watermark further than its ingestion time would.
    Otherwise clock skew at one site would make other sites' readings late.
    """
    on_time = readings.filter(is_within_allowed_lateness()).withColumn(
        "_clock", F.least("observed_at", "ingested_at")
    )
    # Spark drops a row that lies exactly on the watermark, hence the extra second.
    delay = f"{ALLOWED_LATENESS.total_seconds() + 1:.0f} seconds"
    watermarked = on_time.withWatermark("_clock", delay)
    # Copy the watermark metadata to make `observed_at` the event-time column used for state eviction.
    return watermarked.withMetadata(
        "observed_at", watermarked.schema["_clock"].metadata
    ).drop("_clock")


def get_max_timestamps(batch_df: DataFrame, *time_cols: ColumnOrName) -> list[Column]:
    """Return the maximum of each timestamp column as a literal, which is null if the column has no values."""
    max_micros = batch_df.agg(
        *[F.max(F.unix_micros(time_col)) for time_col in time_cols]
    ).first()
    return [F.timestamp_micros(F.lit(value).cast("bigint")) for value in max_micros]


def get_batch_watermark(batch_df: DataFrame) -> Column:
    """Return the batch's watermark: a lower bound on the event time of on-time readings in later batches."""
    (max_ingested_at,) = get_max_timestamps(batch_df, "ingested_at")
    return shift_time(max_ingested_at, -ALLOWED_LATENESS)


def late_side_output(readings: DataFrame, folder: Folder) -> DataStreamWriter:
    """Build a writer that saves `late` and `untimed` rows as Parquet in the `late` subfolder."""
    reason = F.when(F.col("observed_at").isNull(), "untimed").otherwise("late")
    rejected = readings.filter(~is_within_allowed_lateness()).withColumn(
        "reason", reason
    )
    return parquet_writer(rejected, folder / "late", folder / "late_progress")
