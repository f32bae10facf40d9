"""Compaction and retention."""

import math
from collections import defaultdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.lake.series import observed_date
from skyledger.operators.merging import by_date
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import Folder
from skyledger.sources.table import Table


def compact(
    readings: DataFrame,
    lake_table: Table,
    min_file_rows: int = 100_000,
    max_file_rows: int = 5_000_000,
) -> None:
    """Compact readings into large files partitioned by observation date, preserving every row.

    Files are as large as the row limits allow while still giving each core a file to write. The staged output
    replaces the table only if the row count of every partition matches the input.
    """
    dated_df = readings.withColumn("observed_date", observed_date())
    row_counts = _rows_per_date(dated_df)
    total_rows = sum(row_counts.values())
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(max(total_rows // parallelism, min_file_rows), max_file_rows)

    dates_by_file_count = defaultdict(list)
    for date, row_count in row_counts.items():
        dates_by_file_count[math.ceil(row_count / rows_per_file)].append(date)
    file_count_cases = [
        F.when(lake_table.in_partitions(dates), n)
        for n, dates in dates_by_file_count.items()
        if n > 1
    ]
    salt = F.pmod(F.xxhash64("reading_id"), F.coalesce(*file_count_cases, F.lit(1)))

    def validate(staged: Folder) -> None:
        written_counts = _rows_per_date(
            staged.spark.read.schema(lake_table.schema).parquet(staged.path)
        )
        if mismatched_dates := {
            str(date) for date, _ in written_counts.items() ^ row_counts.items()
        }:
            raise RuntimeError(
                f"compaction changed the row counts of {', '.join(sorted(mismatched_dates))}"
            )

    output = dated_df.repartition(
        max(parallelism, 2 * total_rows // rows_per_file), "observed_date", salt
    )
    lake_table.replace(
        output.sortWithinPartitions("observed_date", *SITE_KEY, "observed_at"),
        before_commit=validate,
    )


def describe_layout(lake_table: Table) -> DataFrame:
    """Return the row count, source file count, id range and data file count of each date partition."""
    return (
        lake_table.read(file_column="data_file")
        .groupBy("observed_date", "source_file", "data_file")
        .agg(
            F.count("*").alias("rows"),
            F.min("reading_id").alias("lowest"),
            F.max("reading_id").alias("highest"),
        )
        .groupBy("observed_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("source_file").alias("source_files"),
            F.min("lowest").alias("min_reading_id"),
            F.max("highest").alias("max_reading_id"),
            F.count_distinct("data_file").alias("files_written"),
        )
    )


def archive_expired_readings(
    lake_table: Table, archive_table: Table, cutoff: datetime
) -> None:
    """Move readings older than `cutoff` to the archive table, which is also partitioned by date.

    The archive is written first and already archived rows are skipped, so the job is idempotent and safe to
    interrupt. Later partitions are pruned, and only the cutoff date and null date partitions are rewritten.
    """
    date = F.col("observed_date")
    is_expired = _retention_timestamp() < cutoff
    lake_df = lake_table.read()
    dates = lake_table.partitions_of(
        lake_df.filter((date.isNull() | (date <= utc_date(F.lit(cutoff)))) & is_expired)
    )
    if not dates:
        return
    affected_df = lake_table.read_partitions(dates)
    archived_df = archive_table.read_partitions(dates)
    archive_table.append(
        affected_df.filter(is_expired).join(archived_df, "reading_id", "left_anti")
    )
    lake_table.replace_partitions(
        by_date(affected_df.filter(~is_expired), "observed_date"), dates
    )


def summarise_retention(lake_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return the archived and retained row counts and the oldest retained timestamp for each site."""
    retained_df = lake_df.select(*SITE_KEY, _retention_timestamp().alias("kept_time"))
    return (
        retained_df.unionByName(archive_df.select(*SITE_KEY), allowMissingColumns=True)
        .groupBy(*SITE_KEY)
        .agg(
            F.count_if(F.isnull("kept_time")).alias("archived"),
            F.count("kept_time").alias("kept"),
            F.min("kept_time").alias("oldest_kept"),
        )
    )


def _retention_timestamp() -> Column:
    return F.coalesce("observed_at", "ingested_at")


def _rows_per_date(df: DataFrame) -> dict[str | None, int]:
    """Collect one row count per date partition. The result is no larger than Spark's own partition listing."""
    return dict(df.groupBy(F.col("observed_date").cast("string")).count().collect())
