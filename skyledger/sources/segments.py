"""Ordered Parquet file streams and replay of historical data."""

import math
import re
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyledger.operators.skew import estimated_bytes
from skyledger.sources.folders import Folder, new_scratch_folder

SEGMENT_ROWS = 1_000_000
_SEGMENT_NAME = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")
_MIN_SEGMENT_BYTES = 2**19
_BATCH_BYTES_PER_CORE = 2**27
_SORT_BYTES_PER_TASK = 2**25
_UNKNOWN_BYTES = 2**52
_MAX_CONCURRENT_CALLS = 32


def set_sequential_mtimes(folder: Folder) -> None:
    """Assign increasing modification times to new part files, ordered by task and then by file index.

    The file stream source processes the oldest files first, so this preserves the order of sorted output.
    """
    names = sorted(
        folder.names("part-*"),
        key=lambda name: [*map(int, _SEGMENT_NAME.match(name).groups())],
    )
    if not names:
        return
    now_ms = time.time_ns() // 1_000_000
    files = [folder / name for name in names]
    mtimes = range(now_ms, now_ms + len(names))
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(Folder.set_modified, files, mtimes))
    if files[-1].modified() != mtimes[-1]:
        raise OSError(
            f"the file system does not keep modification times in milliseconds: {folder.path}"
        )
    # Wait for the clock to pass the last assigned mtime, so subsequent files sort after these.
    time.sleep(max(mtimes.stop / 1000 - time.time(), 0))


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that streams files oldest first.

    Without `files_per_batch`, micro-batches are capped by size so they fit the cluster and are cheap to retry.
    """
    # By default, Spark ignores unprocessed files more than a week older than the newest processed file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


def stream_files(
    location: Folder,
    schema: StructType | str,
    files_per_batch: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a folder recursively."""
    reader = build_file_stream_reader(location.spark, schema, files_per_batch)
    reader = reader.options(
        recursiveFileLookup=True, ignoreMissingFiles=not fail_on_data_loss
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    parent, slash, name = location.path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def replay(df: DataFrame, order_by: Sequence[str], min_batches: int = 2) -> DataFrame:
    """Replay a DataFrame in the arrival order given by `order_by`, to run a streaming job on historical data.

    Ordering is preserved across micro-batches. Each batch reads at most one segment per core,
    so the job's state stays as small as it would on a live stream with the same throughput.
    """
    spark = df.sparkSession
    size_bytes = max(estimated_bytes(df), 1)
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / _MIN_SEGMENT_BYTES / min_batches),
    )
    # The planner reports a very large default size for DataFrames that are not backed by files.
    partitions_by_size = (
        math.ceil(size_bytes / _SORT_BYTES_PER_TASK)
        if size_bytes < _UNKNOWN_BYTES
        else 0
    )
    sorted_df = df.repartitionByRange(
        max(min_batches * files_per_batch, partitions_by_size), *order_by
    ).sortWithinPartitions(*order_by)
    folder = new_scratch_folder(spark)
    sorted_df.write.option("maxRecordsPerFile", SEGMENT_ROWS).parquet(
        folder.path, mode="append"
    )
    set_sequential_mtimes(folder)
    return stream_files(folder, df.schema, files_per_batch)
