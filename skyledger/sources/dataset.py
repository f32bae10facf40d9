"""Readers for a dataset: a folder that stores each table as a `<name>.parquet` file or subfolder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.folders import Folder
from skyledger.sources.segments import stream_files
from skyledger.sources.topic import RetainedLog


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a Parquet footer scan and supports empty tables."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _table_path(spark, data_dir, name).path
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, with no ordering guarantee."""
    # The batch read fails fast if the table is missing; a stream would silently return no rows.
    return stream_files(
        _table_path(spark, data_dir, name), read_table(spark, data_dir, name).schema
    )


def load_retained_topic(spark: SparkSession, data_dir: str) -> RetainedLog:
    """Return the dataset's messages as a topic that consumers can subscribe to."""
    return RetainedLog(_table_path(spark, data_dir, "topic_messages"))


def _table_path(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"
