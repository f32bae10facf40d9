"""Access to the lake's storage layouts: append-only, compacted by observation date, and single-site."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.measures import MEASURES
from skyledger.operators.numbering import number_rows
from skyledger.operators.skew import join_lookup
from skyledger.schemas import (
    DEFAULT_LATITUDE,
    DEFAULT_LONGITUDE,
    POSITION_KEY,
    POSITION_COLUMNS,
    READING_COLUMNS,
    SITE_KEY,
    SITE_COLUMNS,
    TABLE_SCHEMAS,
)
from skyledger.sources.folders import Folder
from skyledger.sources.segments import build_file_stream_reader
from skyledger.sources.table import Table

_INGESTED_SCHEMA = (
    f"{POSITION_COLUMNS}, msg_time timestamp, {READING_COLUMNS}, ingested_at timestamp"
)
_OFFSETS_PER_PARTITION = 2**48
_ROWS_PER_FILE = 2**32


def read_lake(lake: Folder) -> DataFrame:
    """Read the committed batches of the append-only lake: one row per message, with its partition and offset."""
    return lake.spark.read.schema(_INGESTED_SCHEMA).parquet(lake.path)


def scan_lake(lake: Folder) -> DataFrame:
    """Read the append-only lake as `lake_readings`, the schema that every analysis and loader expects."""
    return _with_reading_id(read_lake(lake))


def stream_lake(lake: Folder) -> DataFrame:
    """Read the append-only lake as a stream of `lake_readings` in arrival order, for the streaming jobs."""
    return _with_reading_id(
        build_file_stream_reader(lake.spark, _INGESTED_SCHEMA).parquet(lake.path)
    )


def read_message_fields(lake: Folder) -> DataFrame:
    """Read files containing the six message fields, renamed to lake columns. Missing coordinates are null."""
    column_mapping = {measure.message_key: name for name, measure in MEASURES.items()}
    schema = ", ".join(
        [
            SITE_COLUMNS,
            "timestamp timestamp",
            *[f"{key} float" for key in column_mapping],
        ]
    )
    return (
        lake.spark.read.schema(schema)
        .parquet(lake.path)
        .selectExpr(
            *SITE_KEY,
            "timestamp AS observed_at",
            *[f"{key} AS {name}" for key, name in column_mapping.items()],
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        )
    )


def fill_missing_site(df: DataFrame, site: Sequence[Decimal]) -> DataFrame:
    """Set both coordinates to `site` in rows where either is null."""
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    defaults = {
        name: F.lit(value).cast(df.schema[name].dataType)
        for name, value in zip(SITE_KEY, site)
    }
    return df.withColumns(
        {
            name: F.when(has_coordinates, F.col(name)).otherwise(defaults[name])
            for name in SITE_KEY
        }
    )


def scan_single_site_lake(
    lake: Folder, site: Sequence[Decimal] = (DEFAULT_LATITUDE, DEFAULT_LONGITUDE)
) -> DataFrame:
    """Read a single-site lake containing only the six message fields as `lake_readings`.

    Ids are derived from each row's index within its file, with files ordered by modification time.
    """
    df = read_message_fields(lake).selectExpr(
        "*",
        "_metadata.file_modification_time AS ingested_at",
        "_metadata.file_path",
        "_metadata.row_index",
    )
    file_key = ["ingested_at", "file_path"]
    numbered = join_lookup(
        df,
        number_rows(df.select(*file_key).distinct(), "file_no", 0, file_key),
        file_key,
        ["row_index"],
    )
    reading_id = F.col("file_no") * _ROWS_PER_FILE + F.col("row_index")
    return _as_lake_readings(
        fill_missing_site(numbered.withColumn("reading_id", reading_id), site)
    )


def open_dated_lake(folder: Folder) -> Table:
    """Open a lake of `lake_readings` rows partitioned by UTC `observed_date`."""
    return Table(
        folder,
        f"{TABLE_SCHEMAS['lake_readings']}, observed_date date",
        partition_by="observed_date",
    )


def with_batch_numbers(ingested: DataFrame) -> DataFrame:
    """Add `batch_no` to rows of the append-only lake, numbering the non-empty batches from 0."""
    batches = number_rows(
        ingested.select("ingested_at").distinct(), "batch_no", 0, ["ingested_at"]
    )
    return join_lookup(ingested, batches, ["ingested_at"], POSITION_KEY)


def _with_reading_id(ingested: DataFrame) -> DataFrame:
    """Pack the message's partition and offset into `reading_id`, using a negative hash if they overflow 63 bits."""
    partition, offset = map(F.col, POSITION_KEY)
    in_range = partition.between(
        0, 2**63 // _OFFSETS_PER_PARTITION - 1
    ) & offset.between(0, _OFFSETS_PER_PARTITION - 1)
    hashed = F.xxhash64(*POSITION_KEY).bitwiseOR(-(2**63))
    reading_id = (
        F.when(in_range, partition * _OFFSETS_PER_PARTITION + offset)
        .otherwise(hashed)
        .alias("reading_id")
    )
    return _as_lake_readings(
        ingested.select(
            "*", reading_id, F.col("_metadata.file_name").alias("source_file")
        )
    )


def _as_lake_readings(df: DataFrame) -> DataFrame:
    return df.select(*StructType.fromDDL(TABLE_SCHEMAS["lake_readings"]).names)
