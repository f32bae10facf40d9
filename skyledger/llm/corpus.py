"""Corpus loading and column expressions shared by the corpus operators."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Resolve a vocabulary file in `directory` (default `$TOKENIZER_DIR`). Executors get its contents with tasks."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 8 MB, unless the session already configures a size.

    A task holds several off-heap copies of each batch, but processes only a few megabytes of it at a time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8000k")


def sanitised_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a key that identifies a document even if ids are null or duplicated. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def select_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Select columns, evaluating each once per row. With a plain select, Spark may recompute them per array element."""
    return df.select(
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        )
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each document's `key` and a `row` struct of its columns, avoiding collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def unpack_rows(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct and append `result_columns`, overwriting any columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name: column.alias(name) for name, column in (result_columns or {}).items()
    }
    return df.select(*columns.values())
