"""Deduplicate rows by key and merge them into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.table import Table


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key. Tied rows must be identical.

    Unlike a window function, an aggregation partially deduplicates each key before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Scalar values allow a hash aggregate for numeric rows, whereas a struct would force a sort.
        return grouped.agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_columns]
        )
    return grouped.agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("row")
    ).select(*keys, "row.*")


def append_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], label: str | None = None
) -> None:
    """Append the rows whose key is not already in the table."""
    table.append_batch(df.join(table.read(), list(keys), "left_anti"), label)


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], label: str | None = None
) -> None:
    """Insert or replace rows by key. `changes` must have one row per key and is evaluated more than once.

    For partitioned tables, only affected date partitions are overwritten, so a key's date must never change.
    """
    if not table.partition_by:
        table.replace(_upsert_rows(table.read(), changes, keys), label)
    elif dates := table.partitions_of(changes):
        merged = _upsert_rows(table.read_partitions(dates), changes, keys)
        table.replace_partitions(by_date(merged, table.partition_by), dates, label)


def by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Rebalance by date to avoid small files. Spark splits any date that is too large for one task."""
    return df.hint("rebalance", date_column)


def _upsert_rows(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return existing.join(changes, list(keys), "left_anti").unionByName(
        changes.select(*existing.columns)
    )
