"""Assign sequential row numbers without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import integer_array
from skyledger.sources.folders import materialize
from skyledger.sources.table import Table

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33
_ROW_MASK = 2**_ROW_BITS - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def number_rows(
    df: DataFrame, id_column: str, first: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Number rows consecutively from `first`, sorted by the unique key `order_by` or otherwise in input order.

    Rows are numbered within each partition, and only the partition counts are collected to compute offsets.
    The intermediate result is materialized so that row numbers are stable across evaluations.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    with_ids = materialize(
        ordered.withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_column, _ROW_BITS).cast("int")
    # Partition 0 always writes a file, so a single file needs no partition offsets.
    counts = (
        dict(with_ids.groupBy(partition_id).count().collect())
        if len(with_ids.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=first
    )
    return with_ids.withColumn(
        id_column,
        integer_array(offsets)[partition_id] + F.col(id_column).bitwiseAND(_ROW_MASK),
    )


def next_number(table: Table, id_column: str, if_empty: int = 1) -> int:
    """Return the maximum `id_column` plus one. IDs increase across commits, so the latest non-empty one suffices."""
    for commit_rows in table.newest_first():
        (max_id,) = commit_rows.agg(F.max(id_column)).first()
        if max_id is not None:
            return max_id + 1
    return if_empty
