"""Window functions over sequences that may be too large for a single task.

`Window.partitionBy(site)` sends all of a high-volume site's readings to one task. These operators split a hot
key into chunks that are windowed in parallel, then use per-chunk summaries to carry results across boundaries.

A chunk expression must be non-decreasing in the sequence's sort order. It is null for all rows of an unsplit
key, and such a key costs no more than with a plain window. Keys must not be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.functions.times import DAY, HOUR, to_micros
from skyledger.operators.skew import HotKeys

_ROWS_PER_CHUNK = 5_000_000
_CHUNK_WIDTHS = (HOUR, timedelta(minutes=5), timedelta(seconds=15))
_CHUNK = "_chunk"

# An aggregate function (`F.sum`, `F.max` or `F.min`) and its input column.
AggregateSpec = tuple[Callable[[Column], Column], Column]

# Maps each aggregate function to the function that merges two of its partial results.
MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


def chunk_width(hot_keys: HotKeys) -> Column:
    """Return each hot key's chunk width in microseconds.

    The width is one hour, or less if the key's rows would overload a task when concentrated in a single day.
    """

    def choose_width(row_count: int) -> int:
        candidate_widths = (
            width
            for width in _CHUNK_WIDTHS
            if row_count * (width / DAY) <= _ROWS_PER_CHUNK
        )
        return to_micros(next(candidate_widths, _CHUNK_WIDTHS[-1]))

    return hot_keys.by_count(choose_width)


def time_chunk(hot_keys: HotKeys, time_col: str) -> Column:
    """Return a chunk expression for sequences ordered by timestamp."""
    return floor_div(F.unix_micros(time_col), chunk_width(hot_keys))


def serial_chunk(hot_keys: HotKeys, serial_col: str) -> Column:
    """Return a chunk expression for sequences ordered by serial number.

    Chunk size and chunk count both scale with the square root of the key's row count.
    """
    return floor_div(
        serial_col, hot_keys.by_count(lambda row_count: 4 * math.isqrt(row_count))
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk_expr: Column,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` and `next` structs containing `order_col` and `columns` from the adjacent rows.

    `order_col` must be unique within a key. The structs are null at the ends of a sequence.
    """
    row_struct = F.struct(order_col, *columns)
    chunked_df = df.withColumn(_CHUNK, chunk_expr)
    cross_chunk_window = Window.partitionBy(*keys).orderBy(_CHUNK)
    boundary_neighbours_df = (
        chunked_df.filter(F.isnotnull(_CHUNK))
        .groupBy(*keys, _CHUNK)
        .agg(
            F.lag(F.max(row_struct)).over(cross_chunk_window).alias("_before"),
            F.lead(F.min(row_struct)).over(cross_chunk_window).alias("_after"),
        )
    )
    chunk_window = Window.partitionBy(*keys, _CHUNK).orderBy(order_col)
    return (
        chunked_df.withColumns(
            {
                "previous": F.lag(row_struct).over(chunk_window),
                "next": F.lead(row_struct).over(chunk_window),
            }
        )
        .join(boundary_neighbours_df, [*keys, _CHUNK], "left")
        .withColumns(
            {
                "previous": F.coalesce("previous", "_before"),
                "next": F.coalesce("next", "_after"),
            }
        )
        .drop(_CHUNK, "_before", "_after")
    )


def find_equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk_expr: Column,
    value_col: str,
    min_length: int,
) -> DataFrame:
    """Find maximal runs of equal, non-null values with at least `min_length` rows.

    Returns the keys, `value_col`, `first`, `last` and `length` for each run.
    """
    partial_runs_df = _find_runs_within_chunks(
        df.withColumn(_CHUNK, chunk_expr), keys, order_col, value_col, min_length
    )

    # Runs that touch a chunk boundary share one window partition per key for merging; the rest stay per chunk.
    merge_keys = [*keys, "_meeting"]
    merge_window = Window.partitionBy(*merge_keys).orderBy("first")
    is_continuation = (F.lag(value_col).over(merge_window) == F.col(value_col)) & (
        F.lag(_CHUNK).over(merge_window) != F.col(_CHUNK)
    )
    return (
        partial_runs_df.withColumn("_meeting", F.when(~F.col("at_cut"), F.col(_CHUNK)))
        .withColumn("start", F.when(~is_continuation.eqNullSafe(True), F.col("first")))
        .withColumn("start", F.max("start").over(merge_window))
        .groupBy(*merge_keys, F.col("start").alias("first"))
        .agg(
            F.min(value_col).alias(value_col),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(F.col("length") >= min_length)
        .drop("_meeting")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk_exprs: Sequence[Column],
    aggregates: Mapping[str, AggregateSpec],
    include_own: bool = True,
) -> DataFrame:
    """Add running sums, maxima or minima per key up to the current row, or null if the frame has no values.

    `chunk_exprs` is ordered from fine to coarse. Add a second level when a key has too many chunks for one task.
    """
    frame = (Window.unboundedPreceding, Window.currentRow if include_own else -1)
    if not chunk_exprs:
        running_window = (
            Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*frame)
        )
        return df.withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    chunk_col = f"{_CHUNK}{len(chunk_exprs)}"
    coarser_chunks = {
        f"{chunk_col}_within{level}": column
        for level, column in enumerate(chunk_exprs[1:])
    }
    prefix_cols = {name: f"{chunk_col}_before_{name}" for name in aggregates}
    chunked_df = df.withColumn(chunk_col, chunk_exprs[0])

    chunk_aggs_df = (
        chunked_df.filter(F.isnotnull(chunk_col))
        .groupBy(*keys, chunk_col)
        .agg(
            *[
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregates.items()
            ],
            *[F.min(column).alias(name) for name, column in coarser_chunks.items()],
        )
    )
    prefix_aggs_df = with_running_aggregates(
        chunk_aggs_df,
        keys,
        [chunk_col],
        [F.col(name) for name in coarser_chunks],
        {
            prefix_cols[name]: (agg_fn, F.col(name))
            for name, (agg_fn, _) in aggregates.items()
        },
        include_own=False,
    ).select(*keys, chunk_col, *prefix_cols.values())

    within_chunk_df = with_running_aggregates(
        chunked_df, [*keys, chunk_col], order_cols, [], aggregates, include_own
    )
    merged_aggs = {
        name: MERGE_FUNCTIONS[agg_fn](F.col(name), F.col(prefix_cols[name]))
        for name, (agg_fn, _) in aggregates.items()
    }
    return (
        within_chunk_df.join(prefix_aggs_df, [*keys, chunk_col], "left")
        .withColumns(merged_aggs)
        .drop(chunk_col, *prefix_cols.values())
    )


def _find_runs_within_chunks(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    min_length: int,
) -> DataFrame:
    """Find runs that reach `min_length` or touch a chunk boundary (`at_cut`), using only their first and last rows."""
    chunk_window = Window.partitionBy(*keys, _CHUNK).orderBy(order_col)
    prev_value = F.lag(value_col).over(chunk_window)
    next_value = F.lead(value_col).over(chunk_window)
    flagged_df = chunked_df.withColumns(
        {
            "before": prev_value,
            "after": next_value,
            "place": F.row_number().over(chunk_window),
        }
    )
    flagged_df = flagged_df.selectExpr(
        "*",
        f"NOT before <=> {value_col} AS starts",
        f"NOT after <=> {value_col} AS ends",
        f"{_CHUNK} IS NOT NULL AND (before IS NULL OR after IS NULL) AS at_cut",
    )
    current_row = F.struct(order_col, "place", "at_cut")
    return (
        flagged_df.filter(f"starts != ends OR at_cut OR starts AND {min_length} <= 1")
        .withColumn(
            "end",
            F.when(F.col("ends"), current_row).otherwise(
                F.lead(current_row).over(chunk_window)
            ),
        )
        .filter("starts")
        .selectExpr(
            *keys,
            _CHUNK,
            value_col,
            f"{order_col} AS first",
            f"end.{order_col} AS last",
            "end.place - place + 1 AS length",
            "at_cut OR end.at_cut AS at_cut",
        )
        .filter(F.col("at_cut") | (F.col("length") >= min_length))
    )
