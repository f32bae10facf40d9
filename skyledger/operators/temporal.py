"""Temporal joins and windows that avoid quadratic row comparisons over long time ranges."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.functions.times import DAY, HOUR, to_micros, period_index
from skyledger.operators.sequences import (
    MERGE_FUNCTIONS,
    AggregateSpec,
    chunk_width,
    with_running_aggregates,
)
from skyledger.operators.skew import SALT, HotKeys, join_lookup
from skyledger.sources.folders import materialize

# Up to this row count, brute-force comparison is the cheapest approach.
_SMALL_ROW_COUNT = 64


def as_of_join(
    df: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
    history_df: DataFrame,
    valid_from_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add the attributes of the key's latest `history_df` row with `valid_from_col` at or before `time_col`.

    `history_df` must have one row per key and non-null `valid_from_col`. Rows with no match or no timestamp get
    nulls. Short histories are joined as a lookup of validity periods, which avoids shuffling `df` if the lookup
    can be broadcast. Both sides are sorted into timelines only for keys with a long history.
    """
    attribute_cols = [
        name for name in history_df.columns if name not in (*keys, valid_from_col)
    ]
    output_cols = [*df.columns, *[f"_version.{name}" for name in attribute_cols]]
    versions_df = history_df.select(
        *keys,
        F.col(valid_from_col).alias("_since"),
        F.struct(valid_from_col, *attribute_cols).alias("_version"),
    )
    long_history_keys_df = (
        versions_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > _SMALL_ROW_COUNT)
        .select(*keys)
    )
    if long_history_keys_df.isEmpty():
        return _join_on_validity_periods(
            df, time_col, id_cols, versions_df, keys
        ).select(*output_cols)

    long_history_keys_df = materialize(long_history_keys_df)
    period_input_df, timeline_input_df = (
        join_lookup(df, long_history_keys_df, keys, id_cols, how)
        for how in ("left_anti", "left_semi")
    )
    short_history_df, long_history_df = (
        join_lookup(versions_df, long_history_keys_df, keys, ["_since"], how)
        for how in ("left_anti", "left_semi")
    )
    period_joined_df = _join_on_validity_periods(
        period_input_df, time_col, id_cols, short_history_df, keys
    )
    timeline_joined_df = _join_via_timelines(
        timeline_input_df,
        time_col,
        id_cols,
        long_history_df.withColumnRenamed("_since", time_col),
        keys,
    )
    return period_joined_df.select(*output_cols).unionByName(
        timeline_joined_df.select(*output_cols)
    )


def with_rolling_24h_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_cols: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    rows_per_chunk: int = 50_000,
) -> DataFrame:
    """Add per-key aggregates over the window (t - 24 hours, t], where t is each row's timestamp.

    A sliding frame recomputes the whole window for every row, so it is used only for keys with few rows per
    day. For other keys, a window combines the tail of one chunk, the full chunks after it and the head of the
    current chunk, so each row is aggregated only a few times.
    """
    daily_counts_df = df.groupBy(*keys, period_index(time_col, DAY)).count()
    dense_keys_df = materialize(
        daily_counts_df.filter(F.col("count") > _SMALL_ROW_COUNT)
        .groupBy(*keys)
        .agg(F.max("count").alias("_peak"))
    )
    (max_daily_rows,) = dense_keys_df.agg(F.max("_peak")).first()

    window_24h = (
        Window.partitionBy(*keys).orderBy("_at").rangeBetween(1 - to_micros(DAY), 0)
    )
    sliding_aggs = {
        name: agg_fn(value).over(window_24h)
        for name, (agg_fn, value) in aggregates.items()
    }
    sparse_df = (
        join_lookup(df, dense_keys_df, keys, id_cols, "left_anti")
        if max_daily_rows
        else df
    )
    sparse_result_df = (
        sparse_df.withColumn("_at", F.unix_micros(time_col))
        .withColumns(sliding_aggs)
        .drop("_at")
    )
    if not max_daily_rows:
        return sparse_result_df

    dense_df = join_lookup(df, dense_keys_df, keys, id_cols, "left_semi")
    # A day in microseconds is divisible by 2^13, so chunk boundaries align across days.
    chunks_per_day = min(2 ** (max_daily_rows // rows_per_chunk).bit_length(), 2**13)
    rolling_aggs_df = _compute_rolling_24h_aggregates(
        dense_df, keys, time_col, aggregates, to_micros(DAY) // chunks_per_day
    )
    return sparse_result_df.unionByName(
        join_lookup(dense_df, rolling_aggs_df, [*keys, time_col], id_cols)
    )


def count_in_range(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_cols: Sequence[str],
    lookback: timedelta,
    lookahead: timedelta,
) -> DataFrame:
    """Add the count (`matches`) and earliest time (`first_match`) of the key's events in each row's time range.

    The range is [t - `lookback`, t + `lookahead`], inclusive, where t is the row's timestamp. The count is the
    difference between reverse-chronological running counts at the two bounds, so the cost scales with the sum
    of the two sides rather than their product, even with many duplicates.
    """
    negated_time = -F.unix_micros(time_col)
    event_counts_df = events_df.groupBy(*keys, negated_time.alias("_age")).agg(
        F.count("*").alias("_events")
    )
    bounds = F.array(
        F.struct(
            (negated_time - to_micros(lookahead) - 1).alias("_age"),
            F.lit(-1).alias("_sign"),
        ),
        F.struct(
            (negated_time + to_micros(lookback)).alias("_age"), F.lit(1).alias("_sign")
        ),
    )
    probes_df = (
        df.select(*keys, time_col).distinct().select(*keys, time_col, F.inline(bounds))
    )
    timeline_df = probes_df.unionByName(event_counts_df, allowMissingColumns=True)

    is_probe = F.col("_sign").isNotNull()
    hot_keys = HotKeys.find(df.select(*keys).unionByName(events_df.select(*keys)), keys)
    running_counts_df = with_running_aggregates(
        timeline_df.withColumn("_is_probe", is_probe),
        keys,
        ["_age", "_is_probe"],
        [floor_div("_age", hot_keys.by_count(lambda _: to_micros(HOUR)))],
        {
            "_passed": (F.sum, F.col("_events")),
            "_oldest": (F.max, F.when(~is_probe, F.col("_age"))),
        },
    )
    match_count = F.sum(F.col("_sign") * F.coalesce("_passed", F.lit(0)))
    first_match = F.when(match_count > 0, F.timestamp_micros(-F.max("_oldest")))
    range_counts = running_counts_df.filter(is_probe).groupBy(*keys, time_col)
    range_counts = range_counts.agg(
        match_count.alias("matches"), first_match.alias("first_match")
    )
    return join_lookup(df, range_counts, [*keys, time_col], id_cols)


def _join_on_validity_periods(
    df: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
    versions_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    periods_df = versions_df.withColumn(
        "_until", F.lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))
    )
    in_period = F.expr(
        f"_since <= {time_col} AND (_until IS NULL OR {time_col} < _until)"
    )
    return join_lookup(df, periods_df, keys, id_cols, "left", condition=in_period)


def _join_via_timelines(
    df: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
    versions_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Union both sides and forward-fill versions, salting hot keys and chunking very long histories by time."""
    hot_keys = HotKeys.find(df, keys)
    timelines_df = hot_keys.scatter(df, id_cols).unionByName(
        hot_keys.replicate(versions_df), allowMissingColumns=True
    )
    # Null timestamps sort first, and a version sorts before input rows with the same timestamp.
    chunk_expr = floor_div(
        F.coalesce(F.unix_micros(time_col), F.lit(-(2**62))),
        chunk_width(HotKeys.find(versions_df, keys)),
    )
    filled_df = with_running_aggregates(
        timelines_df.withColumn("_is_row", F.isnull("_version")),
        [*keys, SALT],
        [time_col, "_is_row"],
        [chunk_expr],
        {"_in_force": (F.max, F.col("_version"))},
    )
    return filled_df.filter("_is_row").withColumn("_version", F.col("_in_force"))


def _compute_rolling_24h_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, AggregateSpec],
    width_micros: int,
) -> DataFrame:
    """Compute rolling 24-hour aggregates per key and distinct timestamp, using chunks of `width_micros`."""
    partial_aggs = {
        name: (agg_fn, F.col(name)) for name, (agg_fn, _) in aggregates.items()
    }
    timestamp_aggs_df = _aggregate_by_time(
        df, keys, F.unix_micros(time_col), aggregates
    )
    rolling_aggs_df = _aggregate_boundary_chunks(
        timestamp_aggs_df, keys, width_micros, partial_aggs, include_own=True
    )
    if width_micros < to_micros(DAY):
        chunk_start = floor_div("_at", width_micros) * width_micros
        chunk_aggs_df = _aggregate_by_time(
            timestamp_aggs_df, keys, chunk_start, partial_aggs
        )
        interior_aggs_df = _aggregate_boundary_chunks(
            chunk_aggs_df, keys, to_micros(DAY), partial_aggs, include_own=False
        )
        interior_aggs_df = interior_aggs_df.select(
            *keys, F.col("_at").alias("_start"), F.struct(*aggregates).alias("_between")
        )
        merged_aggs = {
            name: MERGE_FUNCTIONS[agg_fn](F.col(name), F.col(f"_between.{name}"))
            for name, (agg_fn, _) in aggregates.items()
        }
        rolling_aggs_df = (
            rolling_aggs_df.withColumn("_start", chunk_start)
            .join(interior_aggs_df, [*keys, "_start"])
            .withColumns(merged_aggs)
        )
    return rolling_aggs_df.select(
        *keys, F.timestamp_micros("_at").alias(time_col), *aggregates
    )


def _aggregate_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time_expr: Column,
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    grouped = df.groupBy(*keys, time_expr.alias("_at"))
    return grouped.agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )


def _aggregate_boundary_chunks(
    timestamp_aggs_df: DataFrame,
    keys: Sequence[str],
    width_micros: int,
    aggregates: Mapping[str, AggregateSpec],
    include_own: bool,
) -> DataFrame:
    """Aggregate the head of each timestamp's chunk together with the tail of the chunk 24 hours earlier.

    Each timestamp emits a window entry event and, 24 hours later, an exit event. The tail of the earlier
    chunk then corresponds to the exit events remaining in the current chunk.
    """
    window_events = F.array(
        F.struct(F.col("_at"), F.lit(True).alias("_enters")),
        F.struct(
            (F.col("_at") + to_micros(DAY)).alias("_at"), F.lit(False).alias("_enters")
        ),
    )
    timeline_df = timestamp_aggs_df.select(
        *keys, *aggregates, F.inline(window_events)
    ).withColumn("_chunk", floor_div("_at", width_micros))
    chunk_window = Window.partitionBy(*keys, "_chunk")
    is_entry = F.col("_enters")
    head_window = chunk_window.orderBy("_at", "_enters").rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    tail_window = chunk_window.orderBy(F.desc("_at"), F.desc("_enters")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    merged_aggs = [
        MERGE_FUNCTIONS[agg_fn](
            agg_fn(F.when(is_entry, value)).over(head_window),
            agg_fn(F.when(~is_entry, value)).over(tail_window),
        ).alias(name)
        for name, (agg_fn, value) in aggregates.items()
    ]
    return (
        timeline_df.select(*keys, "_at", "_enters", *merged_aggs)
        .filter(is_entry)
        .drop("_enters")
    )
