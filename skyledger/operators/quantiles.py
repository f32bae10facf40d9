"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.sources.folders import materialize

# Maps a group's value count to the 1-based rank of the value to select.
RankFunction = Callable[[Column], Column]


def percentile_rank(percentile: int) -> RankFunction:
    """Return a rank function for `percentile` using the nearest-rank method."""
    return lambda count: floor_div(count * percentile + 99, 100)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, RankFunction],
    bucket_width: int,
) -> DataFrame:
    """Return one row per group with the integer `value_column` at each named rank, ignoring nulls.

    Two passes avoid sorting whole groups. The first builds a histogram with buckets of `bucket_width` to locate
    the bucket containing each rank. The second counts the values in those buckets only.
    """
    bucketed = df.select(
        *keys, value_column, floor_div(value_column, bucket_width).alias("bucket")
    ).filter(F.isnotnull(value_column))
    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("bucket")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    target_ranks = [
        F.struct(
            F.lit(name).alias("name"),
            (rank_func(F.col("total")) - F.col("before")).alias("rank"),
        )
        for name, rank_func in ranks.items()
    ]
    target_buckets = histogram.select(
        *keys, "bucket", "size", F.inline(F.array(*target_ranks))
    ).filter("rank BETWEEN 1 AND size")

    return (
        bucketed.join(materialize(target_buckets), [*keys, "bucket"])
        .groupBy(*keys, "name", "rank", value_column)
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy(*keys, "name").orderBy(value_column)
            ),
        )
        .filter("reached >= rank")
        .groupBy(*keys)
        .agg(
            *[
                F.min(F.when(F.col("name") == name, F.col(value_column))).alias(name)
                for name in ranks
            ]
        )
    )
