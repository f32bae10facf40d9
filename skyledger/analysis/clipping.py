"""Robust site baselines by sigma clipping: drop outliers and recompute the statistics until convergence."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.frames import union_all
from skyledger.lake.series import unpivot_finite_values
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY, SITE_COLUMNS
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

_SERIES_KEY = [*SITE_KEY, "measure"]
_STAT_COLUMNS = ["value_count", "kept_count", "rounds", "mean_value", "stddev_value"]
_BASELINE_SCHEMA = (
    f"{SITE_COLUMNS}, measure string, value_count bigint, kept_count bigint, rounds int, mean_value double, "
    "stddev_value double"
)


def compute_sigma_clipped_baselines(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature", "humidity"),
    deviations: float = 3,
    values_per_task: int = 100_000,
) -> DataFrame:
    """Return the mean and sample standard deviation per site and measure, iteratively clipped at `deviations` sigma.

    Each series is first aggregated into a histogram. Series with at most `values_per_task` distinct values are
    clipped within a single task. Larger series stay distributed and require a Spark job per iteration.
    """
    histogram = materialize(
        unpivot_finite_values(readings, SITE_KEY, measures)
        .groupBy(*_SERIES_KEY, "value")
        .count()
    )
    sizes = histogram.groupBy(*_SERIES_KEY).agg(
        F.count("*").alias("size"), F.sum("count").alias("value_count")
    )
    large_series = materialize(
        sizes.where(F.col("size") > values_per_task).drop("size")
    )
    if large_series.isEmpty():
        return _sigma_clip_local(histogram, deviations)
    small_hist = join_lookup(
        histogram, large_series, _SERIES_KEY, ["value"], "left_anti"
    )
    large_hist = join_lookup(histogram, large_series, _SERIES_KEY, ["value"])
    return _sigma_clip_local(small_hist, deviations).unionByName(
        _sigma_clip_distributed(large_hist, deviations)
    )


def _sigma_clip_local(histogram: DataFrame, deviations: float) -> DataFrame:
    register_module_by_value(__name__)
    bins = histogram.groupBy(*_SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("bins")
    )
    series = bins.selectExpr(
        *_SERIES_KEY, "bins.value AS values", "bins.count AS counts"
    )
    return series.mapInPandas(
        partial(_sigma_clip_batches, deviations=deviations), _BASELINE_SCHEMA
    )


def _sigma_clip_batches(
    batches: Iterator[pd.DataFrame], deviations: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        stats = [
            _sigma_clip(values, counts, deviations)
            for values, counts in zip(batch["values"], batch["counts"])
        ]
        yield batch[_SERIES_KEY].join(pd.DataFrame(stats, batch.index, _STAT_COLUMNS))


def _sigma_clip(values: np.ndarray, counts: np.ndarray, deviations: float) -> tuple:
    values = values.astype(np.float64)
    initial_count = counts.sum()
    iterations = 0
    while True:
        kept_count = counts.sum()
        mean = np.average(values, weights=counts)
        stddev = (
            np.sqrt((counts * (values - mean) ** 2).sum() / (kept_count - 1))
            if kept_count > 1
            else np.nan
        )
        is_outlier = np.abs(values - mean) > deviations * stddev
        if not is_outlier.any():
            return initial_count, kept_count, iterations, mean, stddev
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def _sigma_clip_distributed(histogram: DataFrame, deviations: float) -> DataFrame:
    value = F.col("value").cast("double")
    count = F.col("count")
    mean = F.col("mean_value")
    has_converged = ~(
        F.col("farthest") > deviations * F.col("stddev_value")
    ).eqNullSafe(True)
    results, remaining = [], materialize(histogram)
    while not remaining.isEmpty():
        means = remaining.groupBy(*_SERIES_KEY).agg(
            (F.sum(value * count) / F.sum(count)).alias("mean_value")
        )
        moments = materialize(
            join_lookup(remaining, materialize(means), _SERIES_KEY, ["value"])
            .groupBy(*_SERIES_KEY, "value_count", "mean_value")
            .agg(
                F.sum(count).alias("kept_count"),
                F.sqrt(
                    F.try_divide(F.sum(count * (value - mean) ** 2), F.sum(count) - 1)
                ).alias("stddev_value"),
                F.max(F.abs(value - mean)).alias("farthest"),
                F.lit(len(results)).alias("rounds"),
            )
        )
        results.append(
            moments.where(has_converged).select(*_SERIES_KEY, *_STAT_COLUMNS)
        )
        unconverged_stats = moments.where(~has_converged).select(
            *_SERIES_KEY, "mean_value", "stddev_value"
        )
        inliers = join_lookup(remaining, unconverged_stats, _SERIES_KEY, ["value"])
        inliers = inliers.where(
            F.abs(value - mean) <= deviations * F.col("stddev_value")
        )
        remaining = materialize(inliers.select(*histogram.columns))
    return union_all(results)
