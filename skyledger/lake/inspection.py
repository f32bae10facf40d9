"""Data profiling for the lake: counts, previews, samples and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import MEASURES, finite_or_null, is_finite
from skyledger.functions.times import utc_date
from skyledger.schemas import SITE_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"))


def preview(df: DataFrame, limit: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `limit` rows. The selection is non-deterministic without `order_by`."""
    return (df.orderBy(*order_by) if order_by else df).limit(limit)


def verify_write(lake: DataFrame, preview_rows: int = 10) -> int:
    """Print the lake's row count and, unless it is empty, a preview of its rows. Return the count."""
    (total,) = row_count(lake).first()
    print(f"The lake holds {total} rows.")
    if total:
        preview(lake, preview_rows).show(preview_rows, truncate=False)
    return total


def describe_readings(readings: DataFrame) -> DataFrame:
    """Compute counts and summary statistics for each measure in a single pass.

    Unlike in `DataFrame.describe`, results are numeric, and NaN and infinities are counted separately and excluded
    from the statistics.
    """
    measure_stats = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("total_rows"),
            F.count(name).alias("non_null"),
            F.count_if(~is_finite(name)).alias("non_finite"),
            F.avg(finite_or_null(name)).alias("mean_value"),
            F.stddev_samp(finite_or_null(name)).alias("stddev_value"),
            F.min(finite_or_null(name)).cast("double").alias("min_value"),
            F.max(finite_or_null(name)).cast("double").alias("max_value"),
        )
        for name in MEASURES
    ]
    return readings.agg(F.array(*measure_stats).alias("measures")).select(
        F.inline("measures")
    )


def sample_per_site(
    readings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each site uniformly without replacement. The result depends only on the ids and the seed.

    Spark also applies the rank limit before the shuffle, so each task emits at most `sample_size` rows per site.
    """
    window = Window.partitionBy(*SITE_KEY).orderBy(
        F.xxhash64(F.lit(seed), "reading_id"), "reading_id"
    )
    sampled = readings.withColumn("draw_no", F.row_number().over(window)).filter(
        F.col("draw_no") <= sample_size
    )
    return sampled.join(
        readings.groupBy(*SITE_KEY).agg(F.count("*").alias("site_rows")), list(SITE_KEY)
    )


def weekly_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles of each measure's finite values per UTC week, using mergeable sketches."""
    day = utc_date("observed_at")
    sketches = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(name),
                list(quantiles.values()),
                round(1 / relative_error),
            ).alias("values"),
        )
        for name in MEASURES
    ]
    return (
        readings.filter("observed_at IS NOT NULL")
        .groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(F.array(*sketches).alias("measures"))
        .select("week_start", F.inline("measures"))
        .filter("value_count > 0")
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )
