"""Dashboard datasets, reduced on the cluster before a page fetches them."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import MEASURES, finite_or_null, is_finite
from skyledger.functions.times import HOUR, floor_time
from skyledger.lake.series import observed_date, filter_valid_readings
from skyledger.lake.store import scan_lake
from skyledger.schemas import SITE_KEY, TABLE_SCHEMAS
from skyledger.sources.folders import Folder

CHARTED = ("temperature", "humidity")


class LakeView(NamedTuple):
    series: DataFrame
    newest: DataFrame


def load_lake_view(lake: Folder, num_latest: int = 20) -> LakeView:
    """Load all timestamped points and the latest readings of a live lake. Both are empty if it does not exist yet.

    Both DataFrames are a snapshot of the batches committed at call time, regardless of when they are evaluated.
    Access is read-only, so the lake's writer can keep running.
    """
    exists = bool(lake.names("_spark_metadata") or lake.names())
    readings = (
        scan_lake(lake)
        if exists
        else lake.spark.createDataFrame([], TABLE_SCHEMAS["lake_readings"])
    )
    return LakeView(chart_points(readings), get_latest_readings(readings, num_latest))


def chart_points(readings: DataFrame, measures: Sequence[str] = CHARTED) -> DataFrame:
    """Select the site, time and measures of each timestamped reading, without aggregating or downsampling."""
    return filter_valid_readings(readings).select(*SITE_KEY, "observed_at", *measures)


def get_latest_readings(readings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest readings by observation time, ranked in `recency`. Ties go to the higher id."""
    latest = (
        filter_valid_readings(readings)
        .orderBy(F.desc("observed_at"), F.desc("reading_id"))
        .limit(limit)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("observed_at", "reading_id", *SITE_KEY, *MEASURES)),
        asc=False,
    )
    ranked = latest.agg(sorted_rows.alias("rows")).select(
        F.posexplode("rows").alias("index", "row")
    )
    columns = [
        f"row.{name}" for name in ("reading_id", *SITE_KEY, "observed_at", *MEASURES)
    ]
    return ranked.selectExpr("index + 1 AS recency", *columns)


def time_series(
    readings: DataFrame, measures: Sequence[str] = CHARTED, interval: timedelta = HOUR
) -> DataFrame:
    """Average each measure's finite values per site and `bucket_start`. Empty buckets are omitted."""
    return (
        filter_valid_readings(readings)
        .groupBy(*SITE_KEY, floor_time("observed_at", interval).alias("bucket_start"))
        .agg(
            F.count("*").alias("readings"),
            *[F.avg(finite_or_null(name)).alias(f"mean_{name}") for name in measures],
        )
    )


def downsample(readings: DataFrame, measures: Sequence[str] = CHARTED) -> DataFrame:
    """Keep each day's first, last, minimum and maximum reading per site and measure. Ties go to the lowest id.

    A line through these four points per pixel column looks the same as the full series (M4; Jugel et al.,
    VLDB 2014). Each task sorts its input rows, so the measures stay in wide format, one row per reading,
    until the points are selected.
    """
    micros = F.unix_micros("observed_at")

    def select_m4_points(measure: str) -> Column:
        value = F.col(measure)
        point = F.struct("reading_id", "observed_at", value.alias("measure_value"))
        sort_keys = [
            F.when(is_finite(measure), F.struct(key, "reading_id"))
            for key in (micros, -micros, value, -value)
        ]
        m4_points = F.array(*[F.min_by(point, key) for key in sort_keys])
        return F.struct(F.lit(measure).alias("measure"), m4_points.alias("corners"))

    daily = (
        filter_valid_readings(readings)
        .groupBy(*SITE_KEY, observed_date())
        .agg(F.array(*map(select_m4_points, measures)).alias("series"))
    )
    points = daily.select(*SITE_KEY, F.inline("series")).withColumn(
        "point", F.explode(F.array_distinct("corners"))
    )
    return points.filter(F.isnotnull("point")).select(
        "measure",
        "point.reading_id",
        *SITE_KEY,
        "point.observed_at",
        "point.measure_value",
    )
