"""Filters and time series transformations shared by most lake analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import all_plausible, is_finite
from skyledger.functions.times import (
    COLLECTION_INTERVAL,
    DAY,
    period_index,
    period_start,
    utc_date,
)
from skyledger.operators.merging import get_latest_by_key
from skyledger.operators.sequences import time_chunk, with_adjacent_rows
from skyledger.operators.skew import HotKeys
from skyledger.schemas import SITE_KEY

SLOTS_PER_DAY = DAY // COLLECTION_INTERVAL


def filter_valid_readings(readings: DataFrame, *measures: str) -> DataFrame:
    """Keep the readings that have a timestamp and a plausible value for each of the given measures."""
    return readings.filter(F.col("observed_at").isNotNull() & all_plausible(measures))


def unpivot_finite_values(
    readings: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per reading and `measure`, keeping only rows with a finite `value`."""
    return readings.unpivot(
        list(id_columns), list(measures), "measure", "value"
    ).filter(is_finite("value"))


def series_with_lag_and_lead(readings: DataFrame, measure: str) -> DataFrame:
    """Return each site's valid values, one per timestamp, with the `previous` and `next` value in time.

    Readings are deduplicated by site and time, keeping the highest `reading_id`.
    """
    values = filter_valid_readings(readings, measure).select(
        *SITE_KEY, "observed_at", "reading_id", measure
    )
    deduplicated = get_latest_by_key(values, [*SITE_KEY, "observed_at"], ["reading_id"])
    return with_adjacent_rows(
        deduplicated,
        SITE_KEY,
        "observed_at",
        skewed_site_chunk(readings, "observed_at"),
        [measure],
    )


def skewed_site_chunk(df: DataFrame, time_column: str) -> Column:
    """Detect skewed sites (too many rows for one task) and return a chunk expression that splits them by time."""
    return time_chunk(HotKeys.find(df, SITE_KEY), time_column)


def daily_mean_temperatures(readings: DataFrame) -> DataFrame:
    """Average the plausible `temperature` values per site and UTC `observed_date`."""
    grouped = filter_valid_readings(readings, "temperature").groupBy(
        *SITE_KEY, observed_date()
    )
    return grouped.agg(F.avg("temperature").alias("temperature"))


def observed_date() -> Column:
    return utc_date("observed_at").alias("observed_date")


def slot() -> Column:
    """Return the index of the two-hour collection slot in which the reading was observed."""
    return period_index("observed_at", COLLECTION_INTERVAL).alias("slot")


def slot_start(index: Column) -> Column:
    return period_start(index, COLLECTION_INTERVAL)
