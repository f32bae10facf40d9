"""Data quality checks for the lake: physical range checks and per-site time series checks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import any_true
from skyledger.functions.measures import (
    MEASURES,
    finite_or_null,
    is_finite,
    is_plausible,
)
from skyledger.functions.times import to_micros, micros_between
from skyledger.lake.series import (
    unpivot_finite_values,
    series_with_lag_and_lead,
    observed_date,
    skewed_site_chunk,
    filter_valid_readings,
)
from skyledger.operators.sequences import find_equal_value_runs
from skyledger.schemas import SITE_KEY


def classify_values(readings: DataFrame) -> DataFrame:
    """Count the missing, non-finite, too low, too high and plausible values per site and measure."""
    counts = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count_if(F.isnull(name)).alias("missing"),
            F.count_if(~is_finite(name)).alias("non_finite"),
            F.count_if(finite_or_null(name) < measure.lowest).alias("too_low"),
            F.count_if(finite_or_null(name) > measure.highest).alias("too_high"),
            F.count_if(is_plausible(name)).alias("plausible"),
        )
        for name, measure in MEASURES.items()
    ]
    return (
        readings.groupBy(*SITE_KEY)
        .agg(F.array(*counts).alias("tallies"))
        .select(*SITE_KEY, F.inline("tallies"))
    )


def find_spikes(
    readings: DataFrame, threshold: float = 8, max_gap: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find temperatures more than `threshold` above, or below, both adjacent readings, each within `max_gap`."""
    temperature = F.col("temperature").cast("double")
    deltas = [
        temperature - F.col(f"{side}.temperature") for side in ("previous", "next")
    ]
    return (
        series_with_lag_and_lead(readings, "temperature")
        .filter(
            micros_between("previous.observed_at", "observed_at") <= to_micros(max_gap)
        )
        .filter(micros_between("observed_at", "next.observed_at") <= to_micros(max_gap))
        .filter((F.least(*deltas) > threshold) | (F.greatest(*deltas) < -threshold))
        .selectExpr(
            "reading_id",
            *SITE_KEY,
            "observed_at",
            "temperature",
            "previous.temperature AS previous_temperature",
            "next.temperature AS next_temperature",
        )
    )


def find_stuck_values(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature", "windspeed"),
    min_readings: int = 4,
) -> DataFrame:
    """Find runs in which a site reports an identical finite value at consecutive timestamps."""
    observation_key = [*SITE_KEY, "observed_at"]
    series_key = [*SITE_KEY, "measure"]
    last_finite = [
        F.max_by(name, F.when(is_finite(name), F.col("reading_id"))).alias(name)
        for name in measures
    ]
    values = unpivot_finite_values(
        filter_valid_readings(readings).groupBy(*observation_key).agg(*last_finite),
        observation_key,
        measures,
    )
    runs = find_equal_value_runs(
        values,
        series_key,
        "observed_at",
        skewed_site_chunk(readings, "observed_at"),
        "value",
        min_readings,
    )
    return runs.selectExpr(
        *series_key,
        "first AS first_at",
        "last AS last_at",
        "length AS readings",
        "value AS stuck_value",
    )


def count_duplicates(readings: DataFrame) -> DataFrame:
    """Count duplicated observations per site and UTC date, split into `resent` (unchanged) and `revised`."""
    row_count = F.count("*")
    is_revised = any_true(
        (F.min(name) != F.max(name)) | F.count(name).between(1, row_count - 1)
        for name in MEASURES
    )
    return (
        filter_valid_readings(readings)
        .groupBy(*SITE_KEY, "observed_at")
        .agg(row_count.alias("copies"), is_revised.alias("is_revised"))
        .filter("copies > 1")
        .groupBy(*SITE_KEY, observed_date())
        .agg(
            F.count_if(~F.col("is_revised")).alias("resent"),
            F.count_if("is_revised").alias("revised"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
        )
    )
