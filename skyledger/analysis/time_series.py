"""Per-site time series analysis of weather readings."""

from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import clamp, floor_div
from skyledger.functions.measures import MEASURES, humidex, is_plausible
from skyledger.functions.times import COLLECTION_INTERVAL, DAY, HOUR, to_micros
from skyledger.lake.series import (
    series_with_lag_and_lead,
    observed_date,
    filter_valid_readings,
)
from skyledger.operators.temporal import with_rolling_24h_aggregates
from skyledger.schemas import SITE_KEY


def interpolate_hourly_temperatures(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Resample temperatures to whole UTC hours, interpolating linearly between readings at most `max_gap` apart."""
    hour_micros = to_micros(HOUR)
    start = F.unix_micros("observed_at")
    end = F.unix_micros("next.observed_at")
    # A reading covers [start, end), or only its own timestamp if there is no next reading within `max_gap`.
    inclusive_end = F.when(end - start <= to_micros(max_gap), end - 1).otherwise(start)
    first_hour = -floor_div(-start, hour_micros)
    last_hour = floor_div(inclusive_end, hour_micros)
    hourly_df = series_with_lag_and_lead(readings, "temperature").withColumn(
        "hour",
        F.explode(F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))),
    )

    elapsed = F.col("hour") * hour_micros - start
    start_value = F.col("temperature").cast("double")
    interpolated_value = start_value + (
        F.col("next.temperature") - start_value
    ) * elapsed / (end - start)
    return hourly_df.select(
        *SITE_KEY,
        F.timestamp_micros(F.col("hour") * hour_micros).alias("hour_start"),
        F.when(elapsed > 0, interpolated_value)
        .otherwise(start_value)
        .alias("temperature"),
        (elapsed > 0).alias("interpolated"),
    )


def rolling_temperature_stats(readings: DataFrame) -> DataFrame:
    """Return the site's mean, minimum and maximum temperature over a trailing 24-hour window for each reading."""
    temperature = F.col("temperature")
    aggregates = {
        "readings": (F.sum, F.lit(1)),
        "total": (F.sum, temperature),
        "min_temperature": (F.min, temperature),
        "max_temperature": (F.max, temperature),
    }
    valid_df = filter_valid_readings(readings, "temperature").select(
        "reading_id", *SITE_KEY, "observed_at", "temperature"
    )
    return with_rolling_24h_aggregates(
        valid_df, SITE_KEY, "observed_at", ["reading_id"], aggregates
    ).selectExpr(
        "reading_id",
        "readings",
        "total / readings AS mean_temperature",
        "min_temperature",
        "max_temperature",
    )


def daily_rain(
    readings: DataFrame, max_hold: timedelta = COLLECTION_INTERVAL
) -> DataFrame:
    """Sum rainfall per site and UTC date, forward-filling each intensity to the next reading for at most `max_hold`."""
    day_micros = to_micros(DAY)
    hour_micros = to_micros(HOUR)
    start = F.unix_micros("observed_at")
    end = F.least(F.unix_micros("next.observed_at"), start + to_micros(max_hold))
    daily_intervals = series_with_lag_and_lead(readings, "rainintensity").withColumn(
        "day",
        F.explode(
            F.sequence(floor_div(start, day_micros), floor_div(end - 1, day_micros))
        ),
    )
    duration = F.least(end, (F.col("day") + 1) * day_micros) - F.greatest(
        start, F.col("day") * day_micros
    )
    intensity = F.col("rainintensity").cast("double")
    return daily_intervals.groupBy(
        *SITE_KEY, F.date_from_unix_date(F.col("day").cast("int")).alias("rain_date")
    ).agg(
        (F.sum(duration) / hour_micros).alias("covered_hours"),
        (F.sum(F.when(intensity > 0, duration).otherwise(0)) / hour_micros).alias(
            "wet_hours"
        ),
        (F.sum(intensity * duration) / hour_micros).alias("rain_mm"),
    )


def find_heat_waves(
    readings: DataFrame, threshold: float = 32, min_days: int = 3
) -> DataFrame:
    """Find each site's runs of at least `min_days` consecutive UTC dates with a high at or above `threshold`."""
    hot_readings = filter_valid_readings(readings, "temperature").filter(
        F.col("temperature") >= threshold
    )
    daily_highs = hot_readings.groupBy(*SITE_KEY, observed_date()).agg(
        F.max("temperature").alias("high")
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive dates, so it identifies the run.
    wave_id = F.unix_date("observed_date") - F.row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy("observed_date")
    )
    return (
        daily_highs.withColumn("wave", wave_id)
        .groupBy(*SITE_KEY, "wave")
        .agg(
            F.min("observed_date").alias("first_date"),
            F.max("observed_date").alias("last_date"),
            F.count("*").cast("int").alias("hot_days"),
            F.max("high").alias("peak_temperature"),
            F.min_by("observed_date", F.struct(-F.col("high"), "observed_date")).alias(
                "peak_date"
            ),
        )
        .filter(F.col("hot_days") >= min_days)
        .drop("wave")
    )


def daily_humidex(readings: DataFrame, stress_threshold: float = 40) -> DataFrame:
    """Return the mean and maximum humidex and the count of heat stress readings per site and UTC date."""
    humidex_value = humidex(
        F.col("temperature").cast("double"), F.col("humidity").cast("double")
    )
    return (
        filter_valid_readings(readings, "temperature", "humidity")
        .withColumn("humidex", humidex_value)
        .groupBy(*SITE_KEY, observed_date())
        .agg(
            F.count("*").alias("readings"),
            F.avg("humidex").alias("mean_humidex"),
            F.max("humidex").alias("max_humidex"),
            F.count_if(F.col("humidex") >= stress_threshold).alias("stress_readings"),
        )
    )


def correlate_measures(readings: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Return the Pearson correlation of each pair of measures per site, using rows where both are plausible."""
    measure_pairs = list(combinations(MEASURES, 2))
    values = [
        F.when(
            is_plausible(a) & is_plausible(b),
            F.struct(F.col(a).alias("a"), F.col(b).alias("b")),
        )
        for a, b in measure_pairs
    ]
    paired = readings.select(
        *SITE_KEY, F.posexplode(F.array(*values)).alias("couple", "values")
    )

    a, b = F.col("values.a"), F.col("values.b")
    # Merging partial aggregates can give a constant column a tiny non-zero variance, so compare min and max instead.
    is_defined = (
        (F.count(a) >= min_pairs) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    )
    pearson = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    correlation = F.when(is_defined, clamp(pearson, -1, 1))
    stats = paired.groupBy(*SITE_KEY, "couple").agg(
        F.count(a).alias("pairs"), correlation.alias("correlation")
    )
    measure_a, measure_b = (
        F.lit(list(names))[F.col("couple")] for names in zip(*measure_pairs)
    )
    return stats.select(
        *SITE_KEY,
        measure_a.alias("measure_a"),
        measure_b.alias("measure_b"),
        "pairs",
        "correlation",
    )
