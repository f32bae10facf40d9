"""Forecasts one collection slot ahead, using models trained across all sites.

The models are trained on slots before a cutoff. Features come from window functions over each site's slots,
which are limited to twelve per day regardless of how many readings the site has.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analysis.learning import (
    assemble_features,
    fit_linear_regression,
    fit_logistic_regression,
    measure_or_default,
    solar_angle,
)
from skyledger.functions.columns import clamp
from skyledger.lake.series import SLOTS_PER_DAY, slot, slot_start, filter_valid_readings
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

# A larger change between consecutive slots indicates a faulty reading and is clamped to this value for training.
_MAX_TEMPERATURE_CHANGE = 6.0
# Shrinkage prior: a site's historical mean change gets 50% weight with this many days of history.
_PRIOR_DAYS = 3


def forecast_temperatures(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `forecast`, `actual` and `previous` mean temperature for each slot at or after `cutoff`.

    A linear model predicts the change from the previous slot using solar angle, cloud cover and the site's
    historical mean change at that time of day. New sites rely mainly on the first two features.
    """
    return _predict_temperatures(_temperature_slots(readings), cutoff)


def forecast_rain(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict `rain_chance` for each slot at or after `cutoff` by logistic regression on the previous two slots."""
    return _predict_rain(_rain_slots(readings), cutoff)


def forecast_next_slot(readings: DataFrame, start: datetime) -> DataFrame:
    """Forecast `temperature` and `rain_chance` at every site for the slot beginning at `start`.

    Each forecast has a basis column, which is `model` if the previous slot has the measure. Otherwise the forecast
    falls back to `history`: the site's last known slot temperature, or the fraction of its slots with rain.
    The basis is `none` if there is no earlier value.
    """

    def append_target_slot(slots: DataFrame) -> DataFrame:
        target_slots = slots.selectExpr(*SITE_KEY, "slot + 1 AS slot").filter(
            slot_start(F.col("slot")) == start
        )
        return slots.unionByName(target_slots, allowMissingColumns=True)

    history = readings.filter(F.col("observed_at") < start)
    temperature_slots = materialize(_temperature_slots(history))
    rain_slots = materialize(_rain_slots(history))
    sources = [
        _predict_temperatures(append_target_slot(temperature_slots), start).select(
            *SITE_KEY, "forecast"
        ),
        _predict_rain(append_target_slot(rain_slots), start).select(
            *SITE_KEY, "rain_chance"
        ),
        temperature_slots.groupBy(*SITE_KEY).agg(
            F.max_by("actual", "slot").alias("last_known")
        ),
        rain_slots.groupBy(*SITE_KEY).agg(
            F.avg((F.col("wet_share") > 0).cast("int")).alias("usual_chance")
        ),
    ]
    sites = readings.select(*SITE_KEY).distinct()
    for source in sources:
        sites = sites.join(source, list(SITE_KEY), "left")

    def resolve_basis(model_col: str, history_col: str) -> Column:
        return (
            F.when(F.isnotnull(model_col), "model")
            .when(F.isnotnull(history_col), "history")
            .otherwise("none")
        )

    return sites.select(
        *SITE_KEY,
        F.lit(start).alias("slot_start"),
        F.coalesce("forecast", "last_known").alias("temperature"),
        resolve_basis("forecast", "last_known").alias("temperature_basis"),
        F.coalesce("rain_chance", "usual_chance").alias("rain_chance"),
        resolve_basis("rain_chance", "usual_chance").alias("rain_basis"),
    )


def _temperature_slots(readings: DataFrame) -> DataFrame:
    exprs = {
        "actual": F.col("temperature"),
        "sun": solar_angle(),
        "cloud": measure_or_default("cloudcover"),
    }
    return _slot_means(filter_valid_readings(readings, "temperature"), exprs)


def _rain_slots(readings: DataFrame) -> DataFrame:
    exprs = {
        "wet_share": (F.col("rainintensity") > 0).cast("double"),
        "rain": F.log1p("rainintensity"),
        **{
            name: measure_or_default(name)
            for name in ("cloudcover", "humidity", "windspeed")
        },
    }
    return _slot_means(filter_valid_readings(readings, "rainintensity"), exprs)


def _slot_means(readings: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return readings.groupBy(*SITE_KEY, slot()).agg(
        *[F.avg(expr).alias(name) for name, expr in exprs.items()]
    )


def _predict_temperatures(slots: DataFrame, cutoff: datetime) -> DataFrame:
    change = clamp(
        F.expr("actual - before.actual"),
        -_MAX_TEMPERATURE_CHANGE,
        _MAX_TEMPERATURE_CHANGE,
    )
    history_window = (
        Window.partitionBy(*SITE_KEY, F.pmod("slot", F.lit(SLOTS_PER_DAY)))
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = F.count("*").over(history_window) + _PRIOR_DAYS
    mean_change = (
        F.coalesce(F.sum(change).over(history_window), F.lit(0.0)) / smoothed_count
    )
    weights = (1, F.col("before.cloud"), _PRIOR_DAYS / smoothed_count)
    solar_features = [
        trig_fn("before.sun") * weight
        for weight in weights
        for trig_fn in (F.cos, F.sin)
    ]

    columns = [
        F.col("actual"),
        F.col("before.actual").alias("previous"),
        change.alias("label"),
    ]
    train_df, test_df = _train_test_split(
        slots, [*columns, assemble_features([mean_change, *solar_features])], cutoff
    )
    forecast = F.col("previous") + fit_linear_regression(train_df)
    return test_df.select(
        *SITE_KEY, "slot_start", "actual", "previous", forecast.alias("forecast")
    )


def _predict_rain(slots: DataFrame, cutoff: datetime) -> DataFrame:
    weather_cols = slots.drop(*SITE_KEY, "slot").columns
    lags = [F.col(f"before.{name}") for name in weather_cols]
    trends = [
        F.expr(f"coalesce(before.{name} - before.before.{name}, 0)")
        for name in weather_cols
    ]
    label = (F.col("wet_share") > 0).cast("double").alias("label")

    train_df, test_df = _train_test_split(
        _with_previous_slot(slots), [label, assemble_features([*lags, *trends])], cutoff
    )
    rained = (F.col("label") == 1).alias("rained")
    return test_df.select(
        *SITE_KEY,
        "slot_start",
        rained,
        fit_logistic_regression(train_df).alias("rain_chance"),
    )


def _train_test_split(
    slots: DataFrame, columns: Sequence[Column], cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Select `columns` for slots with an immediate predecessor and split into train (before `cutoff`) and test sets."""
    lagged = _with_previous_slot(slots).filter("before IS NOT NULL")
    samples = materialize(
        lagged.select(
            *SITE_KEY, slot_start(F.col("slot")).alias("slot_start"), *columns
        )
    )
    return samples.filter(F.col("slot_start") < cutoff), samples.filter(
        F.col("slot_start") >= cutoff
    )


def _with_previous_slot(slots: DataFrame) -> DataFrame:
    """Set the `before` struct to the site's row for the immediately preceding slot, or null if that slot is missing."""
    prev_row = F.lag(F.struct(*slots.drop(*SITE_KEY).columns)).over(
        Window.partitionBy(*SITE_KEY).orderBy("slot")
    )
    return slots.withColumn("before", prev_row).withColumn(
        "before", F.expr("IF(before.slot = slot - 1, before, NULL)")
    )
