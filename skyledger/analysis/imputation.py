"""Regression imputation of humidity from the other measures."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analysis.learning import (
    MEASURE_DEFAULTS,
    assemble_features,
    fit_linear_regression,
    measure_or_default,
    solar_angle,
)
from skyledger.functions.columns import clamp
from skyledger.functions.measures import plausible
from skyledger.lake.series import filter_valid_readings
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

# Shrinkage prior: a site's mean residual gets 50% weight with this many training readings.
_PRIOR_READINGS = 3


def estimate_humidity(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate humidity where it is missing or implausible, and for all readings at or after `cutoff`.

    Fits a linear model on the other measures and the solar angle, using readings with known humidity before
    the cutoff. Predictions are then bias-corrected with each site's mean training residual.
    """
    rain = measure_or_default("rainintensity")
    weather = [
        F.col("temperature"),
        F.col("cloudcover"),
        measure_or_default("windspeed"),
        rain > 0,
        F.log1p(rain),
    ]
    features = assemble_features(
        [*weather, F.cos(solar_angle()), F.sin(solar_angle()), F.abs("latitude")]
    )
    samples = filter_valid_readings(readings, "temperature", "cloudcover").select(
        "reading_id",
        *SITE_KEY,
        "observed_at",
        plausible("humidity").alias("known_humidity"),
        features
    )
    is_training = F.col("known_humidity").isNotNull() & (F.col("observed_at") < cutoff)
    train_df = samples.filter(is_training).withColumn(
        "label", F.col("known_humidity") - MEASURE_DEFAULTS["humidity"]
    )

    prediction = fit_linear_regression(train_df)
    site_bias = F.sum(F.col("label") - prediction) / (F.count("*") + _PRIOR_READINGS)
    site_biases = materialize(
        train_df.groupBy(*SITE_KEY).agg(site_bias.alias("site_error"))
    )
    estimate = clamp(
        MEASURE_DEFAULTS["humidity"]
        + prediction
        + F.coalesce("site_error", F.lit(0.0)),
        0,
        100,
    )
    inference_df = join_lookup(
        samples.filter(~is_training), site_biases, SITE_KEY, ["reading_id"], "left"
    )
    return inference_df.select(
        "reading_id", "known_humidity", estimate.alias("estimate")
    )
