"""Shared feature engineering and MLlib training helpers for the linear models."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import plausible
from skyledger.functions.times import DAY, to_micros

# Default values for imputing missing features.
MEASURE_DEFAULTS = {
    "cloudcover": 50.0,
    "humidity": 60.0,
    "windspeed": 15.0,
    "rainintensity": 0.0,
}


def measure_or_default(measure: str) -> Column:
    """Return the measure, or its default if the value is missing or implausible."""
    return F.coalesce(plausible(measure), F.lit(MEASURE_DEFAULTS[measure]))


def solar_angle() -> Column:
    """Return the observation's local solar time as an angle in radians, with 0 at midnight."""
    day_fraction = F.pmod(
        F.unix_micros("observed_at"), F.lit(to_micros(DAY))
    ) / to_micros(DAY)
    return 2 * math.pi * day_fraction + F.radians("longitude")


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble the features into the `inputs` array column used by the models."""
    return F.array(*[feature.cast("double") for feature in features]).alias("inputs")


def fit_linear_regression(train_df: DataFrame) -> Column:
    """Regress `label` on `inputs` and return the prediction as a column expression over `inputs`."""
    # This estimator needs one pass over the data, whereas `LinearRegression` needs two. Light regularisation
    # avoids a singular system when a feature is constant.
    return _fit_linear_predictor(
        GeneralizedLinearRegression(family="gaussian", regParam=1e-6), train_df
    )


def fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a binary `label` on `inputs` and return P(label = 1) as a column expression over `inputs`."""
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4), train_df
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_linear_predictor(estimator: Estimator, train_df: DataFrame) -> Column:
    if train_df.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(
        train_df.select("label", array_to_vector(F.col("inputs")).alias("features"))
    )
    terms = [
        F.col("inputs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))
