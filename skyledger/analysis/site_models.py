"""Lightweight per-site statistical models.

Sufficient statistics are computed with standard aggregations and the equations are solved with column
expressions, so no task has to hold all of a site's readings in memory.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.algebra import (
    covariance,
    covariance_aggregates,
    dot,
    invert_symmetric,
    multiply,
)
from skyledger.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_index,
    utc_hour,
)
from skyledger.lake.series import filter_valid_readings
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

SCORED_MEASURES = ("temperature", "humidity", "windspeed")
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27


def fit_trend_and_cycle(
    readings: DataFrame,
    origin: datetime,
    min_dates: int = 3,
    min_hours: int = 8,
    max_clock_error: timedelta = timedelta(days=30),
) -> DataFrame:
    """Fit a least-squares temperature model per site: an intercept at `origin`, a linear trend and a daily sinusoid.

    Sites must have readings on at least `min_dates` UTC dates and in at least `min_hours` distinct hours of the day.
    """
    has_valid_timestamp = F.abs(
        micros_between("observed_at", "ingested_at")
    ) <= to_micros(max_clock_error)
    days = micros_between(F.lit(origin), "observed_at") / to_micros(DAY)
    terms = {
        "days": days,
        "cosine": F.cos(2 * math.pi * days),
        "sine": F.sin(2 * math.pi * days),
    }
    variables = [*terms, "temperature"]
    hour_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), utc_hour("observed_at"))
    )
    moments = (
        filter_valid_readings(readings, "temperature")
        .filter(has_valid_timestamp)
        .withColumns(terms)
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct(period_index("observed_at", DAY)).alias("dates"),
            F.bit_count(hour_bitmask).alias("hours"),
            *[F.avg(name).alias(f"mean_{name}") for name in variables],
            *covariance_aggregates([F.col(name) for name in variables]),
        )
        .filter((F.col("dates") >= min_dates) & (F.col("hours") >= min_hours))
    )

    target_covariances = [covariance(i, 3) for i in range(3)]
    solution = multiply(F.col("inverse"), target_covariances)
    fitted = moments.withColumn("inverse", _inverse_covariance()).withColumns(
        dict(zip(terms, solution))
    )
    slopes = [F.col(name) for name in terms]
    count = F.col("readings")
    residual_variance = F.greatest(
        covariance(3, 3) - dot(slopes, target_covariances), F.lit(0.0)
    )
    return fitted.select(
        *SITE_KEY,
        "readings",
        (
            F.col("mean_temperature")
            - dot(slopes, [F.col(f"mean_{name}") for name in terms])
        ).alias("base_level"),
        F.col("days").alias("trend_per_day"),
        F.hypot("cosine", "sine").alias("amplitude"),
        F.sqrt(residual_variance * (count - 1) / count).alias("rmse"),
    )


def score_anomalies(
    readings: DataFrame,
    cutoff: datetime,
    min_training_rows: int = 24,
    added_variance: float = 0.01,
) -> DataFrame:
    """Score readings at or after `cutoff` by squared Mahalanobis distance from the site's pre-cutoff distribution."""
    valid_df = filter_valid_readings(readings, *SCORED_MEASURES)
    features = [F.col(name).cast("double") for name in SCORED_MEASURES]
    models = materialize(
        valid_df.filter(F.col("observed_at") < cutoff)
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("training_rows"),
            *[F.avg(name).alias(f"mean_{name}") for name in SCORED_MEASURES],
            *covariance_aggregates(features),
        )
        .withColumn("inverse", _inverse_covariance(added_variance))
    )
    inference_df = join_lookup(
        valid_df.filter(F.col("observed_at") >= cutoff),
        models,
        SITE_KEY,
        ["reading_id"],
        "left",
    )

    centred = [
        feature - F.col(f"mean_{name}")
        for feature, name in zip(features, SCORED_MEASURES)
    ]
    squared_distance = F.greatest(
        dot(centred, multiply(F.col("inverse"), centred)), F.lit(0.0)
    )
    return inference_df.select(
        "reading_id",
        F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.when(F.col("training_rows") >= min_training_rows, squared_distance).alias(
            "score"
        ),
    ).withColumn("unusual", F.col("score") > ANOMALY_THRESHOLD)


def _inverse_covariance(added_variance: float = 0.0) -> Column:
    """Return the inverse covariance matrix of the first three variables as an array of rows."""
    matrix = [
        [
            covariance(i, j) + added_variance if i == j else covariance(i, j)
            for j in range(3)
        ]
        for i in range(3)
    ]
    return F.array(*[F.array(*row) for row in invert_symmetric(matrix)])
