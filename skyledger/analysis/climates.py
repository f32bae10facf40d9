"""K-means clustering of sites into climate types based on their readings."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import all_plausible
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def cluster_sites_by_climate(
    readings: DataFrame, k: int = 4, min_rows: int = 24, n_init: int = 3
) -> DataFrame:
    """Return four features and a zero-based `climate_type` per site, using the best of `n_init` k-means runs.

    Produces fewer than `k` clusters only if there are fewer than `k` distinct feature vectors.
    """
    features = {
        "mean_temperature": F.avg("temperature"),
        "stddev_temperature": F.stddev_samp("temperature"),
        "mean_humidity": F.avg("humidity"),
        "mean_windspeed": F.avg("windspeed"),
    }
    sites = materialize(
        readings.filter(all_plausible(["temperature", "humidity", "windspeed"]))
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("rows"),
            *[value.alias(name) for name, value in features.items()]
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )
    scaled_features = _standardised_features(sites, list(features))
    # MLlib fails if there are fewer distinct points than requested clusters.
    num_clusters = sites.select(scaled_features).distinct().limit(k).count()
    if num_clusters <= 1:
        return sites.withColumn("climate_type", F.lit(0))

    features_df = sites.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        predictionCol="climate_type",
        maxIter=100,
        tol=1e-3,
    )
    models = [kmeans.setSeed(seed).fit(features_df) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _standardised_features(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return the features as an array, standardised to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols]
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev and stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    ]
    return F.array(*scaled_features)
