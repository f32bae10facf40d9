"""Test per-site statistics against NumPy and evaluate trained models on holdout readings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analysis import forecasts, imputation
from skyledger.analysis.climates import cluster_sites_by_climate
from skyledger.analysis.clipping import compute_sigma_clipped_baselines
from skyledger.functions.measures import MEASURES
from skyledger.plans import models
from skyledger.plans.models import HOLDOUT_START
from skyledger.sources.dataset import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_reading,
    run_sql,
    site,
    utc,
    values,
    write_dataset,
)

SITE = ["latitude", "longitude"]
DATASETS = ["small_dataset", "awkward_dataset", "empty_dataset"]
REALISTIC = ["small_dataset", "medium_dataset"]


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_plausible_rows(data_dir: str, *measures: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/lake_readings.parquet").astype(
        dict.fromkeys(MEASURES, float)
    )
    for name in measures:
        pdf = pdf[pdf[name].between(MEASURES[name].lowest, MEASURES[name].highest)]
    return pdf


def clip(samples) -> dict:
    inliers, iterations = np.array(samples, float), 0
    while (
        len(inliers) > 1
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    stats = {
        "mean_value": inliers.mean(),
        "stddev_value": inliers.std(ddof=1) if len(inliers) > 1 else None,
    }
    return {
        "value_count": len(samples),
        "kept_count": len(inliers),
        "rounds": iterations,
        **stats,
    }


@pytest.mark.parametrize("data_dir", DATASETS, indirect=True)
def test_sigma_clipped_baselines_match_numpy(spark, data_dir):
    expected = [
        {**site(*coords), "measure": name, **clip(finite_values)}
        for coords, group in load_plausible_rows(data_dir).groupby(SITE)
        for name in ("temperature", "humidity")
        if len(finite_values := group[name][np.isfinite(group[name])])
    ]
    assert_same_rows(models.clipped_site_baseline(spark, data_dir), expected)


@pytest.mark.parametrize("values_per_task", [0, 5])
def test_long_series_are_clipped_across_tasks(spark, values_per_task):
    series = [[*range(20)] * 3 + [70, -900, 65535], [4.5] * 30, [7], [1, 1e6]]
    rows = [
        make_reading(0, **site(n, 0), temperature=value)
        for n, samples in enumerate(series)
        for value in samples
    ]
    baselines = compute_sigma_clipped_baselines(
        make_df(spark, "lake_readings", rows), values_per_task=values_per_task
    )
    expected = [
        {**site(n, 0), "measure": "temperature", **clip(samples)}
        for n, samples in enumerate(series)
    ]
    assert_same_rows(baselines, expected)


@pytest.mark.parametrize("data_dir", DATASETS, indirect=True)
def test_trend_and_daily_cycle_match_least_squares_fit(spark, data_dir):
    pdf = load_plausible_rows(data_dir, "temperature")
    expected = []
    for coords, group in pdf[
        abs(pdf.observed_at - pdf.ingested_at) <= pd.Timedelta(days=30)
    ].groupby(SITE):
        if (
            group.observed_at.dt.date.nunique() >= 3
            and group.observed_at.dt.hour.nunique() >= 8
        ):
            days = (group.observed_at - utc("2024-03-01")) / pd.Timedelta(days=1)
            features = np.column_stack(
                [
                    np.ones(len(group)),
                    days,
                    np.cos(2 * np.pi * days),
                    np.sin(2 * np.pi * days),
                ]
            )
            (intercept, trend, a, b), (sse,), *_ = np.linalg.lstsq(
                features, group.temperature
            )
            fit = {
                "base_level": intercept,
                "trend_per_day": trend,
                "amplitude": np.hypot(a, b),
            }
            expected.append(
                {
                    **site(*coords),
                    "readings": len(group),
                    **fit,
                    "rmse": np.sqrt(sse / len(group)),
                }
            )
    assert_same_rows(models.fit_daily_cycle(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", DATASETS, indirect=True)
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    measures = ["temperature", "humidity", "windspeed"]
    expected = []
    for _, group in load_plausible_rows(data_dir, *measures).groupby(SITE):
        training = group[group.observed_at < HOLDOUT_START][measures].to_numpy()
        for _, row in group[group.observed_at >= HOLDOUT_START].iterrows():
            prediction = {"score": None, "unusual": None}
            if len(training) >= 24:
                deviation = row[measures].to_numpy(float) - training.mean(axis=0)
                score = deviation @ np.linalg.solve(
                    np.cov(training.T) + 0.01 * np.eye(3), deviation
                )
                prediction = {"score": score, "unusual": score > 16.27}
            expected.append(
                {
                    "reading_id": row.reading_id,
                    "training_rows": len(training),
                    **prediction,
                }
            )
    assert_same_rows(models.score_unusual_readings(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", REALISTIC, indirect=True)
def test_temperature_forecast_beats_persistence_baseline(spark, data_dir):
    results = models.forecast_temperature(spark, data_dir).toPandas()
    assert np.isfinite(results.forecast).all()
    assert (
        abs(results.forecast - results.actual).mean()
        <= 0.7 * abs(results.previous - results.actual).mean()
    )


@pytest.mark.parametrize("data_dir", REALISTIC, indirect=True)
def test_rain_forecast_beats_base_rate(spark, data_dir):
    base_rate = (
        run_sql(
            data_dir, models.RAIN_EXAMPLES_SQL.replace("slot_start >=", "slot_start <")
        )
        .to_pandas()
        .rained.mean()
    )
    results = models.predict_rain(spark, data_dir).toPandas()
    assert results.rain_chance.between(0, 1).all()
    assert ((results.rain_chance - results.rained) ** 2).mean() <= 0.8 * (
        (base_rate - results.rained) ** 2
    ).mean()


@pytest.mark.parametrize("data_dir", REALISTIC, indirect=True)
def test_humidity_imputation_beats_mean_baseline(spark, data_dir):
    pdf = load_plausible_rows(data_dir, "temperature", "cloudcover", "humidity")
    baseline = pdf[pdf.observed_at < HOLDOUT_START].humidity.mean()
    results = models.impute_humidity(spark, data_dir).toPandas()
    assert results.estimate.between(0, 100).all()
    assert (
        abs(results.estimate - results.known_humidity).mean()
        <= 0.7 * abs(baseline - results.known_humidity).mean()
    )


@pytest.mark.parametrize(
    "model, output",
    [
        (forecasts.forecast_temperatures, "forecast"),
        (forecasts.forecast_rain, "rain_chance"),
    ],
)
def test_forecast_has_no_leakage_from_target_slot(spark, small_dataset, model, output):
    readings = read_table(spark, small_dataset, "lake_readings")
    slot_start = utc("2024-03-27T12:00")
    is_altered = F.col("observed_at") >= slot_start
    altered = readings.withColumns(
        {
            name: F.when(is_altered & F.col(name).between(0, 60), 9.0).otherwise(
                F.col(name)
            )
            for name in MEASURES
        }
    )
    expected, actual = (
        model(df, HOLDOUT_START).where(F.col("slot_start") <= slot_start)
        for df in (readings, altered)
    )
    assert_same_rows(
        expected.select(*SITE, "slot_start", output),
        actual.select(*SITE, "slot_start", output),
    )


@pytest.mark.parametrize("data_dir", DATASETS, indirect=True)
def test_outlook_matches_backtest_forecast(spark, data_dir):
    outlook = models.next_slot_outlook(
        spark, data_dir, HOLDOUT_START
    ).withColumnRenamed("temperature", "forecast")
    for job, output in (
        (models.forecast_temperature, "forecast"),
        (models.predict_rain, "rain_chance"),
    ):
        backtest = (
            job(spark, data_dir)
            .where(F.col("slot_start") == HOLDOUT_START)
            .select(*SITE, output)
        )
        assert_same_rows(
            outlook.join(backtest, SITE, "left_semi").select(*SITE, output), backtest
        )


def test_outlook_reports_forecast_and_basis_for_every_site(spark, tmp_path):
    active_rows = [
        make_reading(hour, f"2024-03-31T{hour:02}:30", temperature=18, rainintensity=0)
        for hour in range(0, 24, 2)
    ]
    stale_rows = [
        make_reading(
            30 + day,
            f"2024-03-{day}T09:00",
            **site(3, 4),
            temperature=day,
            rainintensity=float(day == 21),
        )
        for day in range(20, 24)
    ]
    invalid_rows = [
        make_reading(99, "2024-03-31T23:00", **site(5, 6), temperature=-9999)
    ]
    data_dir = write_dataset(
        tmp_path, lake_readings=active_rows + stale_rows + invalid_rows
    )
    outlook = models.next_slot_outlook(spark, data_dir)
    assert outlook.orderBy(*SITE).drop(*SITE, "slot_start").collect() == [
        (18, "model", 0, "model"),
        (23, "history", 0.25, "history"),
        (None, "none", None, "none"),
    ]


def test_humidity_imputation_does_not_use_holdout_labels(spark, small_dataset):
    readings = read_table(spark, small_dataset, "lake_readings")
    masked = readings.withColumn(
        "humidity", F.when(F.col("observed_at") < HOLDOUT_START, F.col("humidity"))
    )
    expected, actual = (
        imputation.estimate_humidity(df, HOLDOUT_START) for df in (readings, masked)
    )
    assert_same_rows(expected.drop("known_humidity"), actual.drop("known_humidity"))


@pytest.mark.parametrize("data_dir", REALISTIC, indirect=True)
def test_climate_clusters_are_compact(spark, data_dir):
    sites = models.cluster_site_climates(spark, data_dir).toPandas()
    features = sites.drop(columns=[*SITE, "climate_type"]).to_numpy()
    labels = sites.climate_type.to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)

    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (scaled**2).sum()
    )


@pytest.mark.parametrize(
    "temperatures, types", [([5], 1), ([5, 5, 9], 2), ([5] * 40 + [5.001, 6, 50], 4)]
)
def test_cluster_count_is_capped_by_distinct_site_climates(spark, temperatures, types):
    rows = [
        make_reading(0, **site(n, 0), temperature=t, humidity=50, windspeed=3)
        for n, t in enumerate(temperatures)
    ]
    clustered = cluster_sites_by_climate(make_df(spark, "lake_readings", rows * 24))
    assert set(values(clustered, "climate_type")) == set(range(types))


@pytest.mark.parametrize(
    "model",
    [
        forecasts.forecast_temperatures,
        forecasts.forecast_rain,
        imputation.estimate_humidity,
    ],
)
def test_models_handle_constant_input(spark, model):
    weather = {"temperature": 20, "humidity": 50, "cloudcover": 0, "rainintensity": 0}
    times = ["2024-03-24T20:00", "2024-03-24T22:00", "2024-03-25T00:00"]
    readings = make_df(
        spark, "lake_readings", [make_reading(0, time, **weather) for time in times]
    )
    (result,) = model(readings, HOLDOUT_START).collect()
    assert result[-1] == pytest.approx(float(result[-2]), abs=1e-3)
