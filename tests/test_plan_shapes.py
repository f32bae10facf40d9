"""Physical plan checks for the properties that keep jobs fast on large datasets."""

import re

import pytest

from skyledger.plans import lake, monitoring, quality, register, reports, weather


@pytest.fixture
def plan_of(spark, small_dataset, capsys):
    def explain(job, session=spark):
        result_df = job(session, small_dataset)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_latest_readings_avoid_shuffle(plan_of):
    plan = plan_of(lake.dashboard_latest_readings)
    assert (steps(plan, "TakeOrderedAndProject"), steps(plan, "Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [
        lake.inspect_lake,
        lake.dashboard_time_series,
        lake.chart_downsample,
        lake.approx_measure_quantiles,
        quality.lake_quality_report,
        weather.daily_heat_stress,
        weather.measure_correlations,
    ],
)
def test_reports_use_single_scan_and_shuffle_with_partial_aggregation(plan_of, job):
    plan = plan_of(job)
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, 1)
    assert "partial_" in plan and "source_file" not in plan


@pytest.mark.parametrize(
    "job, pushed",
    [
        (monitoring.index_stats, "StringStartsWith(index_name,weather)"),
        (monitoring.reconcile_index_lake, "GreaterThanOrEqual(observed_at,2024-03-30"),
        (
            reports.measures_by_time_and_place,
            "GreaterThanOrEqual(date_complete,2023-03-01)",
        ),
        (reports.measures_by_time_and_place, "GreaterThanOrEqual(temps_id,"),
        (weather.heat_waves, "GreaterThanOrEqual(temperature,32.0)"),
        (weather.daily_heat_stress, "LessThanOrEqual(humidity,100.0)"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job)


def test_small_register_uses_broadcast_join(plan_of):
    plan = plan_of(register.readings_with_site_as_of)
    assert (steps(plan, "BroadcastHashJoin"), steps(plan, "SortMergeJoin")) == (1, 0)


def test_sample_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(lake.sample_readings_per_site)
    )


@pytest.mark.parametrize(
    "job",
    [
        register.readings_with_site_as_of,
        reports.measures_in_area,
        reports.diurnal_profile,
    ],
)
def test_skewed_site_is_salted_when_broadcast_is_disabled(plan_of, strained_spark, job):
    plan = plan_of(job, strained_spark)
    assert re.search(r"hashpartitioning\(.*_salt", plan) and "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [quality.temperature_spikes, quality.stuck_value_runs, weather.daily_rain_totals],
)
def test_skewed_site_window_is_partitioned_by_chunk(plan_of, strained_spark, job):
    assert re.search(
        r"hashpartitioning\(latitude.*_chunk", plan_of(job, strained_spark)
    )
