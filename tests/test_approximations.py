"""Test that sketches and samples stay within their documented error bounds."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.functions.measures import MEASURES
from skyledger.lake.coverage import estimate_coverage, build_daily_sketches
from skyledger.lake.inspection import QUANTILES, sample_per_site
from skyledger.plans import lake
from skyledger.sources.dataset import read_table
from tests.support import assert_same_rows, collect_records, run_sql


@pytest.fixture(params=["medium_dataset", "awkward_dataset"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings_pdf = pd.read_parquet(f"{data_dir}/lake_readings.parquet").dropna(
        subset="observed_at"
    )
    week_starts = readings_pdf.observed_at.dt.date.map(
        lambda day: day - timedelta(days=day.weekday())
    )
    weekly_values = {
        (week_start, measure): finite_values
        for week_start, week_pdf in readings_pdf.groupby(week_starts)
        for measure in MEASURES
        if len(
            finite_values := week_pdf[measure][
                np.isfinite(week_pdf[measure])
            ].to_numpy()
        )
    }
    profile = collect_records(lake.approx_measure_quantiles(spark, data_dir))
    assert sorted((row["week_start"], row["measure"]) for row in profile) == sorted(
        weekly_values
    )
    for row in profile:
        finite_values = weekly_values[row["week_start"], row["measure"]]
        assert row["value_count"] == len(finite_values)
        for column, quantile in QUANTILES.items():
            assert row[column] in finite_values
            assert (finite_values < row[column]).sum() <= (quantile + 0.002) * len(
                finite_values
            ) + 1
            assert (finite_values <= row[column]).sum() >= (quantile - 0.002) * len(
                finite_values
            ) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row.pop("ingest_date"): row
        for row in collect_records(run_sql(data_dir, lake.EXACT_COVERAGE_SQL))
    }
    estimated = {
        row.pop("ingest_date"): row
        for row in collect_records(lake.approx_distinct_coverage(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        assert row["readings"] == exact[day]["readings"]
        assert row == pytest.approx(exact[day], rel=0.05, abs=2)


def test_merging_duplicate_sketches_changes_only_reading_count(spark, small_dataset):
    sketches_df = build_daily_sketches(
        read_table(spark, small_dataset, "lake_readings")
    )
    baseline_df = estimate_coverage(sketches_df)
    duplicated_df = estimate_coverage(sketches_df.unionByName(sketches_df))
    assert_same_rows(
        baseline_df.withColumn("readings", baseline_df.readings * 2), duplicated_df
    )


def test_per_site_sample_is_unbiased(spark, data_dir):
    readings_pdf = pd.read_parquet(f"{data_dir}/lake_readings.parquet").set_index(
        "reading_id", drop=False
    )
    ids_by_site = readings_pdf.groupby(["latitude", "longitude"]).reading_id
    sample_pdf = lake.sample_readings_per_site(spark, data_dir).toPandas()

    assert (
        sample_pdf.reading_id.is_unique
        and len(sample_pdf) == ids_by_site.size().clip(upper=20).sum()
    )
    for site_key, site_sample_pdf in sample_pdf.groupby(["latitude", "longitude"]):
        ids = ids_by_site.get_group(site_key)
        assert sorted(site_sample_pdf.draw_no) == [*range(1, min(len(ids), 20) + 1)]
        assert set(site_sample_pdf.site_rows) == {len(ids)} and set(
            site_sample_pdf.reading_id
        ) <= set(ids)
    percentile_ranks = (ids_by_site.rank() - 0.5) / ids_by_site.transform("size")
    assert abs(percentile_ranks[sample_pdf.reading_id].mean() - 0.5) <= 1.5 / math.sqrt(
        len(sample_pdf)
    )


def test_sample_is_independent_of_partitioning(spark, small_dataset):
    readings_df = read_table(spark, small_dataset, "lake_readings")
    assert_same_rows(
        sample_per_site(readings_df), sample_per_site(readings_df.repartition(7))
    )
