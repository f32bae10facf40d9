"""Tests for downsampling readings to daily chart points."""

from skyledger.lake.dashboard import downsample
from skyledger.sources.dataset import read_table
from tests.support import make_df, make_reading, write_dataset


def test_readings_are_not_exploded_per_measure_before_shuffle(spark, tmp_path, capsys):
    dataset = write_dataset(
        tmp_path, lake_readings=[make_reading(1, temperature=3.0, humidity=40.0)]
    )
    downsample(read_table(spark, dataset, "lake_readings")).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "partial_" in pre_shuffle_plan
    assert "Expand" not in pre_shuffle_plan and "Generate" not in pre_shuffle_plan


def test_downsample_selects_from_finite_values_per_measure(spark):
    rows = [
        make_reading(1, "2024-03-01T00:00", temperature=float("nan"), humidity=50.0),
        make_reading(2, "2024-03-01T02:00", temperature=5.0, humidity=50.0),
        make_reading(3, "2024-03-01T04:00", temperature=9.0, humidity=50.0),
        make_reading(4, "2024-03-01T06:00", temperature=9.0, humidity=float("inf")),
        make_reading(5, "2024-03-01T06:00", temperature=5.0),
        make_reading(6, "2024-03-02T00:00", humidity=20.0),
        make_reading(7, "2024-03-03T00:00"),
    ]
    points = downsample(make_df(spark, "lake_readings", rows)).select(
        "measure", "reading_id"
    )
    assert sorted(points.collect()) == [("humidity", n) for n in (1, 3, 6)] + [
        ("temperature", n) for n in (2, 3, 4)
    ]
