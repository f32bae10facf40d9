import math
import re

import pytest
from pyspark.sql import functions as F

from skyledger.lake.derived import CleanReadings, DailySummary, filter_by_days
from skyledger.lake.store import open_dated_lake
from skyledger.lake.upkeep import compact, describe_layout, archive_expired_readings
from skyledger.plans.upkeep import CLEAN_READINGS_SQL
from skyledger.sources.dataset import read_table
from tests.support import assert_same_rows, make_df, make_reading, run_sql, utc, values


@pytest.fixture
def readings(spark, awkward_dataset):
    return read_table(spark, awkward_dataset, "lake_readings")


def test_compaction_preserves_rows_and_splits_only_large_partitions(folder, readings):
    lake = open_dated_lake(folder)
    compact(readings, lake)
    assert set(values(describe_layout(lake), "files_written")) == {1}

    compact(lake.read(), lake, min_file_rows=50, max_file_rows=100)
    assert_same_rows(lake.read().drop("observed_date"), readings, tolerance=0)
    layout = describe_layout(lake).collect()
    assert all(
        1 <= row.files_written <= math.ceil(row.row_count / 100) for row in layout
    )
    assert max(row.files_written for row in layout) > 1


def test_compaction_is_not_committed_on_row_count_mismatch(
    folder, readings, monkeypatch
):
    lake = open_dated_lake(folder)
    original_replace = lake.replace
    monkeypatch.setattr(
        lake,
        "replace",
        lambda df, **kwargs: original_replace(df.filter("reading_id != 0"), **kwargs),
    )
    with pytest.raises(RuntimeError, match="row counts"):
        compact(readings, lake)
    assert lake.read().isEmpty()


def test_archiving_is_idempotent_and_recovers_from_interruption(
    folder, readings, monkeypatch
):
    lake = open_dated_lake(folder / "lake")
    archive = open_dated_lake(folder / "archive")
    cutoff = utc("2024-03-24T12:00")
    compact(readings, lake)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "replace_partitions", raise_interrupted)
        archive_expired_readings(lake, archive, cutoff)
    archive_expired_readings(lake, archive, cutoff)
    commits = lake.folder.names() + archive.folder.names()
    archive_expired_readings(lake, archive, cutoff)

    is_expired = F.coalesce("observed_at", "ingested_at") < cutoff
    assert_same_rows(archive.read().drop("observed_date"), readings.filter(is_expired))
    assert_same_rows(lake.read().drop("observed_date"), readings.filter(~is_expired))
    assert lake.folder.names() + archive.folder.names() == commits


def test_merge_handles_out_of_order_and_duplicate_corrections(
    spark, awkward_dataset, folder, readings
):
    messages_df = read_table(spark, awkward_dataset, "topic_messages")
    clean_readings = CleanReadings(folder)
    clean_readings.build(readings)
    clean_readings.merge(messages_df.filter("msg_time >= '2024-04-08'"))
    clean_readings.merge(messages_df.filter("msg_time < '2024-04-10'"))

    assert_same_rows(
        clean_readings.read(), run_sql(awkward_dataset, CLEAN_READINGS_SQL)
    )
    assert_same_rows(
        clean_readings.untimed_rows.read(), readings.filter("observed_at IS NULL")
    )
    quarantined_df = clean_readings.untimed_messages.read()
    assert quarantined_df.distinct().count() == quarantined_df.count() > 0


def test_refresh_retracts_superseded_values_and_rewrites_only_affected_partitions(
    spark, folder
):
    rows = [
        make_reading(1, "2024-03-01", temperature=5),
        make_reading(2, "2024-03-02", temperature=-20),
    ]
    revision = make_reading(
        0, "2024-03-02", temperature=7, ingested_at=utc("2024-03-09")
    )
    lake_df, updates_df = (
        make_df(spark, "lake_readings", records)
        for records in ([*rows, revision], [revision])
    )
    summary = DailySummary(folder)
    summary.build(make_df(spark, "lake_readings", rows))
    summary.refresh(lake_df, updates_df)
    summary.refresh(lake_df, updates_df)

    daily_df = summary.read().select("min_temperature", "readings", "refreshed")
    assert sorted(daily_df.collect()) == [(5, 1, False), (7, 1, True)]
    assert all(path.endswith("2024-03-02") for path in summary.table.superseded_paths())


def test_filter_by_days_pushes_down_separate_ranges_for_distant_dates(readings, capsys):
    filter_by_days(readings, [0, 19807, 19808]).explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert re.findall(r"(\w+)\(observed_at,([\d-]+)", pushed_filters) == [
        ("GreaterThanOrEqual", "1970-01-01"),
        ("LessThan", "1970-01-02"),
        ("GreaterThanOrEqual", "2024-03-25"),
        ("LessThan", "2024-03-27"),
    ]
