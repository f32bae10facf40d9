"""Verify that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.plans import streams
from skyledger.plans.monitoring import INDEX_START
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.dataset import read_table
from skyledger.sources.segments import replay, stream_files
from skyledger.sources.table import Table
from skyledger.streaming import aggregates, matching, rain, silence, wind
from skyledger.streaming.lateness import filter_late_and_watermark
from skyledger.streaming.runner import batch_writer, run_streams
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    remove_last_batch_commit,
    make_reading,
    run_sql,
    site,
    utc,
    values,
)


class MicroBatchSource:
    """File-based streaming source for a table. Each ``deliver`` call adds one micro-batch."""

    def __init__(self, folder, name="lake_readings"):
        self.folder = folder / name
        self.name = name
        self.deliveries = 0
        self.folder.create()

    def deliver(self, rows):
        self.deliveries += 1
        file_path = Path(self.folder.path) / f"{self.deliveries}.parquet"
        pq.write_table(
            make_arrow_table(self.name, rows) if isinstance(rows, list) else rows,
            file_path,
        )
        os.utime(file_path, (self.deliveries, self.deliveries))

    def stream(self):
        return stream_files(self.folder, TABLE_SCHEMAS[self.name], files_per_batch=1)


def split_into_batches(data_dir, name, sort_keys, num_batches, filters=None):
    table = pq.read_table(f"{data_dir}/{name}.parquet", filters=filters).sort_by(
        [(key, "ascending") for key in sort_keys]
    )
    batch_size = table.num_rows // num_batches + 1
    return [table.slice(i * batch_size, batch_size) for i in range(num_batches)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (aggregates.deduplicate, streams.FIRST_ARRIVALS_SQL),
        (aggregates.site_windows, streams.SITE_WINDOWS_SQL),
        (aggregates.country_windows, streams.COUNTRY_WINDOWS_SQL),
        (aggregates.current_conditions, streams.CURRENT_CONDITIONS_SQL),
        (wind.wind_alerts, streams.WIND_ALERTS_SQL),
        (rain.rain_episodes, streams.RAIN_EPISODES_SQL),
        (silence.silences, streams.SITE_OUTAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_batch_sql_after_crash_recovery(
    spark, awkward_dataset, folder, job, sql
):
    source = MicroBatchSource(folder)
    static_dfs = (
        [read_table(spark, awkward_dataset, "dim_localisation")]
        if job is aggregates.country_windows
        else []
    )
    batches = split_into_batches(
        awkward_dataset, source.name, ["ingested_at", "reading_id"], 5
    )
    for batch in batches[:4]:
        source.deliver(batch)
    job(source.stream(), *static_dfs, folder)
    remove_last_batch_commit(folder / "progress")
    source.deliver(batches[4])
    assert_same_rows(
        job(source.stream(), *static_dfs, folder), run_sql(awkward_dataset, sql)
    )


def test_topic_health_handles_out_of_order_messages(awkward_dataset, folder):
    source = MicroBatchSource(folder, "topic_messages")
    for batch in split_into_batches(awkward_dataset, source.name, ["msg_value"], 2):
        source.deliver(batch)
        health_df = aggregates.topic_health(source.stream(), folder)
        remove_last_batch_commit(folder / "progress")
    assert_same_rows(health_df, run_sql(awkward_dataset, streams.TOPIC_HEALTH_SQL))


@pytest.mark.parametrize("lake_batches, index_batches", [(1, 4), (4, 1), (4, 3)])
def test_index_matches_are_independent_of_stream_rates(
    awkward_dataset, folder, lake_batches, index_batches
):
    lake_source = MicroBatchSource(folder)
    index_source = MicroBatchSource(folder, "index_docs")
    in_index_period = pc.field("ingested_at") >= INDEX_START
    for batch in split_into_batches(
        awkward_dataset,
        lake_source.name,
        ["ingested_at"],
        lake_batches,
        in_index_period,
    ):
        lake_source.deliver(batch)
    for batch in split_into_batches(
        awkward_dataset, index_source.name, ["indexed_at"], index_batches
    ):
        index_source.deliver(batch)
    matches_df = matching.index_matches(
        lake_source.stream(), index_source.stream(), folder
    )
    assert_same_rows(matches_df, run_sql(awkward_dataset, streams.INDEX_MATCHES_SQL))


def test_late_and_null_event_time_rows_go_to_side_output(spark, folder):
    source = MicroBatchSource(folder)
    overrides = {"ingested_at": utc("2024-03-05")}
    source.deliver(
        [
            make_reading(1, "2024-03-09", **overrides),
            make_reading(2, "2024-03-05"),
            make_reading(3, None, **overrides),
        ]
    )
    aggregates.deduplicate(source.stream(), folder)
    source.deliver(
        [
            make_reading(4, "2024-03-04", **overrides),
            make_reading(5, "2024-03-03T23:59:59.999999", **overrides),
        ]
    )
    source.deliver(
        [
            make_reading(6, "2024-03-04", **overrides),
            make_reading(7, "2024-03-09", **overrides),
        ]
    )

    assert values(aggregates.deduplicate(source.stream(), folder), "reading_id") == [
        1,
        2,
        4,
    ]
    rejected_df = spark.read.parquet((folder / "late").path).select(
        "reading_id", "reason"
    )
    assert dict(rejected_df.collect()) == {3: "untimed", 5: "late"}


@pytest.mark.parametrize("key", ["observed_at", "window(observed_at, '6 hours')"])
def test_watermark_evicts_state_and_ignores_clock_skew_with_one_scan_per_batch(
    folder, key
):
    source = MicroBatchSource(folder)
    source.deliver(
        [
            make_reading(1, "2024-03-01"),
            make_reading(2, "2024-06-01", ingested_at=utc("2024-03-01")),
        ]
    )
    source.deliver([make_reading(3, "2024-03-05")])
    source.deliver([make_reading(4, "2024-03-05T12:00")])
    counts_df = filter_late_and_watermark(source.stream()).groupBy(F.expr(key)).count()
    writer = (
        counts_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=(folder / "progress").path)
    query.awaitTermination()

    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4
    assert sum(metrics.numRowsDroppedByWatermark for metrics in state_metrics) == 0
    assert (
        sum(metrics.numRowsRemoved for metrics in state_metrics),
        state_metrics[-1].numRowsTotal,
    ) == (1, 3)


def test_outage_is_emitted_before_site_resumes(folder):
    source = MicroBatchSource(folder)
    source.deliver([make_reading(1, "2024-03-01T00:00")])
    source.deliver([make_reading(2, "2024-03-01T05:00:01", **site(9, 9))])
    assert values(silence.silences(source.stream(), folder), "resumed_at") == [None]
    source.deliver([make_reading(3, "2024-03-01T06:00")])
    assert values(silence.silences(source.stream(), folder), "resumed_at") == [
        utc("2024-03-01T06:00")
    ]


def test_late_reading_merges_two_rain_episodes(folder):
    source = MicroBatchSource(folder)
    source.deliver(
        [
            make_reading(1, "2024-03-01T00:00", rainintensity=1),
            make_reading(2, "2024-03-01T06:00", rainintensity=1),
        ]
    )
    assert values(rain.rain_episodes(source.stream(), folder), "wet_readings") == [1, 1]
    source.deliver(
        [
            make_reading(
                3,
                "2024-03-01T03:00",
                rainintensity=1,
                ingested_at=utc("2024-03-02T03:00"),
            )
        ]
    )
    assert values(rain.rain_episodes(source.stream(), folder), "wet_readings") == [3]


@pytest.mark.parametrize("failing_table", ["provisional", "carried"])
def test_retry_after_failure_between_writes_does_not_double_count(
    folder, monkeypatch, failing_table
):
    source = MicroBatchSource(folder)
    original_replace = Table.replace
    source.deliver([make_reading(1, "2024-03-01", rainintensity=1)])
    rain.rain_episodes(source.stream(), folder)
    source.deliver(
        [
            make_reading(2, "2024-03-01T01:00", rainintensity=1),
            make_reading(3, "2024-03-09", rainintensity=1),
        ]
    )

    def replace_or_fail(table, df, label):
        if table.folder == folder / failing_table:
            raise OSError("storage is down")
        original_replace(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(Table, "replace", replace_or_fail)
        rain.rain_episodes(source.stream(), folder)
    assert values(rain.rain_episodes(source.stream(), folder), "wet_readings") == [1, 2]


def test_long_running_alert_stays_open_with_bounded_state(spark, folder):
    source = MicroBatchSource(folder)
    source.deliver(
        [
            make_reading(day, f"2024-03-{day}", windspeed=55 - day)
            for day in range(10, 20)
        ]
    )
    source.deliver(
        [make_reading(day, f"2024-03-{day}", windspeed=25) for day in range(20, 30)]
    )
    (alert,) = wind.wind_alerts(source.stream(), folder).collect()
    assert (
        alert.opening_id,
        alert.closed_at,
        alert.readings,
        alert.peak_windspeed,
    ) == (10, None, 20, 45)
    assert spark.read.parquet((folder / "carried").path).count() == 3


def test_replay_preserves_order_across_batches(spark, folder):
    batches = []
    stream_df = replay(
        spark.range(1000).selectExpr("id * 7 % 1000 AS id"), ["id"], min_batches=4
    )
    run_streams(
        batch_writer(
            stream_df,
            lambda batch_df, batch_id: batches.append(values(batch_df, "id")),
            folder,
        )
    )
    assert len(batches) == 4
    assert [row_id for batch in batches for row_id in batch] == [*range(1000)]
