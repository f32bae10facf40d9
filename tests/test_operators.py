"""Test the skew-safe operators against brute-force results, with one hot key holding over a third of the rows."""

import math
import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, HOUR, MICROSECOND
from skyledger.operators.numbering import number_rows
from skyledger.operators.quantiles import percentile_rank, values_at_ranks
from skyledger.operators.sequences import (
    chunk_width,
    find_equal_value_runs,
    with_adjacent_rows,
    with_running_aggregates,
)
from skyledger.operators.skew import SALT, HotKeys, join_lookup, repartition_small_input
from skyledger.operators.temporal import (
    as_of_join,
    count_in_range,
    with_rolling_24h_aggregates,
)
from tests.support import assert_same_rows, utc, values

COLUMNS = "id bigint, key string, time timestamp, value bigint"
# Only the hot key is chunked. Fine chunks span at most three ids, so many are empty or have a single row.
FINE_CHUNK = "IF(key = 'hot', id div 3, NULL)"
COARSE_CHUNK = "IF(key = 'hot', id div 90, NULL)"


def make_rows(seed: int, count: int = 600) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 15 + [*"abcdefghijkl"]) if row_id else "alone",
            "time": utc("1969-12-30")
            + rng.randrange(80) * HOUR
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
            "value": rng.choice([-5, 1, 1, 1, 8]),
        }
        for row_id in range(count)
    ]


ROWS, EVENTS = make_rows(1), make_rows(2)[1:]


def filter_by_key(row: dict, candidates: list[dict] = ROWS) -> list[dict]:
    return [other for other in candidates if other["key"] == row["key"]]


@pytest.fixture(scope="module")
def rows(strained_spark):
    return strained_spark.createDataFrame(ROWS, COLUMNS).checkpoint()


def test_hot_key_is_detected_and_salted(rows):
    hot_keys = HotKeys.find(rows, ["key"])
    assert [*hot_keys.counts.values()] == [len(filter_by_key({"key": "hot"}))]
    assert (
        max(
            values(hot_keys.scatter(rows, ["id"]).groupBy("key", SALT).count(), "count")
        )
        < len(ROWS) / 16
    )


@pytest.mark.parametrize(
    "row_count, is_dealt_out", [(10, False), (100_000, True), (3_000_000, False)]
)
def test_repartitions_only_under_partitioned_input(
    spark, folder, monkeypatch, row_count, is_dealt_out
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    spark.range(0, row_count, 1, 1).select(
        F.xxhash64("id").alias("noise")
    ).write.parquet((folder / "rows").path)
    df = spark.read.parquet((folder / "rows").path)
    assert (repartition_small_input(df) is not df) == is_dealt_out


def test_chunk_width_decreases_with_key_row_count(rows):
    (key_hash,) = HotKeys.find(rows, ["key"]).counts
    width_cols = [
        chunk_width(HotKeys(["key"], {key_hash: count}))
        for count in (10**5, 10**9, 10**11)
    ]
    widths = rows.filter("key = 'hot'").select(*width_cols).first()
    assert [width * MICROSECOND for width in widths] == [
        HOUR,
        timedelta(minutes=5),
        timedelta(seconds=15),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup = rows.sparkSession.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, extra int"
    )
    with_nulls = rows.replace({key: None for key in "bcdef"}, subset="key")
    assert_same_rows(
        join_lookup(with_nulls, lookup, ["key"], ["id"], how),
        with_nulls.join(lookup, "key", how),
    )


def test_salted_join_rejects_mismatched_key_types(rows):
    with pytest.raises(TypeError):
        join_lookup(
            rows,
            rows.sparkSession.createDataFrame([(1,)], "value int"),
            ["value"],
            ["id"],
        )


def test_adjacent_rows_are_found_across_chunk_boundaries(rows):
    actual = with_adjacent_rows(rows, ["key"], "id", F.expr(FINE_CHUNK))
    expected = [
        {
            "id": row["id"],
            "previous": max(
                (
                    other["id"]
                    for other in filter_by_key(row)
                    if other["id"] < row["id"]
                ),
                default=None,
            ),
            "next": min(
                (
                    other["id"]
                    for other in filter_by_key(row)
                    if other["id"] > row["id"]
                ),
                default=None,
            ),
        }
        for row in ROWS
    ]
    assert_same_rows(
        actual.selectExpr("id", "previous.id AS previous", "next.id AS next"), expected
    )


@pytest.mark.parametrize(
    "chunk, min_length", [(FINE_CHUNK, 1), (FINE_CHUNK, 5), (COARSE_CHUNK, 2)]
)
def test_runs_are_merged_across_chunk_boundaries(rows, chunk, min_length):
    ordered = sorted(ROWS, key=lambda row: row["key"])
    runs = [
        (key, [row["id"] for row in run])
        for key, run in groupby(ordered, lambda row: (row["key"], row["value"]))
    ]
    expected = [
        {
            "key": key,
            "value": value,
            "first": ids[0],
            "last": ids[-1],
            "length": len(ids),
        }
        for (key, value), ids in runs
        if len(ids) >= min_length
    ]
    assert_same_rows(
        find_equal_value_runs(rows, ["key"], "id", F.expr(chunk), "value", min_length),
        expected,
    )


@pytest.mark.parametrize(
    "chunks, include_own", [([FINE_CHUNK], True), ([FINE_CHUNK, COARSE_CHUNK], False)]
)
def test_running_aggregates_accumulate_across_chunk_boundaries(
    rows, chunks, include_own
):
    aggregates = {
        "sum": (F.sum, F.col("value")),
        "last_eight": (F.max, F.expr("IF(value = 8, id, NULL)")),
    }
    actual = with_running_aggregates(
        rows, ["key"], ["id"], [*map(F.expr, chunks)], aggregates, include_own
    )
    expected = []
    for row in ROWS:
        window = [
            other
            for other in filter_by_key(row)
            if other["id"] < row["id"] + include_own
        ]
        last_eight = max(
            (other["id"] for other in window if other["value"] == 8), default=None
        )
        total = sum(other["value"] for other in window) if window else None
        expected.append({**row, "sum": total, "last_eight": last_eight})
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows_per_chunk", [1_000, 5])
def test_rolling_24h_window_excludes_lower_bound(rows, rows_per_chunk):
    aggregates = {"sum": (F.sum, F.col("value")), "lowest": (F.min, F.col("id"))}
    expected = []
    for row in ROWS:
        window = [
            other
            for other in filter_by_key(row)
            if row["time"] - DAY < other["time"] <= row["time"]
        ]
        expected.append(
            {
                **row,
                "sum": sum(other["value"] for other in window),
                "lowest": window[0]["id"],
            }
        )
    assert_same_rows(
        with_rolling_24h_aggregates(
            rows, ["key"], "time", ["id"], aggregates, rows_per_chunk
        ),
        expected,
    )


@pytest.mark.parametrize(
    "entries", [40, 600], ids=["short histories", "a long history"]
)
def test_as_of_join_selects_effective_version(rows, entries):
    versions = [
        *{(event["key"], event["time"]): event for event in EVENTS[:entries]}.values()
    ]
    history = rows.sparkSession.createDataFrame(versions, COLUMNS).selectExpr(
        "key", "time AS since", "id AS version"
    )
    with_null_times = rows.withColumn("time", F.expr("IF(value > 0, time, NULL)"))
    expected = []
    for row in ROWS:
        candidates = [
            version
            for version in filter_by_key(row, versions)
            if row["value"] > 0 and version["time"] <= row["time"]
        ]
        effective_version = max(
            candidates, key=lambda version: version["time"], default={"id": None}
        )
        expected.append({"id": row["id"], "version": effective_version["id"]})
    joined = as_of_join(with_null_times, "time", ["id"], history, "since", ["key"])
    assert_same_rows(joined.select("id", "version"), expected)


def test_count_in_range_bounds_are_inclusive(rows):
    events = rows.sparkSession.createDataFrame(EVENTS, COLUMNS)
    expected = []
    for row in ROWS:
        times = [
            event["time"]
            for event in filter_by_key(row, EVENTS)
            if -3 * HOUR <= event["time"] - row["time"] <= HOUR
        ]
        expected.append(
            {**row, "matches": len(times), "first_match": min(times, default=None)}
        )
    assert_same_rows(
        count_in_range(rows, events, ["key"], "time", ["id"], 3 * HOUR, HOUR), expected
    )


def test_percentiles_are_exact(rows):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = rows.selectExpr("key", "IF(id % 7 = 1, NULL, value * (id % 40)) AS value")
    expected = []
    for key in {row["key"] for row in ROWS}:
        ordered = sorted(
            row["value"] * (row["id"] % 40)
            for row in filter_by_key({"key": key})
            if row["id"] % 7 != 1
        )
        quantiles = {
            name: ordered[math.ceil(len(ordered) * pct / 100) - 1]
            for name, pct in percentiles.items()
        }
        expected.append({"key": key, **quantiles})
    ranks = {name: percentile_rank(pct) for name, pct in percentiles.items()}
    assert_same_rows(
        values_at_ranks(df, ["key"], "value", ranks, bucket_width=16), expected
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = number_rows(
        session.range(500).selectExpr("id * 7 % 500 AS id"), "number", 2**40, ["id"]
    )
    assert len(numbered.inputFiles()) > 1
    assert sorted(numbered.collect()) == [
        (index, 2**40 + index) for index in range(500)
    ]


@pytest.mark.parametrize("tasks", [1, 7, 100])
def test_number_rows_preserves_input_partitioning(spark, tasks):
    numbered = number_rows(spark.range(0, 5000, 1, tasks), "serial", 2**40)
    assert (values(numbered, "serial"), len(numbered.inputFiles())) == (
        [*range(2**40, 2**40 + 5000)],
        tasks,
    )
