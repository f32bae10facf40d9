import json
import math
import shutil
import time
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from skyledger.collection.offsets import verify_unique_offsets
from skyledger.lake.store import scan_single_site_lake
from skyledger.plans.ingestion import ingest_rate_limited
from skyledger.sources.dataset import read_table
from tests.support import make_df, collect_records, site, utc, values

START_OFFSETS = "partition_id bigint, start_offset bigint"


def test_duplicate_offsets_are_rejected(spark):
    with pytest.raises(RuntimeError, match="partition 4"):
        verify_unique_offsets(
            make_df(spark, "topic_messages", [{"partition_id": 4, "msg_offset": 1}] * 2)
        )


@pytest.mark.parametrize(
    "dataset", ["small_dataset", "awkward_dataset", "empty_dataset"]
)
def test_rate_limited_batches_preserve_order_within_partitions(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    backlog = (
        read_table(spark, data_dir, "topic_messages")
        .select("partition_id", "msg_offset", "msg_time")
        .collect()
    )
    ingested = sorted(ingest_rate_limited(spark, data_dir).collect())

    assert [row[:3] for row in ingested] == sorted(backlog)
    assert all(
        size <= math.ceil(len(backlog) / 4)
        for size in Counter(row.batch_no for row in ingested).values()
    )
    assert all(
        a.batch_no <= b.batch_no
        for a, b in pairwise(ingested)
        if a.partition_id == b.partition_id
    )


def test_lake_without_coordinates_uses_default_site(spark, folder):
    schema = "windSpeed float, timestamp timestamp"
    for wind_speeds in ([1.0, 2.0], [3.0]):
        df = spark.createDataFrame(
            [(speed, utc("2024-03-01")) for speed in wind_speeds], schema
        )
        df.coalesce(1).write.parquet(folder.path, mode="append")

    readings = collect_records(scan_single_site_lake(folder).orderBy("reading_id"))
    assert [row["windspeed"] for row in readings] == [1, 2, 3]
    assert len({row["reading_id"] for row in readings}) == 3
    for row in readings:
        assert (
            row.items()
            >= {**site(14.6937, -17.4441), "observed_at": utc("2024-03-01")}.items()
        )
        assert (Path(folder.path) / row["source_file"]).exists()
