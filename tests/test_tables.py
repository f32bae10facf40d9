from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from skyledger.operators.merging import append_new_rows, upsert
from skyledger.sources import folders
from skyledger.sources.dataset import stream_table
from skyledger.sources.folders import (
    Folder,
    new_job_folder,
    materialize,
    temporary_tables,
)
from skyledger.sources.table import Table
from tests.support import values

DATED_SCHEMA = "id bigint, note string, day date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_write_with_existing_commit_label_is_skipped(spark, folder):
    table = Table(folder, "id bigint")
    assert values(table.read(), "id") == []
    table.append(spark.range(2), "batch-11")
    table.append(spark.range(5, 7), "batch-11")
    table.append(spark.range(2, 3), "1")
    assert values(Table(folder, "id bigint").read(), "id") == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder, "id bigint")
    table.append(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 99, 7, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, "change")
    assert values(table.read(), "id") == [0, 1, 2]
    assert not table.has_commit("change")


def test_writes_do_not_affect_base_or_earlier_snapshots(spark, folder):
    table = Table(folder, "id bigint", base=spark.range(2))
    table.append(spark.range(5, 6))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == (
        [0, 1, 5],
        [10, 11, 15],
    )


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = Table(folder, DATED_SCHEMA, partition_by="day")
    table.append(
        spark.createDataFrame(
            [(1, "old", MONDAY), (2, "old", TUESDAY), (3, "old", None)], DATED_SCHEMA
        )
    )
    upsert(
        table,
        spark.createDataFrame([(2, "new", TUESDAY), (4, "new", None)], DATED_SCHEMA),
        ["id"],
    )

    expected = [
        (1, "old", MONDAY),
        (2, "new", TUESDAY),
        (3, "old", None),
        (4, "new", None),
    ]
    assert sorted(table.read().collect()) == expected
    assert len(table.superseded_paths()) == 2
    assert not any(str(MONDAY) in path for path in table.superseded_paths())


def test_replace_partitions_with_empty_df_clears_partition(spark, folder):
    table = Table(folder, DATED_SCHEMA, partition_by="day")
    table.append(
        spark.createDataFrame([(1, "", MONDAY), (2, "", TUESDAY)], DATED_SCHEMA)
    )
    table.replace_partitions(table.read().limit(0), [MONDAY])
    table.discard_own_superseded()
    assert values(table.read(), "id") == [2]
    assert table.superseded_paths() == []


def test_table_instance_discards_only_its_own_superseded_commits(spark, folder):
    Table(folder, "id bigint").append(spark.range(1), "earlier-run")
    table = Table(folder, "id bigint")
    table.replace(spark.range(2), "first")
    table.replace(spark.range(3), "second")
    table.discard_own_superseded()
    assert [
        table.has_commit(label) for label in ("earlier-run", "first", "second")
    ] == [True, False, True]


def test_append_batch_keeps_listing_size_and_file_count_bounded(
    spark, folder, monkeypatch
):
    table = Table(folder, "id bigint", base=spark.range(-1, 0))
    listings = []
    original_names = Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listings.append(original_names(*args)) or listings[-1],
    )
    for batch_id in range(66):
        table.append_batch(
            spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}"
        )
    assert max(map(len, listings)) == 1

    reopened = Table(folder, "id bigint", base=spark.range(-1, 0))
    reopened.append_batch(spark.range(99), "batch-3")
    assert (values(reopened.read(), "id"), len(reopened.read().inputFiles())) == (
        [*range(-1, 66)],
        3,
    )


def test_reader_sees_commits_from_another_instance(spark, folder):
    reader = Table(folder, "id bigint")
    writer = Table(folder, "id bigint")
    for expected_count in range(3):
        assert reader.read().count() == expected_count
        writer.append(spark.range(1))


def test_append_new_rows_skips_existing_keys(spark, folder):
    table = Table(folder, "id bigint")
    append_new_rows(table, spark.range(2), ["id"])
    append_new_rows(table, spark.range(4), ["id"])
    assert values(table.read(), "id") == [0, 1, 2, 3]


def test_folder_lists_names_with_commas_and_spaces(folder):
    parent = folder / "a, b"
    for name in ("x,y", "z z", "w"):
        (parent / name).create()
    assert (parent.names(), parent.names("x*"), (folder / "missing").names()) == (
        ["w", "x,y", "z z"],
        ["x,y"],
        [],
    )


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with temporary_tables():
        file_path = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert file_path.exists() and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.exists()


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(folders, "is_local", lambda spark: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda sc: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_job_folder(spark, "job")


def test_stream_table_raises_for_missing_table(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, folder.path, "lake_readings")
