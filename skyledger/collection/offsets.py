"""Audit topic offsets: gaps in the log, committed offsets and consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, floor_time
from skyledger.operators.merging import get_latest_by_key
from skyledger.operators.sequences import (
    serial_chunk,
    time_chunk,
    with_adjacent_rows,
    with_running_aggregates,
)
from skyledger.operators.skew import HotKeys
from skyledger.sources.folders import materialize

_COMMIT_ORDER = ("committed_at", "next_offset")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the timestamps of the adjacent messages."""
    offsets = messages.select("partition_id", "msg_offset", "msg_time")
    chunk = serial_chunk(HotKeys.find(offsets, ["partition_id"]), "msg_offset")
    with_adjacent = with_adjacent_rows(
        offsets, ["partition_id"], "msg_offset", chunk, ["msg_time"]
    )
    return with_adjacent.filter("next.msg_offset - 1 > msg_offset").selectExpr(
        "partition_id",
        "msg_offset + 1 AS first_missing",
        "next.msg_offset - 1 AS last_missing",
        "next.msg_offset - msg_offset - 1 AS missing",
        "msg_time AS time_before",
        "next.msg_time AS time_after",
    )


def hourly_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag behind the partition's end offset as of its last commit in each hour."""
    hourly_commits = get_latest_by_key(
        commits.withColumn("hour_start", floor_time("committed_at", HOUR)),
        ["consumer_group", "partition_id", "hour_start"],
        _COMMIT_ORDER,
    )
    produced = messages.groupBy("partition_id", F.col("msg_time").alias("at")).agg(
        F.max("msg_offset").alias("sent")
    )
    timeline = produced.unionByName(
        hourly_commits.withColumnRenamed("committed_at", "at"), allowMissingColumns=True
    )
    with_end_offsets = with_running_aggregates(
        timeline.withColumn("is_commit", F.col("sent").isNull()),
        ["partition_id"],
        ["at", "is_commit"],
        [time_chunk(HotKeys.find(messages, ["partition_id"]), "at")],
        {"end_offset": (F.max, F.col("sent") + 1)},
    )
    lag = F.col("end_offset") - F.least("end_offset", "next_offset")
    return with_end_offsets.filter("is_commit").select(
        "consumer_group",
        "partition_id",
        "hour_start",
        "next_offset",
        "end_offset",
        lag.alias("lag_offsets"),
    )


def get_committed_offsets(commits: DataFrame, consumer_group: str) -> DataFrame:
    """Return each partition's `start_offset` from the group's latest commit, even if it rewound the offset."""
    group_commits = commits.filter(F.col("consumer_group") == consumer_group)
    latest_commits = get_latest_by_key(group_commits, ["partition_id"], _COMMIT_ORDER)
    return latest_commits.selectExpr("partition_id", "next_offset AS start_offset")


def reconcile_ingestion(
    messages: DataFrame, lake: DataFrame, start_offsets: DataFrame | None = None
) -> DataFrame:
    """Count ingested rows, skipped messages and lost offsets for each topic partition.

    An offset is lost if it lies between the partition's `start_offset` and its end offset but has no message.
    """
    topic_stats = messages.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
    )
    lake_stats = lake.groupBy("partition_id").agg(
        F.count("*").alias("lake_rows"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    report = topic_stats.join(lake_stats, "partition_id", "left").fillna(
        {"lake_rows": 0}
    )
    if start_offsets is None:
        report = report.withColumn("start_offset", F.col("first_offset"))
    else:
        report = report.join(start_offsets, "partition_id", "left")
        report = report.withColumn("start_offset", F.coalesce("start_offset", "lowest"))
    return report.selectExpr(
        "partition_id",
        "start_offset",
        "messages - lake_rows AS skipped",
        "lake_rows",
        "first_offset",
        "last_offset",
        "greatest(highest - start_offset + 1 - lake_rows, 0) AS lost_offsets",
    )


def verify_unique_offsets(lake: DataFrame) -> DataFrame:
    """Count the lake's rows and distinct offsets per partition, and raise if any message is duplicated."""
    report = materialize(
        lake.groupBy("partition_id").agg(
            F.count("*").alias("lake_rows"),
            F.count_distinct("msg_offset").alias("distinct_offsets"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    if violation := report.filter("lake_rows != distinct_offsets").first():
        raise RuntimeError(
            f"the lake holds messages of partition {violation.partition_id} more than once"
        )
    return report
