"""Detect site outages in an arrival-ordered stream of readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import to_micros, micros_between, period_index
from skyledger.schemas import SITE_KEY, SITE_COLUMNS
from skyledger.sources.folders import Folder, materialize
from skyledger.streaming.fold import StepResult, run_stateful_batches
from skyledger.streaming.lateness import get_max_timestamps
from skyledger.streaming.runner import AVAILABLE_NOW, Pace

_OUTAGE_SCHEMA = f"{SITE_COLUMNS}, last_heard_at timestamp, resumed_at timestamp"
_HEARTBEAT_SCHEMA = f"{SITE_COLUMNS}, ingested_at timestamp"


def silences(
    readings: DataFrame,
    folder: Folder,
    patience: timedelta = timedelta(hours=5),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Find per-site ingestion gaps longer than the `patience` timeout; `resumed_at` is null for ongoing outages.

    Ongoing gaps are measured against the latest ingestion time of any site, so a site can alert while still down.
    """

    def update_state(batch_df: DataFrame, state_df: DataFrame) -> StepResult:
        (max_ingested_at,) = get_max_timestamps(batch_df, "ingested_at")
        # An outage cannot fit inside a `patience`-wide time bucket, so one row per site and bucket is enough.
        buckets = (
            batch_df.unionByName(state_df)
            .groupBy(*SITE_KEY, period_index("ingested_at", patience))
            .agg(
                F.min("ingested_at").alias("first_heard_at"),
                F.max("ingested_at").alias("last_heard_at"),
            )
        )
        resumed_at = F.lead("first_heard_at").over(
            Window.partitionBy(*SITE_KEY).orderBy("first_heard_at")
        )
        is_latest = F.col("resumed_at").isNull()
        is_outage = micros_between(
            "last_heard_at", F.coalesce("resumed_at", max_ingested_at)
        ) > to_micros(patience)
        gaps = buckets.select(
            *SITE_KEY, "last_heard_at", resumed_at.alias("resumed_at")
        )
        gaps = materialize(gaps.filter(is_outage | is_latest))
        last_heartbeats = gaps.filter(is_latest).withColumnRenamed(
            "last_heard_at", "ingested_at"
        )
        return StepResult(
            gaps.filter(~is_latest), gaps.filter(is_latest & is_outage), last_heartbeats
        )

    return run_stateful_batches(
        readings.select(*SITE_KEY, "ingested_at"),
        update_state,
        _OUTAGE_SCHEMA,
        _HEARTBEAT_SCHEMA,
        folder,
        pace,
    )
