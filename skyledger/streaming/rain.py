"""Detect rain episodes in an arrival-ordered stream of readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import plausible
from skyledger.functions.times import (
    to_micros,
    micros_between,
    period_index,
    shift_time,
)
from skyledger.schemas import SITE_KEY, SITE_COLUMNS
from skyledger.sources.folders import Folder, materialize
from skyledger.streaming.fold import StepResult, run_stateful_batches
from skyledger.streaming.lateness import is_within_allowed_lateness, get_batch_watermark
from skyledger.streaming.runner import AVAILABLE_NOW, Pace

_EPISODE_SCHEMA = f"{SITE_COLUMNS}, first_at timestamp, last_at timestamp, wet_readings bigint, peak_intensity float"


def rain_episodes(
    readings: DataFrame,
    folder: Folder,
    max_gap: timedelta = timedelta(hours=3),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize wet readings at most `max_gap` apart into episodes. A late reading can merge two episodes."""

    def update_state(batch_df: DataFrame, state_df: DataFrame) -> StepResult:
        # Readings in the same `max_gap`-wide time bucket share an episode, so pre-aggregate per site and bucket.
        partials = (
            batch_df.filter(
                is_within_allowed_lateness() & (plausible("rainintensity") > 0)
            )
            .groupBy(*SITE_KEY, period_index("observed_at", max_gap))
            .agg(
                F.min("observed_at").alias("first_at"),
                F.max("observed_at").alias("last_at"),
                F.count("*").alias("wet_readings"),
                F.max("rainintensity").alias("peak_intensity"),
            )
        )
        episodes = materialize(
            _merge_episodes(
                partials.select(*state_df.columns).unionByName(state_df), max_gap
            )
        )
        is_final = shift_time("last_at", max_gap) < get_batch_watermark(batch_df)
        return StepResult(
            episodes.filter(is_final),
            episodes.filter(~is_final),
            episodes.filter(~is_final),
        )

    stream = readings.select(*SITE_KEY, "observed_at", "ingested_at", "rainintensity")
    return run_stateful_batches(
        stream, update_state, _EPISODE_SCHEMA, _EPISODE_SCHEMA, folder, pace
    )


def _merge_episodes(partials: DataFrame, max_gap: timedelta) -> DataFrame:
    site_window = Window.partitionBy(*SITE_KEY).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = previous_end.isNull() | (
        micros_between(previous_end, "first_at") > to_micros(max_gap)
    )
    return (
        partials.withColumn("start", F.when(is_start, F.col("first_at")))
        .withColumn("start", F.max("start").over(site_window))
        .groupBy(*SITE_KEY, F.col("start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("wet_readings").alias("wet_readings"),
            F.max("peak_intensity").alias("peak_intensity"),
        )
    )
