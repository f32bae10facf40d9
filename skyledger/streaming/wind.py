"""Generate strong-wind alerts from an arrival-ordered stream of readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import is_plausible
from skyledger.operators.sequences import (
    serial_chunk,
    time_chunk,
    with_running_aggregates,
)
from skyledger.operators.skew import HotKeys
from skyledger.schemas import SITE_KEY, SITE_COLUMNS
from skyledger.sources.folders import Folder, materialize
from skyledger.streaming.fold import StepResult, run_stateful_batches
from skyledger.streaming.lateness import is_within_allowed_lateness, get_batch_watermark
from skyledger.streaming.runner import AVAILABLE_NOW, Pace

_ALERT_SCHEMA = (
    f"opening_id bigint, {SITE_COLUMNS}, opened_at timestamp, closed_at timestamp, readings bigint, "
    "peak_windspeed float"
)
_WIND_READING_SCHEMA = f"{SITE_COLUMNS}, observed_at timestamp, reading_id bigint, windspeed float, weight bigint"


def wind_alerts(
    readings: DataFrame,
    folder: Folder,
    opens_at: float = 40,
    closes_below: float = 25,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Open an alert when wind speed reaches `opens_at` and close it below `closes_below`, in event-time order.

    The last day's readings stay in state, since late data can still fall between them. Older readings of an
    open alert are collapsed into one state row holding their peak wind speed, with their count as its weight.
    """
    if closes_below > opens_at:
        raise ValueError("an alert cannot close at a stronger wind than it opens at")

    def update_state(batch_df: DataFrame, state_df: DataFrame) -> StepResult:
        watermark = get_batch_watermark(batch_df)
        valid_df = batch_df.filter(
            is_within_allowed_lateness() & is_plausible("windspeed")
        ).withColumn("weight", F.lit(1))
        wind_df = valid_df.select(*state_df.columns).unionByName(state_df)

        is_strong = F.col("windspeed") >= opens_at
        is_calm = F.col("windspeed") < closes_below
        is_expired = F.col("observed_at") < watermark
        alerts = materialize(
            _summarise_alerts(
                _select_alert_readings(wind_df, is_strong, is_calm), is_calm, is_expired
            )
        )
        is_final = (F.col("closed_at") < watermark).eqNullSafe(True)
        summaries = alerts.filter(
            ~is_final & (F.col("opened_at") < watermark)
        ).selectExpr(
            *SITE_KEY,
            "opened_at AS observed_at",
            "opening_id AS reading_id",
            "old_peak AS windspeed",
            "old_readings AS weight",
        )
        return StepResult(
            alerts.filter(is_final),
            alerts.filter(~is_final),
            wind_df.filter(~is_expired).unionByName(summaries),
        )

    stream = readings.select(
        *SITE_KEY, "reading_id", "observed_at", "ingested_at", "windspeed"
    )
    return run_stateful_batches(
        stream, update_state, _ALERT_SCHEMA, _WIND_READING_SCHEMA, folder, pace
    )


def _select_alert_readings(
    wind_df: DataFrame, is_strong: Column, is_calm: Column
) -> DataFrame:
    """Select readings that open, continue or close an alert. Readings of the same alert share `last_calm`."""
    sort_key = F.col("place")
    hot_sites = HotKeys.find(wind_df, SITE_KEY)
    chunks = [time_chunk(hot_sites, "observed_at")] if hot_sites else []
    if hot_sites and (
        hot_timestamps := HotKeys.find(wind_df, [*SITE_KEY, "observed_at"])
    ):
        # Duplicates of an observation share a timestamp and cannot be split by time, so chunk them by ID.
        id_chunk = F.struct(
            "observed_at", serial_chunk(hot_timestamps, "reading_id").alias("ids")
        )
        chunks.insert(0, F.when(chunks[0].isNotNull(), id_chunk))
    annotated = with_running_aggregates(
        wind_df.withColumn("place", F.struct("observed_at", "reading_id")),
        SITE_KEY,
        ["observed_at", "reading_id"],
        chunks,
        {
            "last_calm": (F.max, F.when(is_calm, sort_key)),
            "last_strong": (F.max, F.when(is_strong, sort_key)),
        },
        include_own=False,
    )
    was_open = F.greatest("last_calm", "last_strong") == F.col("last_strong")
    return annotated.filter(is_strong | was_open)


def _summarise_alerts(
    alert_readings: DataFrame, is_calm: Column, is_expired: Column
) -> DataFrame:
    return alert_readings.groupBy(*SITE_KEY, "last_calm").agg(
        F.min("place")["reading_id"].alias("opening_id"),
        F.min("observed_at").alias("opened_at"),
        F.max(F.when(is_calm, F.col("observed_at"))).alias("closed_at"),
        F.sum(F.when(~is_calm, F.col("weight"))).alias("readings"),
        F.max("windspeed").alias("peak_windspeed"),
        F.sum(F.when(is_expired, F.col("weight"))).alias("old_readings"),
        F.max(F.when(is_expired, F.col("windspeed"))).alias("old_peak"),
    )
