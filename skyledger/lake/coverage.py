"""Completeness and ingestion latency metrics for the lake."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.functions.times import (
    COLLECTION_INTERVAL,
    to_micros,
    micros_between,
    utc_date,
)
from skyledger.lake.series import skewed_site_chunk, filter_valid_readings
from skyledger.operators.quantiles import percentile_rank, values_at_ranks
from skyledger.operators.sequences import with_running_aggregates
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

SKETCH_COLUMNS = "ingest_date date, readings bigint, sites binary, observations binary"
# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14
_MICROS_PER_SECOND = 1_000_000


def find_gaps(
    readings: DataFrame, expected_sites: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find each site's gaps (maximal runs of collection slots with no reading) from `start` to `end`, exclusive.

    The size of a site's set of covered slots is bounded by the time range, regardless of its number of readings.
    """
    num_slots = (end - start) // COLLECTION_INTERVAL
    slot_micros = to_micros(COLLECTION_INTERVAL)
    start_micros = F.unix_micros(F.lit(start))
    slot = floor_div(F.unix_micros("observed_at") - start_micros, slot_micros)
    covered_slots = (
        readings.select(
            *SITE_KEY,
            F.when(slot.between(0, num_slots - 1), slot.cast("int")).alias("slot"),
        )
        .unionByName(expected_sites.select(*SITE_KEY), allowMissingColumns=True)
        .groupBy(*SITE_KEY)
        .agg(F.sort_array(F.collect_set("slot")).alias("covered"))
    )
    # Pair each covered slot with the next. Sentinel slots at both ends catch leading and trailing gaps.
    bounds = F.arrays_zip(
        F.array_prepend("covered", -1).alias("before"),
        F.array_append("covered", num_slots).alias("after"),
    )
    gaps = covered_slots.select(*SITE_KEY, F.inline(bounds)).filter(
        "after - before > 1"
    )
    return gaps.select(
        *SITE_KEY,
        F.timestamp_micros(start_micros + (F.col("before") + 1) * slot_micros).alias(
            "gap_start"
        ),
        F.timestamp_micros(start_micros + F.col("after") * slot_micros).alias(
            "gap_end"
        ),
        (F.col("after") - F.col("before") - 1).alias("missed_slots"),
    )


def daily_delays(
    readings: DataFrame, late_after: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return early, late and out-of-order counts and exact delay percentiles in seconds, per ingestion date.

    A reading is out of order if a later observation from the same site was ingested strictly before it.
    """
    delays = filter_valid_readings(readings).withColumns(
        {
            "ingest_date": utc_date("ingested_at"),
            "delay": micros_between("observed_at", "ingested_at"),
        }
    )
    counts = (
        join_lookup(
            delays,
            _find_out_of_order_arrivals(delays),
            [*SITE_KEY, "ingested_at"],
            ["reading_id"],
            "left",
        )
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("delay") < 0).alias("early"),
            F.count_if(F.col("delay") > to_micros(late_after)).alias("late"),
            F.count_if(F.col("newest_before") > F.col("observed_at")).alias(
                "out_of_order"
            ),
        )
    )
    ranks = {
        "p50_delay": percentile_rank(50),
        "p99_delay": percentile_rank(99),
        "max_delay": percentile_rank(100),
    }
    percentiles = values_at_ranks(
        delays, ["ingest_date"], "delay", ranks, bucket_width=10 * _MICROS_PER_SECOND
    )
    return counts.join(
        percentiles.withColumns(
            {name: F.col(name) / _MICROS_PER_SECOND for name in ranks}
        ),
        "ingest_date",
    )


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the sites and observations for each ingestion date."""
    return (
        filter_valid_readings(readings)
        .groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64(*SITE_KEY), _SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64(*SITE_KEY, "observed_at"), _SKETCH_BITS).alias(
                "observations"
            ),
        )
    )


def estimate_coverage(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct sites and observations per date and over the trailing `window_days`, using only sketches.

    A date may have several sketch rows, for example when each run appends sketches of its own readings.
    """

    def build_estimates(suffix: str) -> list[Column]:
        names = ("sites", "observations")
        return [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_{suffix}")
            for name in names
        ]

    daily = sketches.groupBy("ingest_date").agg(
        F.sum("readings").alias("readings"), *build_estimates("day")
    )
    window_end = F.explode(
        F.sequence("ingest_date", F.date_add("ingest_date", window_days - 1))
    )
    trailing = (
        sketches.withColumn("ingest_date", window_end)
        .groupBy("ingest_date")
        .agg(*build_estimates("week"))
    )
    return daily.join(trailing, "ingest_date")


def _find_out_of_order_arrivals(readings: DataFrame) -> DataFrame:
    """Find the sites and ingestion times with an observation before `newest_before`, the site's previous maximum."""
    batches = readings.groupBy(*SITE_KEY, "ingested_at")
    batches = batches.agg(
        F.min("observed_at").alias("oldest"), F.max("observed_at").alias("newest")
    )
    with_running_max = with_running_aggregates(
        batches,
        SITE_KEY,
        ["ingested_at"],
        [skewed_site_chunk(readings, "ingested_at")],
        {"newest_before": (F.max, F.col("newest"))},
        include_own=False,
    )
    return materialize(
        with_running_max.filter("newest_before > oldest").drop("oldest", "newest")
    )
