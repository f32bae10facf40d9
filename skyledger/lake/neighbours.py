"""Spatial consistency checks that compare each site's temperatures with those of neighbouring sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.functions.geo import has_valid_coordinates
from skyledger.lake.series import (
    SLOTS_PER_DAY,
    daily_mean_temperatures,
    slot,
    slot_start,
    filter_valid_readings,
)
from skyledger.operators.proximity import Neighbourhoods
from skyledger.operators.skew import repartition_by_size
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize

# In degrees; well above the floating-point error of a standard deviation computed from sums.
_ROUNDING_MARGIN = 0.001


def find_spatial_outliers(
    readings: DataFrame,
    radius_km: float = 50,
    tolerance: float = 8,
    min_neighbours: int = 3,
    most_listed: int = 256,
) -> DataFrame:
    """Find the slots in which a site's mean temperature differs from its neighbours' median by more than `tolerance`.

    The median is always within one standard deviation of the mean, so neighbourhood sums rule out nearly all
    sites. Each remaining candidate is joined to its neighbours if it has at most `most_listed` of them. In denser
    neighbourhoods, the median is narrowed down from per-cell counts.
    """
    site_days = materialize(_slot_means_by_day(readings))
    site_temperature = F.col("site_temperature")
    neighbourhoods = Neighbourhoods(site_days, radius_km)
    candidates = materialize(
        _neighbour_moments(site_days, neighbourhoods)
        .filter(F.col("neighbours") >= min_neighbours)
        .filter(
            F.abs(site_temperature - F.col("mean"))
            + F.col("deviation")
            + _ROUNDING_MARGIN
            > tolerance
        )
        .select(
            *SITE_KEY,
            "day",
            "slot_of_day",
            site_temperature.alias("value"),
            "neighbours",
        )
    )
    is_dense = F.col("neighbours") > most_listed
    medians = _with_neighbour_medians(
        candidates.filter(~is_dense), site_days, neighbourhoods
    )
    if not (dense_candidates := candidates.filter(is_dense)).isEmpty():
        slot_means = site_days.select(
            *SITE_KEY, "day", F.posexplode("means").alias("slot_of_day", "value")
        ).dropna()
        medians = medians.unionByName(
            neighbourhoods.medians(dense_candidates, slot_means, ["day", "slot_of_day"])
        )
    return medians.filter(F.abs(F.col("value") - F.col("median")) > tolerance).select(
        *SITE_KEY,
        slot_start(F.col("day") * SLOTS_PER_DAY + F.col("slot_of_day")).alias(
            "slot_start"
        ),
        F.col("value").alias("site_temperature"),
        F.col("median").alias("neighbour_median"),
        "neighbours",
    )


def find_level_shifts(
    readings: DataFrame,
    radius_km: float = 50,
    min_days: int = 5,
    min_degrees: float = 1,
) -> DataFrame:
    """Find the most likely change point in each site's temperature relative to its neighbours' average.

    The best split of the daily offsets into two levels is found using running sums, with one row per date.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("observed_date")
    preceding_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = site_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = _daily_offsets(readings, radius_km).select(
        *SITE_KEY,
        F.col("observed_date").alias("shift_date"),
        F.count("*").over(preceding_window).cast("int").alias("days_before"),
        (F.count("*").over(full_window) - F.count("*").over(preceding_window))
        .cast("int")
        .alias("days_after"),
        F.sum("offset").over(preceding_window).alias("sum_before"),
        (
            F.sum("offset").over(full_window) - F.sum("offset").over(preceding_window)
        ).alias("sum_after"),
    )

    shift = F.try_divide("sum_after", "days_after") - F.try_divide(
        "sum_before", "days_before"
    )
    split_score = (
        F.col("days_before").cast("double") * F.col("days_after") * shift * shift
    )
    rank = F.row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy(split_score.desc(), "shift_date")
    )
    return (
        splits.filter(F.least("days_before", "days_after") >= min_days)
        .withColumns({"shift_degrees": shift, "rank": rank})
        .filter((F.col("rank") == 1) & (F.abs("shift_degrees") >= min_degrees))
        .drop("sum_before", "sum_after", "rank")
    )


def _daily_offsets(readings: DataFrame, radius_km: float) -> DataFrame:
    """Compute each site's daily mean minus the average of its neighbours' means. Requires at least two neighbours."""
    daily_means = materialize(daily_mean_temperatures(readings))
    terms = {"sites": F.lit(1), "total": F.col("temperature")}
    totals = (
        Neighbourhoods(daily_means, radius_km)
        .totals(daily_means, ["observed_date"], terms)
        .filter("sites - 1 >= 2")
    )
    offset = F.expr("temperature - (total - temperature) / (sites - 1)")
    return daily_means.join(totals, [*SITE_KEY, "observed_date"]).withColumn(
        "offset", offset
    )


def _slot_means_by_day(readings: DataFrame) -> DataFrame:
    """Return a `means` array per site and `day` with each slot's mean temperature, or null for an empty slot.

    Packing a day's slots into one row means each pair of sites is joined only once per day.
    """
    df = (
        filter_valid_readings(readings, "temperature")
        .filter(has_valid_coordinates())
        .select(*SITE_KEY, slot(), "temperature")
    )
    df = df.withColumn("slot_of_day", F.pmod("slot", F.lit(SLOTS_PER_DAY)))
    means = [
        F.avg(F.when(F.col("slot_of_day") == index, F.col("temperature")))
        for index in range(SLOTS_PER_DAY)
    ]
    return df.groupBy(*SITE_KEY, floor_div("slot", SLOTS_PER_DAY).alias("day")).agg(
        F.array(*means).alias("means")
    )


def _neighbour_moments(
    site_days: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Count the `neighbours` and compute their temperature `mean` and standard `deviation`, per site and slot."""
    slots = range(SLOTS_PER_DAY)
    templates = {"counts": "nvl2({0}, 1, 0)", "sums": "{0}", "squares": "{0} * {0}"}
    terms = {
        f"{name}{i}": F.expr(template.format(f"means[{i}]"))
        for name, template in templates.items()
        for i in slots
    }
    totals = neighbourhoods.totals(site_days, ["day"], terms).select(
        *SITE_KEY,
        "day",
        *[F.array(*[f"{name}{i}" for i in slots]).alias(name) for name in templates],
    )
    return (
        site_days.join(totals, [*SITE_KEY, "day"])
        .select("*", F.posexplode("means").alias("slot_of_day", "site_temperature"))
        .filter("site_temperature IS NOT NULL")
        .selectExpr(
            "*",
            "counts[slot_of_day] - 1 AS neighbours",
            "try_divide(sums[slot_of_day] - site_temperature, neighbours) AS mean",
            "try_divide(squares[slot_of_day] - site_temperature * site_temperature, neighbours) AS mean_square",
            "sqrt(greatest(mean_square - mean * mean, 0D)) AS deviation",
        )
    )


def _with_neighbour_medians(
    candidates: DataFrame, site_days: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Add the `median` of each candidate's neighbours, sizing the partitions by the number of pairs."""
    pairs = neighbourhoods.pairs(candidates, site_days, ["day"])
    neighbour_values = pairs.selectExpr(
        *candidates.columns, "near.means[slot_of_day] AS other"
    ).filter("other IS NOT NULL")
    pair_count = candidates.agg(F.sum("neighbours")).first()[0] or 0
    repartitioned = repartition_by_size(
        neighbour_values, [*SITE_KEY, "day"], pair_count * len(neighbour_values.columns)
    )
    return repartitioned.groupBy(*candidates.columns).agg(
        F.median("other").alias("median")
    )
