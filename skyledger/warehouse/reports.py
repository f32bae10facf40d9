"""Reporting queries on the star schema.

Facts are joined to the time dimension, whose size depends only on the date range, then pre-aggregated per site
before the location dimension join. This avoids skew: even the busiest site has only a few rows in that join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_div
from skyledger.functions.measures import MEASURES, exact_mean, exact_sum, is_plausible
from skyledger.lake.series import daily_mean_temperatures
from skyledger.schemas import SITE_KEY
from skyledger.warehouse.model import StarTables

ZONE_KINDS = ("urbain", "rural", "cotier")
OTHER_ZONE = "autre"


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box with inclusive bounds. It crosses the antimeridian if `west` is greater than `east`."""

    south: Decimal | int
    north: Decimal | int
    west: Decimal | int
    east: Decimal | int

    def holds_site(self) -> Column:
        within_west = F.col("longitude") >= self.west
        within_east = F.col("longitude") <= self.east
        in_longitude_range = (
            within_west & within_east
            if self.west <= self.east
            else within_west | within_east
        )
        return (
            F.col("latitude").between(self.south, self.north)
            & in_longitude_range
            & (F.abs("longitude") <= 180)
        )


def aggregate_by_site(
    star: StarTables,
    grain: Sequence[str] = ("date_complete",),
    dates: tuple[date, date] | None = None,
    location_columns: Sequence[str] = ("ville", "pays"),
) -> DataFrame:
    """Compute fact counts and measure statistics per site and `grain`, optionally within a date range.

    `grain` lists the time dimension columns to group by; `location_columns` lists the location columns to include.
    """
    if dates:
        star = star.narrowed_to(F.col("date_complete").between(*dates))
    aggregations = {
        "facts": F.count("*"),
        "min_temperature": F.min("temperature"),
        "max_temperature": F.max("temperature"),
        "max_wind_speed": F.max("wind_speed"),
        **{
            f"mean_{m.warehouse_column}": exact_mean(m.warehouse_column)
            for m in MEASURES.values()
        },
    }
    return (
        star.facts_with_hours()
        .groupBy("localisation_id", *grain)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(star.locations, "localisation_id")
        .select("localisation_id", *grain, *location_columns, *aggregations)
    )


def get_facts_in_areas(star: StarTables, areas: Mapping[str, BoundingBox]) -> DataFrame:
    """Return the facts for sites in each named `area`. A fact appears once per matching area."""
    area_names = F.array_compact(
        F.array(*[F.when(area.holds_site(), name) for name, area in areas.items()])
    )
    sites = star.locations.select(
        "localisation_id", *SITE_KEY, F.explode(area_names).alias("area")
    )
    measure_columns = [measure.warehouse_column for measure in MEASURES.values()]
    return star.facts_with(sites).select(
        "area", "mesure_id", *SITE_KEY, "timestamp_complet", *measure_columns
    )


def roll_up_seasons(star: StarTables) -> DataFrame:
    """Roll up temperatures by town, region, country and overall, per season and across seasons (null `saison`)."""
    per_site = _get_valid_temperature_facts(star).groupBy("localisation_id", "saison")
    per_site = per_site.agg(
        F.count("*").alias("facts"),
        exact_sum("temperature").alias("total"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )
    hierarchy = ["pays", "region", "ville"]
    grouping_sets = [
        [*hierarchy[:depth], *season]
        for depth in range(len(hierarchy) + 1)
        for season in (["saison"], [])
    ]
    level = F.lit([*reversed(hierarchy), "all"])[
        sum(F.grouping(name) for name in hierarchy)
    ]
    aggregations = {
        "facts": F.sum("facts"),
        "site_count": F.count_distinct("localisation_id"),
        "mean_temperature": F.sum("total").cast("double") / F.sum("facts"),
        "min_temperature": F.min("lowest"),
        "max_temperature": F.max("highest"),
    }
    return (
        per_site.join(star.locations, "localisation_id")
        .groupingSets(grouping_sets, *hierarchy, "saison")
        .agg(
            level.alias("place_level"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("place_level", *hierarchy, "saison", *aggregations)
    )


def aggregate_by_solar_hour(star: StarTables) -> DataFrame:
    """Compute the mean and exact median temperature per zone type, season and local solar hour.

    The median is computed from a histogram. At 0.01-degree precision there are at most 15,001
    plausible temperatures, regardless of the number of facts in a group.
    """
    zone = F.collate(F.trim("type_zone"), "UNICODE_CI_AI")
    sites = star.locations.select(
        "localisation_id",
        F.coalesce(
            *[F.when(zone == kind, kind) for kind in ZONE_KINDS], F.lit(OTHER_ZONE)
        ).alias("zone_kind"),
        F.floor((F.col("longitude") + Decimal("7.5")) / 15)
        .cast("int")
        .alias("hours_ahead"),
    )
    group_columns = ["zone_kind", "saison", "solar_hour"]
    histogram = (
        star.facts_with(sites)
        .filter(is_plausible("temperature"))
        .withColumn(
            "solar_hour", F.pmod(F.col("heure") + F.col("hours_ahead"), F.lit(24))
        )
        .groupBy(*group_columns, "temperature")
        .count()
    )

    group_window = Window.partitionBy(*group_columns)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("temperature")),
            "size": F.sum("count").over(group_window),
        }
    )
    lower_median, upper_median = (
        F.min(
            F.when(
                F.col("reached") >= floor_div(F.col("size") + offset, 2),
                F.col("temperature"),
            )
        )
        for offset in (1, 2)
    )
    return cumulative_counts.groupBy(*group_columns).agg(
        F.sum("count").alias("facts"),
        (
            F.sum(F.col("temperature") * F.col("count")).cast("double") / F.sum("count")
        ).alias("mean_temperature"),
        ((lower_median + upper_median).cast("double") / 2).alias("median_temperature"),
    )


def compare_year_over_year(star: StarTables) -> DataFrame:
    """Compare each site's monthly mean of daily mean temperatures with the same month of the previous year."""
    daily_means = (
        _get_valid_temperature_facts(star)
        .groupBy("localisation_id", "date_complete")
        .agg(exact_mean("temperature").alias("mean"))
    )
    monthly_means = daily_means.groupBy(
        "localisation_id",
        F.year("date_complete").alias("annee"),
        F.month("date_complete").alias("mois"),
    ).agg(
        F.count("*").cast("int").alias("day_count"),
        F.avg("mean").alias("mean_temperature"),
    )
    previous_year_window = (
        Window.partitionBy("localisation_id", "mois")
        .orderBy("annee")
        .rangeBetween(-1, -1)
    )
    return monthly_means.select(
        "*",
        F.first("day_count").over(previous_year_window).alias("previous_day_count"),
        F.first("mean_temperature").over(previous_year_window).alias("previous_mean"),
    )


def rank_hottest_sites(star: StarTables, top_n: int = 3) -> DataFrame:
    """Return the `top_n` sites by peak temperature per country and month, breaking ties by lowest ID."""
    peak_sort_key = F.struct(
        (-F.col("temperature")).alias("coolness"), "timestamp_complet"
    )
    peaks = _get_valid_temperature_facts(star).groupBy(
        "localisation_id", "annee", "mois"
    )
    peaks = peaks.agg(
        F.max("temperature").alias("peak_temperature"),
        F.min(peak_sort_key)["timestamp_complet"].alias("peak_hour"),
    )
    rank_window = Window.partitionBy("pays", "annee", "mois").orderBy(
        F.desc("peak_temperature"), "localisation_id"
    )
    return (
        peaks.join(star.locations, "localisation_id")
        .withColumn("heat_rank", F.row_number().over(rank_window))
        .filter(F.col("heat_rank") <= top_n)
        .select(
            "pays",
            "annee",
            "mois",
            "heat_rank",
            "localisation_id",
            "ville",
            "peak_temperature",
            "peak_hour",
        )
    )


def find_record_highs(star: StarTables) -> DataFrame:
    """Return the dates on which a site's daily high exceeded all of its earlier highs, with the previous record."""
    daily_highs = _get_valid_temperature_facts(star).groupBy(
        "localisation_id", "date_complete"
    )
    daily_highs = daily_highs.agg(F.max("temperature").alias("high_temperature"))
    date_window = Window.partitionBy("localisation_id").orderBy("date_complete")
    previous_record = F.max("high_temperature").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_highs.withColumn("previous_record", previous_record)
        .filter("previous_record IS NULL OR high_temperature > previous_record")
        .withColumn("previous_date", F.lag("date_complete").over(date_window))
        .filter("previous_date IS NOT NULL")
    )


def compare_with_normals(
    readings: DataFrame, star: StarTables, normal_year: int, min_facts: int = 10
) -> DataFrame:
    """Compare the lake's daily mean temperatures with each site's baseline for the same month of `normal_year`."""
    normals = (
        _get_valid_temperature_facts(star.narrowed_to(F.col("annee") == normal_year))
        .groupBy("localisation_id", "mois")
        .agg(
            F.count("*").alias("normal_facts"),
            exact_mean("temperature").alias("normal_mean"),
            F.stddev_samp("temperature").alias("normal_stddev"),
        )
        .filter(F.col("normal_facts") >= min_facts)
        .join(star.locations, "localisation_id")
    )
    daily_means = daily_mean_temperatures(readings).withColumn(
        "mois", F.month("observed_date")
    )
    return daily_means.join(normals, [*SITE_KEY, "mois"]).selectExpr(
        "localisation_id",
        "observed_date",
        "temperature AS day_mean",
        "normal_facts",
        "normal_mean",
        "normal_stddev",
        "temperature - normal_mean AS departure",
    )


def sum_degree_days(star: StarTables, base_temperature: float = 18) -> DataFrame:
    """Sum heating and cooling degree days per site and month, relative to `base_temperature`.

    The daily temperature is the midpoint of the day's minimum and maximum. Days without facts are excluded.
    """
    midrange = (F.min("temperature") + F.max("temperature")).cast("double") / 2
    daily_groups = _get_valid_temperature_facts(star).groupBy(
        "localisation_id", "annee", "mois", "date_complete"
    )
    return (
        daily_groups.agg((midrange - base_temperature).alias("excess"))
        .groupBy("localisation_id", "annee", "mois")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.sum(F.greatest(-F.col("excess"), F.lit(0.0))).alias(
                "heating_degree_days"
            ),
            F.sum(F.greatest("excess", F.lit(0.0))).alias("cooling_degree_days"),
        )
    )


def _get_valid_temperature_facts(star: StarTables) -> DataFrame:
    return star.facts_with_hours().filter(is_plausible("temperature"))
