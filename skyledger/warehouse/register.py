"""Version history and proximity clustering for the manually maintained site register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.lake.series import skewed_site_chunk
from skyledger.operators.merging import get_latest_by_key
from skyledger.operators.proximity import cluster_by_distance
from skyledger.operators.sequences import with_adjacent_rows, with_running_aggregates
from skyledger.operators.skew import join_lookup
from skyledger.operators.temporal import as_of_join
from skyledger.schemas import SITE_KEY
from skyledger.sources.folders import materialize
from skyledger.warehouse.dimensions import PLACE


def get_effective_entries(register: DataFrame) -> DataFrame:
    """Return the latest entry for each site and `valid_from`, dropping entries that are missing either."""
    key_columns = [*SITE_KEY, "valid_from"]
    return get_latest_by_key(
        register.dropna(subset=key_columns), key_columns, ["entry_id"]
    )


def build_site_versions(register: DataFrame) -> DataFrame:
    """Build each site's SCD Type 2 history with validity periods. Unchanged entries do not start a new version."""
    chunk = skewed_site_chunk(register, "valid_from")
    entries = get_effective_entries(register).select(
        *SITE_KEY, "valid_from", F.struct(*PLACE).alias("place")
    )
    with_previous = with_adjacent_rows(
        entries, SITE_KEY, "valid_from", chunk, ["place"]
    )
    changes = materialize(
        with_previous.filter("NOT previous.place <=> place").select(*entries.columns)
    )

    versions = with_running_aggregates(
        changes, SITE_KEY, ["valid_from"], [chunk], {"version_no": (F.sum, F.lit(1))}
    )
    return with_adjacent_rows(versions, SITE_KEY, "valid_from", chunk).selectExpr(
        *SITE_KEY,
        "CAST(version_no AS int)",
        "place.*",
        "valid_from",
        "next.valid_from AS valid_to"
    )


def join_register_as_of(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Join each reading to the register entry in effect for its site as of `observed_at`."""
    return as_of_join(
        readings,
        "observed_at",
        ["reading_id"],
        get_effective_entries(register),
        "valid_from",
        SITE_KEY,
    )


def cluster_nearby_sites(register: DataFrame, radius_km: float = 1) -> DataFrame:
    """Transitively cluster sites within `radius_km` of each other; `group_id` is the cluster's minimum `entry_id`."""
    sites = (
        register.filter(has_valid_coordinates())
        .groupBy(*SITE_KEY)
        .agg(F.min("entry_id").alias("entry_id"))
    )
    clustered = materialize(cluster_by_distance(sites, "entry_id", radius_km))
    clusters = clustered.groupBy("group").agg(
        F.min("entry_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(clustered, clusters, ["group"], ["entry_id"]).select(
        *SITE_KEY, "group_id", "group_size"
    )
