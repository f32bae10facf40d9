"""Jobs that validate warehouse constraints, audit loads and repair faulty loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import MEASURES
from skyledger.operators.constraints import write_validated_rows
from skyledger.operators.skew import join_lookup
from skyledger.plans.register import CURRENT_SITES
from skyledger.plans.sql_parts import (
    VALIDATED_LINES,
    FACT_MEASURES,
    LOADABLE,
    conform_readings_sql,
)
from skyledger.schemas import SITE_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import new_job_folder
from skyledger.warehouse.audit import (
    compare_with_lake,
    find_key_conflicts,
    repair_loads,
    summarise_loads,
)
from skyledger.warehouse.dimensions import merge_locations
from skyledger.warehouse.loader import load_facts, retry_quarantine
from skyledger.warehouse.model import FACT_TABLE, StarTables
from skyledger.warehouse.staging import find_broken_references
from skyledger.warehouse.store import Warehouse

# Maps quarantine reasons to reported outcomes, in priority order.
_OUTCOMES = {
    "unknown_site": "no_site",
    "no_time": "no_time",
    "file_name_too_long": "long_file",
    "unfit_measure": "bad_measure",
}


def validate_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows into valid and invalid according to the fact table's column constraints."""
    validated_df = write_validated_rows(
        read_table(spark, data_dir, "staged_facts"),
        FACT_TABLE,
        new_job_folder(spark, "checked-lines"),
    )
    return validated_df.select("line_id", "is_valid", "bad_columns")


LINE_VIOLATIONS_SQL = (
    f"SELECT line_id, bad_columns = '' AS is_valid, bad_columns FROM {VALIDATED_LINES}"
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unique key violations that appending the site registry and staged facts unchanged would cause."""
    return find_key_conflicts(
        *[
            read_table(spark, data_dir, name)
            for name in ("sites", "staged_facts", FACT_TABLE.name)
        ]
    )


KEY_CONFLICTS_SQL = """
SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'site_entry' AS key_name, entry_id::VARCHAR AS key_value FROM sites
    UNION ALL SELECT 'site_coordinates', latitude || ',' || longitude FROM sites
    UNION ALL SELECT 'fact_id', mesure_id::VARCHAR FROM staged_facts
    UNION ALL SELECT 'fact_id', mesure_id::VARCHAR FROM fait_mesures_meteo)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose foreign keys are missing from the time or location dimension."""
    star = StarTables.from_dataset(spark, data_dir)
    return find_broken_references(
        read_table(spark, data_dir, "staged_facts"), star.hours, star.locations
    )


BROKEN_REFERENCES_SQL = """
SELECT line_id, 'temps_id' AS key_column, temps_id AS missing_id, mesure_id
FROM staged_facts ANTI JOIN dim_temps USING (temps_id)
UNION
SELECT line_id, 'localisation_id', localisation_id, mesure_id
FROM staged_facts ANTI JOIN dim_localisation USING (localisation_id)
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how many times each source file was loaded."""
    return summarise_loads(read_table(spark, data_dir, FACT_TABLE.name))


LOAD_AUDIT_SQL = """
SELECT source_fichier, count(*) AS facts, count(DISTINCT localisation_id) AS site_count,
       count(DISTINCT timestamp_ingestion) AS loads, min(timestamp_ingestion) AS first_loaded,
       max(timestamp_ingestion) AS last_loaded, count(*) FILTER (timestamp_ingestion IS NULL) AS untimed
FROM fait_mesures_meteo GROUP BY ALL
"""


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each lake file with its loaded facts to detect missing, partial and duplicate loads."""
    star = StarTables.from_dataset(spark, data_dir)
    return compare_with_lake(
        read_table(spark, data_dir, "lake_readings"), star.facts, star.locations
    )


LOAD_STATUS_SQL = f"""
SELECT *, CASE WHEN fact_rows = loadable_rows THEN 'complete' WHEN fact_rows = 0 THEN 'not_loaded'
               WHEN fact_rows < loadable_rows THEN 'short' ELSE 'excess' END AS load_state
FROM (
    SELECT source_file, count(*) AS lake_rows,
           count(*) FILTER ({LOADABLE} AND localisation_id IS NOT NULL) AS loadable_rows,
           (SELECT count(*) FROM fait_mesures_meteo WHERE source_fichier = source_file) AS fact_rows
    FROM {conform_readings_sql('lake_readings')} LEFT JOIN dim_localisation USING (latitude, longitude) GROUP BY source_file)
"""


def repair_warehouse_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload files with partial or duplicate loads, which the regular load would always skip.

    Runs on a copy of the warehouse. Returns each affected file with its fact counts before and after the repair.
    Files with facts that no longer have matching lake readings are left unchanged.
    """
    warehouse = Warehouse.copy_of(spark, data_dir)
    repair_report_df = repair_loads(
        warehouse, read_table(spark, data_dir, "lake_readings")
    )
    fact_counts_df = (
        warehouse.facts.read()
        .groupBy(F.col("source_fichier").alias("source_file"))
        .count()
    )
    return repair_report_df.join(fact_counts_df, "source_file", "left").selectExpr(
        "source_file",
        "load_state",
        "is_repaired",
        "fact_rows AS facts_before",
        "coalesce(count, 0) AS facts_after",
    )


REPAIRED_LOADS_SQL = f"""
WITH unbacked AS (
    SELECT source_fichier, localisation_id, date_complete, heure, {FACT_MEASURES}
    FROM fait_mesures_meteo LEFT JOIN dim_temps USING (temps_id)
    EXCEPT
    SELECT source_file, localisation_id, observed_at::DATE, hour(observed_at), {FACT_MEASURES}
    FROM {conform_readings_sql('lake_readings')} JOIN dim_localisation USING (latitude, longitude) WHERE {LOADABLE})
SELECT source_file, load_state, is_repaired, fact_rows AS facts_before,
       if(is_repaired, loadable_rows, fact_rows) AS facts_after
FROM (
    SELECT *, NOT EXISTS (FROM unbacked WHERE source_fichier = source_file) AS is_repaired
    FROM ({LOAD_STATUS_SQL}) WHERE load_state IN ('short', 'excess'))
"""


def reload_quarantined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry readings quarantined for an unknown site after merging new sites from the registry.

    Runs on a copy of the warehouse. Returns each quarantined reading's `outcome` and, if loaded, its fact columns.
    """
    warehouse = Warehouse.copy_of(spark, data_dir)
    known_sites_df = warehouse.locations.read().select(*SITE_KEY)
    readings_df = read_table(spark, data_dir, "lake_readings")
    registry_df = read_table(spark, data_dir, "sites")
    load_facts(
        warehouse,
        join_lookup(readings_df, known_sites_df, SITE_KEY, ["reading_id"], "left_anti"),
    )
    merge_locations(
        warehouse,
        join_lookup(registry_df, known_sites_df, SITE_KEY, ["entry_id"], "left_anti"),
    )
    released_df = retry_quarantine(warehouse)

    star = warehouse.read()
    loaded_df = star._replace(
        facts=star.facts.join(released_df, "mesure_id")
    ).facts_with(star.locations)
    fact_cols = [
        "ville",
        "date_complete",
        "heure",
        *[m.warehouse_column for m in MEASURES.values()],
        "source_fichier",
    ]
    outcome = F.coalesce(
        *[
            F.when(F.col("reasons").contains(reason), name)
            for reason, name in _OUTCOMES.items()
        ]
    )
    quarantined_df = warehouse.refused.read().select(
        "reading_id", outcome.alias("outcome")
    )
    return loaded_df.selectExpr(
        "reading_id", "'loaded' AS outcome", *fact_cols
    ).unionByName(quarantined_df, allowMissingColumns=True)


RETRIED_READINGS_SQL = f"""
WITH retried AS (
    SELECT *, CASE WHEN ville IS NULL THEN 'no_site' WHEN observed_at IS NULL THEN 'no_time'
                   WHEN length(source_file) > 200 THEN 'long_file' WHEN unfit <> '' THEN 'bad_measure'
                   ELSE 'loaded' END AS outcome
    FROM {conform_readings_sql('lake_readings')} ANTI JOIN dim_localisation USING (latitude, longitude)
    LEFT JOIN {CURRENT_SITES} USING (latitude, longitude))
SELECT reading_id, outcome, ville, observed_at::DATE AS date_complete, hour(observed_at)::INT AS heure,
       {FACT_MEASURES}, source_file AS source_fichier
FROM retried WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT reading_id, outcome FROM retried WHERE outcome <> 'loaded'
"""
