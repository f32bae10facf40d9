"""The star schema: an hourly time dimension, a location dimension and a fact table with one row per reading."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.constraints import INSERTION_TIME, TableModel
from skyledger.operators.skew import join_lookup
from skyledger.schemas import SITE_KEY, TABLE_SCHEMAS
from skyledger.sources.dataset import read_table

SCHEMA_COMMENT = "Weather observations as a star schema"
DEFAULT_API_SOURCE = "weather_api"

TIME_DIMENSION = TableModel(
    name="dim_temps",
    comment="One row per UTC hour, with its calendar attributes",
    columns=TABLE_SCHEMAS["dim_temps"],
    primary_key="temps_id",
    unique_key=("date_complete", "heure"),
    required=(
        "temps_id",
        "date_complete",
        "annee",
        "mois",
        "jour",
        "heure",
        "jour_semaine",
        "nom_jour",
        "nom_mois",
        "saison",
        "timestamp_complet",
    ),
    max_lengths={"nom_jour": 10, "nom_mois": 10, "saison": 10},
)
LOCATION_DIMENSION = TableModel(
    name="dim_localisation",
    comment="One row per observation site, with its current place names",
    columns=TABLE_SCHEMAS["dim_localisation"],
    primary_key="localisation_id",
    unique_key=SITE_KEY,
    required=("localisation_id", "ville", "pays", *SITE_KEY),
    max_lengths={"ville": 100, "region": 100, "pays": 100, "type_zone": 20},
)
FACT_TABLE = TableModel(
    name="fait_mesures_meteo",
    comment="One row per weather reading, with the file and the load that it came from",
    columns=TABLE_SCHEMAS["fait_mesures_meteo"],
    primary_key="mesure_id",
    required=("mesure_id", "temps_id", "localisation_id"),
    max_lengths={"source_fichier": 200, "api_source": 50},
    foreign_keys={
        "temps_id": TIME_DIMENSION.name,
        "localisation_id": LOCATION_DIMENSION.name,
    },
    defaults={
        "timestamp_ingestion": INSERTION_TIME,
        "api_source": f"'{DEFAULT_API_SOURCE}'",
    },
)
# Dimensions come first: a fact can only be written after the rows its foreign keys reference.
TABLE_MODELS = (TIME_DIMENSION, LOCATION_DIMENSION, FACT_TABLE)


class StarTables(NamedTuple):
    """DataFrames for the three star schema tables, in `TABLE_MODELS` order."""

    hours: DataFrame
    locations: DataFrame
    facts: DataFrame

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> StarTables:
        return cls(*[read_table(spark, data_dir, model.name) for model in TABLE_MODELS])

    def facts_with_hours(self) -> DataFrame:
        """Join the facts to the time dimension, dropping facts with no matching hour."""
        return join_lookup(self.facts, self.hours, ["temps_id"], ["mesure_id"])

    def facts_with(self, sites: DataFrame) -> DataFrame:
        """Join the result of `facts_with_hours` to `sites`, a DataFrame derived from the location dimension."""
        return join_lookup(
            self.facts_with_hours(),
            sites,
            ["localisation_id"],
            ["mesure_id"],
            keys_like=self.facts,
        )

    def narrowed_to(self, hour_predicate: Column) -> StarTables:
        """Filter the time dimension by `hour_predicate`, and the facts to the ID range of the matching hours.

        Hour IDs are assigned in load order, so the range filter lets the scan skip most files from other loads.
        """
        hours = self.hours.filter(hour_predicate)
        min_id, max_id = hours.agg(F.min("temps_id"), F.max("temps_id")).first()
        return self._replace(
            hours=hours,
            facts=self.facts.filter(F.col("temps_id").between(min_id, max_id)),
        )
