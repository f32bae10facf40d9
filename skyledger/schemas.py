"""Table schemas and shared keys for the observation service."""

from decimal import Decimal

SITE_KEY = ("latitude", "longitude")
POSITION_KEY = ("partition_id", "msg_offset")

LATITUDE_TYPE = "decimal(10,8)"
LONGITUDE_TYPE = "decimal(11,8)"

# Default coordinates for messages that do not specify a site.
DEFAULT_LATITUDE = Decimal("14.6937")
DEFAULT_LONGITUDE = Decimal("-17.4441")

WAREHOUSE_SCHEMA = "meteo_dw"

SITE_COLUMNS = f"latitude {LATITUDE_TYPE}, longitude {LONGITUDE_TYPE}"
POSITION_COLUMNS = "partition_id bigint, msg_offset bigint"
MEASURE_COLUMNS = "temperature float, humidity float, windspeed float, cloudcover float, rainintensity float"
READING_COLUMNS = f"{SITE_COLUMNS}, observed_at timestamp, {MEASURE_COLUMNS}"

TABLE_SCHEMAS = {
    "sites": (
        f"entry_id bigint, ville string, region string, pays string, {SITE_COLUMNS}, type_zone string, "
        "valid_from timestamp"
    ),
    "api_responses": (
        f"response_id bigint, run_at timestamp, attempt int, requested_at timestamp, {SITE_COLUMNS}, "
        "http_status int, latency_ms int, body string"
    ),
    "topic_messages": (
        f"{POSITION_COLUMNS}, topic string, msg_key binary, msg_value binary, msg_time timestamp, "
        "msg_time_type int"
    ),
    "consumer_commits": (
        "consumer_group string, partition_id bigint, next_offset bigint, committed_at timestamp"
    ),
    "lake_readings": f"reading_id bigint, {READING_COLUMNS}, source_file string, ingested_at timestamp",
    "index_docs": "doc_id string, index_name string, indexed_at timestamp, doc string",
    "dim_temps": (
        "temps_id bigint, date_complete date, annee int, mois int, jour int, heure int, jour_semaine int, "
        "nom_jour string, nom_mois string, saison string, timestamp_complet timestamp_ntz"
    ),
    "dim_localisation": (
        f"localisation_id bigint, ville string, region string, pays string, {SITE_COLUMNS}, type_zone string"
    ),
    "fait_mesures_meteo": (
        "mesure_id bigint, temps_id bigint, localisation_id bigint, temperature decimal(5,2), "
        "humidity decimal(5,2), wind_speed decimal(6,2), cloud_cover decimal(5,2), "
        "rain_intensity decimal(8,3), timestamp_ingestion timestamp_ntz, source_fichier string, "
        "api_source string"
    ),
    "staged_facts": (
        "line_id bigint, mesure_id bigint, temps_id bigint, localisation_id bigint, "
        "temperature decimal(12,4), humidity decimal(12,4), wind_speed decimal(12,4), "
        "cloud_cover decimal(12,4), rain_intensity decimal(12,4), timestamp_ingestion timestamp_ntz, "
        "source_fichier string, api_source string"
    ),
}
