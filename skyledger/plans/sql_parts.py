"""DuckDB SQL fragments shared by the job queries. They assume a UTC session time zone."""

PLAUSIBLE_TEMPERATURE = "observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60"
VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
WITHIN_ALLOWED_LATENESS = "epoch_us(ingested_at) - epoch_us(observed_at) <= 86400000000"
LATEST_PER_OBSERVATION = "row_number() OVER (PARTITION BY latitude, longitude, observed_at ORDER BY reading_id DESC) = 1"
LOADABLE = "observed_at IS NOT NULL AND unfit = '' AND length(source_file) <= 200"
SLOT_START = "time_bucket(INTERVAL 2 HOUR, observed_at)"
STAR_JOIN = "fait_mesures_meteo JOIN dim_temps USING (temps_id) JOIN dim_localisation USING (localisation_id)"
LAKE_MEASURES = "temperature, humidity, windspeed, cloudcover, rainintensity"
FACT_MEASURES = "temperature, humidity, wind_speed, cloud_cover, rain_intensity"

# Unpivot to one row per reading and measure, with the measure's list index and plausible range.
MEASURE_VALUES = f"""(
    SELECT reading_id, latitude, longitude, observed_at, measure, place, low, high, [{LAKE_MEASURES}][place] AS v
    FROM lake_readings, (VALUES
        ('temperature', 1, -90, 60), ('humidity', 2, 0, 100), ('windspeed', 3, 0, 400),
        ('cloudcover', 4, 0, 100), ('rainintensity', 5, 0, 500)) m(measure, place, low, high))"""

DAILY_MEANS = f"""(
    SELECT latitude, longitude, observed_at::DATE AS observed_date, avg(temperature::DOUBLE) AS mean
    FROM lake_readings WHERE {PLAUSIBLE_TEMPERATURE} GROUP BY ALL)"""

VALIDATED_LINES = """(
    SELECT *, concat_ws(',',
        CASE WHEN mesure_id IS NULL THEN 'mesure_id' END, CASE WHEN temps_id IS NULL THEN 'temps_id' END,
        CASE WHEN localisation_id IS NULL THEN 'localisation_id' END,
        CASE WHEN abs(temperature) >= 999.995 THEN 'temperature' END,
        CASE WHEN abs(humidity) >= 999.995 THEN 'humidity' END,
        CASE WHEN abs(wind_speed) >= 9999.995 THEN 'wind_speed' END,
        CASE WHEN abs(cloud_cover) >= 999.995 THEN 'cloud_cover' END,
        CASE WHEN abs(rain_intensity) >= 99999.9995 THEN 'rain_intensity' END,
        CASE WHEN length(source_fichier) > 200 THEN 'source_fichier' END,
        CASE WHEN length(api_source) > 50 THEN 'api_source' END) AS bad_columns
    FROM staged_facts)"""


def distance(left: str, right: str) -> str:
    """Build SQL for the great-circle distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)))))"""


def json_object(text: str, allow_nan: bool = False) -> str:
    """Build SQL that returns `text` if it is a single JSON object, or NULL otherwise.

    Extra checks are needed because DuckDB's parser also accepts NaN, infinities and trailing commas.
    """
    invalid_pattern = r"inf|,\s*[\]}]" if allow_nan else r"nan|inf|,\s*[\]}]"
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return f"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]')
        AND NOT regexp_matches({masked_text}, '{invalid_pattern}', 'i') THEN {text} END"""


def json_number(path: str) -> str:
    """Build SQL that extracts the number at `path` from the JSON column `j`."""
    return f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '{path}')::DOUBLE END"


def json_text(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN j ->> '{path}' END"


def json_measures(parent_path: str) -> str:
    """Build SQL that extracts the five measures under `parent_path` in `j` as floats with their lake column names."""
    columns = []
    for key in ("temperature", "humidity", "windSpeed", "cloudCover", "rainIntensity"):
        expr = json_number(f"{parent_path}.{key}")
        columns.append(
            f"coalesce(try_cast({expr} AS FLOAT), ({expr} * 'inf'::DOUBLE)::FLOAT) AS {key.lower()}"
        )
    return ", ".join(columns)


_LATITUDE = f"try_cast({json_number('$.latitude')} AS DECIMAL(10,8))"
_LONGITUDE = f"try_cast({json_number('$.longitude')} AS DECIMAL(11,8))"
_SITE = f"""coalesce(CASE WHEN {_LONGITUDE} IS NOT NULL THEN {_LATITUDE} END, 14.6937) AS latitude,
    coalesce(CASE WHEN {_LATITUDE} IS NOT NULL THEN {_LONGITUDE} END, -17.4441) AS longitude"""
_ISO_TIME = f"try_cast({json_text('$.timestamp')} AS TIMESTAMPTZ)"

# Topic messages with the parsed reading and the payload as `j` (NULL unless it is a JSON object).
PARSED_MESSAGES = f"""(
    SELECT *, {_SITE}, {json_measures('$')},
           CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp((j ->> '$.timestamp')::BIGINT) ELSE {_ISO_TIME} END AS observed_at
    FROM (SELECT *, {json_object('try(decode(msg_value))', allow_nan=True)} AS j FROM topic_messages))"""

STRICT_MESSAGES = (
    f"(SELECT *, {json_object('try(decode(msg_value))')} AS j FROM topic_messages)"
)

CLASSIFIED_RESPONSES = f"""(
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN j IS NULL THEN 'bad_json'
                   WHEN json_type(j, '$.data') <> 'OBJECT' OR json_type(j, '$.data.values') <> 'OBJECT'
                   THEN 'bad_shape' END AS reason
    FROM (SELECT *, {json_object('body')} AS j FROM api_responses))"""

RESPONSE_READINGS = f"""(
    SELECT latitude, longitude, {json_text('$.data.time')} AS time_text, {json_measures('$.data.values')}
    FROM {CLASSIFIED_RESPONSES} WHERE reason IS NULL)"""

INDEXED_READINGS = f"""(
    SELECT {_SITE}, {_ISO_TIME} AS observed_at, indexed_at, {json_measures('$')}
    FROM (SELECT indexed_at, {json_object('doc')} AS j FROM index_docs WHERE index_name = 'weather_data'))"""


def conform_readings_sql(readings: str) -> str:
    """Build SQL that renames and casts measures to the warehouse schema, listing failed casts in `unfit`."""
    column_mapping = {
        "temperature": ("temperature", "DECIMAL(5,2)"),
        "humidity": ("humidity", "DECIMAL(5,2)"),
        "wind_speed": ("windspeed", "DECIMAL(6,2)"),
        "cloud_cover": ("cloudcover", "DECIMAL(5,2)"),
        "rain_intensity": ("rainintensity", "DECIMAL(8,3)"),
    }
    cast_exprs = {
        name: f"try_cast(round(try_cast(r.{source_col}::VARCHAR AS DECIMAL(30,15)), {sql_type[-2]}) AS {sql_type})"
        for name, (source_col, sql_type) in column_mapping.items()
    }
    columns = ", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    failed_casts = ", ".join(
        f"CASE WHEN r.{column_mapping[name][0]} IS NOT NULL AND {expr} IS NULL THEN '{name}' END"
        for name, expr in cast_exprs.items()
    )
    return f"(SELECT r.* EXCLUDE ({LAKE_MEASURES}), {columns}, concat_ws(',', {failed_casts}) AS unfit FROM {readings} r)"
