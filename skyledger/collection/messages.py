"""Encode and parse reading messages: JSON objects with five measures, a `timestamp` and an optional site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import join_matching_names
from skyledger.functions.json_text import (
    explode_members,
    evaluate_once,
    parse_fields,
    parse_object,
    decode_utf8,
)
from skyledger.functions.measures import MEASURES, finite_or_null
from skyledger.functions.times import from_epoch_seconds, parse_iso_time, utc_wall_time
from skyledger.operators.skew import repartition_small_input
from skyledger.schemas import (
    DEFAULT_LATITUDE,
    DEFAULT_LONGITUDE,
    LATITUDE_TYPE,
    LONGITUDE_TYPE,
    POSITION_KEY,
    SITE_KEY,
)

_MEASURE_KEYS = [measure.message_key for measure in MEASURES.values()]
_MESSAGE_SCHEMA = ", ".join(
    [
        *[f"{key} float" for key in _MEASURE_KEYS],
        "timestamp string",
        "latitude double",
        "longitude double",
    ]
)
_MESSAGE_STRING_SCHEMA = ", ".join(
    f"{key} string" for key in [*_MEASURE_KEYS, "timestamp"]
)


def encode_messages(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialise each reading as strict UTF-8 JSON in `msg_value`, preceded by the columns in `keep`.

    Missing and non-finite measures are null. The timestamp is `time_text` unchanged or, if that column is absent,
    `observed_at` with microsecond precision.
    """
    if "time_text" in readings.columns:
        timestamp = F.col("time_text")
    else:
        timestamp = F.concat(
            F.translate(utc_wall_time("observed_at").cast("string"), " ", "T"),
            F.lit("Z"),
        )
    measures = [
        finite_or_null(name).alias(measure.message_key)
        for name, measure in MEASURES.items()
    ]
    payload = F.to_json(
        F.struct(*measures, timestamp.alias("timestamp"), *SITE_KEY),
        {"ignoreNullFields": "false"},
    )
    return readings.select(*keep, payload.cast("binary").alias("msg_value"))


def decode_value(messages: DataFrame) -> DataFrame:
    """Add `json_value`: the payload as a string, or null if it is not valid UTF-8."""
    return messages.withColumn("json_value", decode_utf8("msg_value"))


def parse_readings(
    messages: DataFrame, keep: Sequence[str] = POSITION_KEY
) -> DataFrame:
    """Parse each message into one reading, preceded by the columns in `keep`. No message is dropped.

    Missing or unparseable fields are null. A payload that is not a JSON object yields a reading at the
    default site with a null timestamp and null measures. Besides the message's columns, `keep` may include
    `is_object` and `time_text`.
    """
    parsed = _with_parsed_fields(messages).withColumns(
        {
            "is_object": F.col("fields").isNotNull(),
            "time_text": F.col("fields.timestamp"),
        }
    )
    return parsed.select(*keep, *flatten(F.col("fields")))


def flatten(fields: Column) -> list[Column]:
    """Flatten a message's parsed fields into the lake's site, timestamp and measure columns."""
    measures = [
        fields[measure.message_key].alias(name) for name, measure in MEASURES.items()
    ]
    return [
        *site_or_default(fields),
        _observation_time(fields).alias("observed_at"),
        *measures,
    ]


def site_or_default(fields: Column) -> list[Column]:
    """Return the struct's coordinates if both are present and fit their column types, otherwise the default site."""
    latitude = fields["latitude"].try_cast(LATITUDE_TYPE)
    longitude = fields["longitude"].try_cast(LONGITUDE_TYPE)
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    return [
        F.when(has_coordinates, coordinate).otherwise(default).alias(name)
        for name, coordinate, default in zip(
            SITE_KEY, (latitude, longitude), default_site()
        )
    ]


def default_site() -> list[Column]:
    return [
        F.lit(DEFAULT_LATITUDE).cast(LATITUDE_TYPE).alias("latitude"),
        F.lit(DEFAULT_LONGITUDE).cast(LONGITUDE_TYPE).alias("longitude"),
    ]


def find_bad_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be fully parsed, with their original columns plus `reason` and `bad_fields`.

    The reason is `empty`, `malformed` (not a single JSON object) or `bad_field` (a value of the wrong type or format).
    """
    fields = F.col("fields")
    raw_fields = F.col("sent")
    parsed = {
        **{key: fields[key] for key in _MEASURE_KEYS},
        "timestamp": _observation_time(fields),
    }
    incomplete = _with_parsed_fields(messages).filter(
        F.greatest(*[value.isNull() for value in parsed.values()])
    )

    as_strings = F.when(
        fields.isNotNull(),
        parse_fields(F.col("json_value"), _MESSAGE_STRING_SCHEMA, allow_nan=True),
    )
    bad_fields = join_matching_names(
        {
            key: raw_fields[key].isNotNull() & value.isNull()
            for key, value in parsed.items()
        }
    )
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(fields.isNull(), "malformed")
        .when(F.col("bad_fields") != "", "bad_field")
    )
    validated = incomplete.withColumn("sent", evaluate_once(as_strings)).withColumn(
        "bad_fields", bad_fields
    )
    return validated.select(
        *messages.columns, reason.alias("reason"), "bad_fields"
    ).filter("reason IS NOT NULL")


def payload_bytes() -> Column:
    """Return the size of `msg_value` in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint")


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count strict JSON messages by top-level key and JSON type, with first-seen and last-seen timestamps."""
    return (
        explode_members(repartition_small_input(messages), decode_utf8("msg_value"))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    fields = parse_object(F.col("json_value"), _MESSAGE_SCHEMA, allow_nan=True)
    return decode_value(repartition_small_input(messages)).withColumn(
        "fields", evaluate_once(fields)
    )


def _observation_time(fields: Column) -> Column:
    # 1712715360 and "1712715360" parse to the same string. These rare messages are re-parsed to distinguish the two.
    epoch_seconds = parse_fields(
        F.col("json_value"), "timestamp bigint", allow_nan=True
    )["timestamp"]
    time_text = fields["timestamp"]
    return F.when(
        time_text.isNotNull(),
        F.coalesce(parse_iso_time(time_text), from_epoch_seconds(epoch_seconds)),
    )
