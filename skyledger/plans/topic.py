"""Topic diagnostics jobs: payload validation, offset gaps and consumer lag."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.collection.messages import (
    profile_fields,
    find_bad_messages,
    payload_bytes,
)
from skyledger.collection.offsets import find_offset_gaps, hourly_consumer_lag
from skyledger.functions.measures import MEASURES
from skyledger.plans.sql_parts import PARSED_MESSAGES, STRICT_MESSAGES
from skyledger.schemas import POSITION_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import new_job_folder
from skyledger.sources.table import Table


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be fully parsed, preserving raw payloads for debugging producers."""
    bad_messages = find_bad_messages(read_table(spark, data_dir, "topic_messages"))
    quarantine = Table(new_job_folder(spark, "quarantine"), bad_messages.schema)
    quarantine.append(bad_messages)
    return quarantine.read().select(
        *POSITION_KEY, "reason", "bad_fields", payload_bytes().alias("payload_bytes")
    )


_INVALID_KEYS = ", ".join(
    f"CASE WHEN json_type(j, '$.{key}') <> 'NULL' AND {column} IS NULL THEN '{key}' END"
    for column, key in [
        *[(name, m.message_key) for name, m in MEASURES.items()],
        ("observed_at", "timestamp"),
    ]
)
BAD_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset,
       CASE WHEN payload_bytes = 0 THEN 'empty' WHEN j IS NULL THEN 'malformed' ELSE 'bad_field' END AS reason,
       bad_fields, payload_bytes
FROM (
    SELECT *, concat_ws(',', {_INVALID_KEYS}) AS bad_fields, coalesce(octet_length(msg_value), 0) AS payload_bytes
    FROM {PARSED_MESSAGES})
WHERE j IS NULL OR bad_fields <> ''
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and JSON types, with first and last seen times, to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, "topic_messages"))


FIELD_PROFILE_SQL = f"""
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (
    SELECT msg_time, unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS kind
    FROM {STRICT_MESSAGES})
GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the topic, which ingestion silently skips."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


OFFSET_GAPS_SQL = """
SELECT partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
       last_missing - msg_offset AS missing, msg_time AS time_before, lead(msg_time) OVER log AS time_after
FROM topic_messages WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lag per consumer group and partition to detect stalled consumers."""
    return hourly_consumer_lag(
        read_table(spark, data_dir, "consumer_commits"),
        read_table(spark, data_dir, "topic_messages"),
    )


CONSUMER_LAG_SQL = """
WITH hourly AS (
    SELECT *, date_trunc('hour', committed_at) AS hour_start FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, partition_id, hour_start ORDER BY committed_at DESC, next_offset DESC) = 1)
SELECT consumer_group, h.partition_id, hour_start, next_offset, max(msg_offset) + 1 AS end_offset,
       CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS lag_offsets
FROM hourly h LEFT JOIN topic_messages m ON m.partition_id = h.partition_id AND msg_time <= committed_at
GROUP BY 1, 2, 3, 4
"""
