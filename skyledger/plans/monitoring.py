"""Jobs that populate and query the monitoring stores."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.collection.messages import payload_bytes
from skyledger.functions.json_text import key_count
from skyledger.functions.measures import MEASURES
from skyledger.monitoring.documents import (
    BACKFILL_PREFIX,
    LIST_COLUMNS,
    append_to_list,
    index_missing_readings,
    indexed_readings,
)
from skyledger.monitoring.fan_out import MonitoringStores, fan_out
from skyledger.monitoring.search import (
    compare_with_lake,
    hits_per_hour,
    summarise_indices,
)
from skyledger.plans.sql_parts import (
    INDEXED_READINGS,
    STRICT_MESSAGES,
    json_object,
    json_text,
)
from skyledger.schemas import POSITION_KEY
from skyledger.sources.dataset import read_table, load_retained_topic
from skyledger.sources.folders import new_job_folder
from skyledger.sources.table import Table

INDEX_START = datetime(2024, 3, 30, tzinfo=UTC)


def fan_out_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out every message to the index, list and debug sinks, and return the index and list contents."""
    stores = MonitoringStores(new_job_folder(spark, "monitoring"))
    fan_out(load_retained_topic(spark, data_dir), stores.sinks(), stores.progress)
    field_count = (
        F.when(F.col("parsed"), key_count(F.col("doc")))
        .otherwise(0)
        .alias("field_count")
    )
    index_df = stores.index.read().selectExpr(
        "'index' AS sink", *POSITION_KEY, "index_name AS target", "parsed", "doc"
    )
    list_df = stores.list.read().selectExpr(
        "'list' AS sink", *POSITION_KEY, "list_key AS target", "parsed", "doc"
    )
    return index_df.unionByName(list_df).select(
        "sink", *POSITION_KEY, "target", "parsed", field_count, "doc"
    )


# Excludes `doc`, whose formatting cannot be reproduced in SQL.
DELIVERED_DOCUMENTS_SQL = f"""
SELECT sink, partition_id, msg_offset, 'weather_data' AS target, j IS NOT NULL AS parsed,
       coalesce(list_unique(json_keys(j)), 0)::INT AS field_count
FROM {STRICT_MESSAGES}, unnest(['index', 'list']) s(sink)
"""


def append_monitoring_list(
    spark: SparkSession,
    data_dir: str,
    replay_at: datetime = datetime(2024, 4, 6, tzinfo=UTC),
) -> DataFrame:
    """Append the messages sent before `replay_at`, replay the whole topic, and return the resulting list."""
    list_table = Table(
        new_job_folder(spark, "list"), f"{LIST_COLUMNS}, msg_value binary"
    )
    messages = read_table(spark, data_dir, "topic_messages").select(
        *POSITION_KEY, "msg_time", "msg_value"
    )
    append_to_list(list_table, messages.filter(F.col("msg_time") < replay_at))
    append_to_list(list_table, messages)
    return list_table.read().select(
        "list_key", "list_index", *POSITION_KEY, payload_bytes().alias("payload_bytes")
    )


LIST_ENTRIES_SQL = """
SELECT 'weather_data' AS list_key, row_number() OVER (ORDER BY msg_time, partition_id, msg_offset) - 1 AS list_index,
       partition_id, msg_offset, coalesce(octet_length(msg_value), 0) AS payload_bytes
FROM topic_messages
"""


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each weather index to confirm that documents are being indexed."""
    return summarise_indices(read_table(spark, data_dir, "index_docs"))


INDEX_STATS_SQL = """
SELECT index_name, count(*) AS docs, sum(strlen(doc))::BIGINT AS doc_bytes, max(indexed_at) AS last_indexed_at
FROM index_docs WHERE index_name LIKE 'weather%' GROUP BY ALL
"""


def search_index_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged timeouts and refused connections by service and hour."""
    return hits_per_hour(
        read_table(spark, data_dir, "index_docs"), ["timeout", "refused"]
    )


ERROR_HITS_SQL = rf"""
SELECT index_name, coalesce({json_text('$.service')}, 'unknown') AS service,
       date_trunc('hour', indexed_at) AS hour_start, count(*) AS hits
FROM (SELECT *, {json_object('doc')} AS j FROM index_docs)
WHERE list_has_any(regexp_extract_all(lower({json_text('$.message')}), '[\pL\p{{Nd}}_]+'), ['timeout', 'refused'])
GROUP BY ALL
"""


def reconcile_index_lake(
    spark: SparkSession, data_dir: str, since: datetime = INDEX_START
) -> DataFrame:
    """Reconcile the index with the lake to find readings that either topic consumer dropped or duplicated."""
    docs = read_table(spark, data_dir, "index_docs")
    readings = read_table(spark, data_dir, "lake_readings")
    return compare_with_lake(docs, readings, since)


INDEX_LAKE_DIFFERENCES_SQL = f"""
SELECT latitude, longitude, observed_at, coalesce(i.n, 0) AS index_count, coalesce(l.n, 0) AS lake_count
FROM (SELECT latitude, longitude, observed_at, count(*) AS n FROM {INDEXED_READINGS} GROUP BY ALL) i
FULL JOIN (SELECT latitude, longitude, observed_at, count(*) AS n FROM lake_readings GROUP BY ALL) l
USING (latitude, longitude, observed_at)
WHERE observed_at >= TIMESTAMPTZ '2024-03-30 00:00:00+00' AND index_count <> lake_count
"""


def backfill_index(
    spark: SparkSession, data_dir: str, since: datetime = INDEX_START
) -> DataFrame:
    """Backfill a copy of the index with readings found only in the lake, making them searchable.

    Returns the site and observation time of each added document.
    """
    docs = read_table(spark, data_dir, "index_docs")
    index = Table(new_job_folder(spark, "index"), docs.schema, base=docs)
    index_missing_readings(
        index,
        read_table(spark, data_dir, "lake_readings").filter(
            F.col("observed_at") >= since
        ),
    )
    return indexed_readings(
        index.read().filter(F.col("doc_id").startswith(BACKFILL_PREFIX))
    ).drop("indexed_at")


_VERSION_COLUMNS = "latitude, longitude, observed_at, " + ", ".join(
    f"if(isfinite({name}), {name}, NULL)" for name in MEASURES
)
UNINDEXED_READINGS_SQL = f"""
SELECT latitude, longitude, observed_at
FROM (SELECT {_VERSION_COLUMNS} FROM lake_readings EXCEPT ALL SELECT {_VERSION_COLUMNS} FROM {INDEXED_READINGS})
WHERE observed_at >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
"""
