"""Decode messages into schemaless JSON documents and write them to the document index and list."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.collection.messages import encode_messages, site_or_default
from skyledger.functions.json_text import (
    is_object,
    evaluate_once,
    parse_object,
    decode_utf8,
)
from skyledger.functions.measures import MEASURES, finite_or_null
from skyledger.functions.times import parse_iso_time
from skyledger.operators.numbering import next_number, number_rows
from skyledger.schemas import POSITION_KEY, POSITION_COLUMNS, SITE_KEY, TABLE_SCHEMAS
from skyledger.sources.table import Table

# Default name of both the index and the list, and the tag for payloads that are not JSON objects.
STORE_NAME = "weather_data"
FAILURE_TAG = "_jsonparsefailure"
# ID prefix for documents backfilled from the lake rather than decoded from a message.
BACKFILL_PREFIX = "from-lake:"
_COPIES_PER_BLOCK = 100_000

INDEX_COLUMNS = f"{TABLE_SCHEMAS['index_docs']}, {POSITION_COLUMNS}, parsed boolean"
LIST_COLUMNS = (
    f"list_key string, list_index bigint, {POSITION_COLUMNS}, msg_time timestamp"
)


def decode_documents(messages: DataFrame) -> DataFrame:
    """Decode each message into a schemaless JSON `doc`.

    A strictly valid JSON object is preserved verbatim (`parsed` is true). Any other payload is wrapped in a
    document with its text in `message` and a parse failure tag.
    """
    payload = F.col("msg_value").cast("string")
    failure_doc = F.struct(
        F.make_valid_utf8(payload).alias("message"),
        F.array(F.lit(FAILURE_TAG)).alias("tags"),
    )
    doc = F.when(F.col("parsed"), payload).otherwise(
        F.to_json(failure_doc, {"ignoreNullFields": "false"})
    )
    validated = messages.withColumn("parsed", is_object(decode_utf8("msg_value")))
    return validated.select(*POSITION_KEY, "msg_time", "parsed", doc.alias("doc"))


def index_documents(documents: DataFrame, index_name: str = STORE_NAME) -> DataFrame:
    """Build document index rows, using the message position as the ID so that replays can be detected."""
    return documents.select(
        F.concat_ws("-", *POSITION_KEY).alias("doc_id"),
        F.lit(index_name).alias("index_name"),
        F.current_timestamp().alias("indexed_at"),
        "doc",
        *POSITION_KEY,
        "parsed",
    )


def append_to_list(
    table: Table,
    entries: DataFrame,
    list_key: str = STORE_NAME,
    label: str | None = None,
) -> None:
    """Append messages not already in the list, continuing `list_index` in time and position order.

    Each table stores a single append-only list, so an entry's `list_index` never changes.
    """
    if table.has_commit(label):
        return
    next_index = next_number(table, "list_index", if_empty=0)
    if next_index:
        # Replayed messages keep their original timestamp, so deduplication can skip older entries.
        (min_time_micros,) = entries.agg(F.min(F.unix_micros("msg_time"))).first()
        existing = table.read().filter(
            F.col("msg_time") >= F.timestamp_micros(F.lit(min_time_micros))
        )
        entries = entries.join(existing, list(POSITION_KEY), "left_anti")
    numbered = number_rows(
        entries, "list_index", first=next_index, order_by=["msg_time", *POSITION_KEY]
    )
    table.append_batch(numbered.withColumn("list_key", F.lit(list_key)), label)


def indexed_readings(
    docs: DataFrame, index_name: str = STORE_NAME, measures: Collection[str] = ()
) -> DataFrame:
    """Extract the site, `observed_at`, `indexed_at` and `measures` from documents with an ISO 8601 timestamp."""
    json_keys = {name: MEASURES[name].message_key for name in measures}
    schema = [
        "timestamp string",
        "latitude double",
        "longitude double",
        *[f"{key} float" for key in json_keys.values()],
    ]
    fields = F.col("fields")
    readings = (
        docs.filter(F.col("index_name") == index_name)
        .withColumn(
            "fields", evaluate_once(parse_object(F.col("doc"), ", ".join(schema)))
        )
        .select(
            *site_or_default(fields),
            parse_iso_time(fields["timestamp"]).alias("observed_at"),
            "indexed_at",
            *[fields[key].alias(name) for name, key in json_keys.items()],
        )
    )
    return readings.filter("observed_at IS NOT NULL")


def index_missing_readings(
    index: Table, readings: DataFrame, index_name: str = STORE_NAME
) -> None:
    """Backfill the index until it has as many copies of each observation version as the lake.

    A version is identified by its site, time and finite measures, so both missing revisions and missing
    duplicates are restored. The backfill is idempotent.
    """
    version_columns = [
        *SITE_KEY,
        "observed_at",
        *[finite_or_null(name).alias(name) for name in MEASURES],
    ]
    indexed_versions = indexed_readings(index.read(), index_name, MEASURES).select(
        *version_columns
    )
    counts = (
        readings.filter("observed_at IS NOT NULL")
        .select(*version_columns, "reading_id")
        .unionByName(indexed_versions, allowMissingColumns=True)
        .groupBy(*indexed_versions.columns)
        .agg(
            F.min("reading_id").alias("reading_id"),
            F.count("reading_id").alias("wanted"),
            F.count_if(F.isnull("reading_id")).alias("held"),
        )
    )
    # Generate copies in blocks so that a heavily duplicated version is spread across tasks.
    missing = (
        counts.filter("wanted > held")
        .withColumn(
            "block", F.expr(f"explode(sequence(held + 1, wanted, {_COPIES_PER_BLOCK}))")
        )
        .repartition("reading_id", "block")
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(block, least(block + {_COPIES_PER_BLOCK - 1}, wanted)))"
            ),
        )
    )
    documents = encode_messages(missing, keep=["reading_id", "copy"]).select(
        F.concat(F.lit(BACKFILL_PREFIX), F.concat_ws("/", "reading_id", "copy")).alias(
            "doc_id"
        ),
        F.lit(index_name).alias("index_name"),
        F.current_timestamp().alias("indexed_at"),
        F.col("msg_value").cast("string").alias("doc"),
        *[F.lit(None).alias(name) for name in POSITION_KEY],
        F.lit(True).alias("parsed"),
    )
    index.append(documents)
