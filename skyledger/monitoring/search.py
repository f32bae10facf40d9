"""Queries against the document index."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import evaluate_once, parse_object, text_value
from skyledger.functions.times import HOUR, floor_time
from skyledger.monitoring.documents import indexed_readings
from skyledger.schemas import SITE_KEY

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]"


def summarise_indices(docs: DataFrame, prefix: str = "weather") -> DataFrame:
    """Return the document count, byte size and latest `indexed_at` of each index whose name starts with `prefix`."""
    return (
        docs.filter(F.col("index_name").startswith(prefix))
        .groupBy("index_name")
        .agg(
            F.count("*").alias("docs"),
            F.sum(F.octet_length("doc")).alias("doc_bytes"),
            F.max("indexed_at").alias("last_indexed_at"),
        )
    )


def hits_per_hour(docs: DataFrame, words: Sequence[str]) -> DataFrame:
    """Count documents whose `message` contains any of `words` (ignoring ASCII case) by index, service and hour."""
    if not words or not all(word.replace("_", "a").isalnum() for word in words):
        raise ValueError(
            f"search for one or more words of letters, digits and underscores, not {words!r}"
        )
    pattern = f"(?i:{'|'.join(words)})"
    # Prefilter before parsing: a match must contain either the literal word or a Unicode escape.
    candidates = docs.filter(F.col("doc").rlike(rf"{pattern}|\\u"))
    parsed = candidates.withColumn(
        "fields",
        evaluate_once(parse_object(F.col("doc"), "message variant, service variant")),
    )
    is_hit = text_value(F.col("fields.message")).rlike(
        rf"(\A|{_NON_WORD_PATTERN}){pattern}({_NON_WORD_PATTERN}|\z)"
    )
    service = F.coalesce(text_value(F.col("fields.service")), F.lit("unknown"))
    return (
        parsed.filter(is_hit)
        .groupBy(
            "index_name",
            service.alias("service"),
            floor_time("indexed_at", HOUR).alias("hour_start"),
        )
        .agg(F.count("*").alias("hits"))
    )


def compare_with_lake(
    docs: DataFrame, readings: DataFrame, since: datetime
) -> DataFrame:
    """Return observations at or after `since` whose row counts differ between the index and the lake."""
    keys = [*SITE_KEY, "observed_at"]
    index_rows = indexed_readings(docs).select(*keys, F.lit(True).alias("indexed"))
    lake_rows = readings.select(*keys, F.lit(False).alias("indexed"))
    return (
        index_rows.unionByName(lake_rows)
        .filter(F.col("observed_at") >= since)
        .groupBy(*keys)
        .agg(
            F.count_if("indexed").alias("index_count"),
            F.count_if(~F.col("indexed")).alias("lake_count"),
        )
        .filter("index_count != lake_count")
    )
