"""Parse and validate weather service responses, and report request metrics."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import (
    has_key,
    evaluate_once,
    parse_object,
    text_value,
)
from skyledger.functions.measures import MEASURES, is_finite
from skyledger.functions.times import utc_date
from skyledger.operators.quantiles import percentile_rank, values_at_ranks
from skyledger.operators.skew import repartition_small_input
from skyledger.schemas import SITE_KEY

_VALUES_SCHEMA = ", ".join(
    f"{measure.message_key}: double" for measure in MEASURES.values()
)
_BODY_SCHEMA = f"data struct<time: variant, values: struct<{_VALUES_SCHEMA}>>"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `answer`, and a failure `reason` that is null for accepted responses.

    A response is accepted if its status is 200, its body is a single JSON object, and `data` and `data.values`
    are objects where present. Otherwise the reason is `no_answer`, `http_error`, `bad_json` or `bad_shape`.
    """
    status = F.col("http_status")
    body = F.col("body")
    data = F.col("answer.data")
    has_schema_mismatch = F.when(data.isNull(), has_key(body, "data")).otherwise(
        data["values"].isNull() & has_key(body, "data", "values")
    )
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(F.col("answer").isNull(), "bad_json")
        .when(has_schema_mismatch, "bad_shape")
    )
    parsed = repartition_small_input(responses).withColumn(
        "answer", evaluate_once(F.when(status == 200, parse_object(body, _BODY_SCHEMA)))
    )
    return parsed.withColumn("reason", reason)


def split_responses(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated responses into accepted and failed DataFrames."""
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    ).drop("answer")


def extract_reading(accepted: DataFrame) -> DataFrame:
    """Extract the site, `time_text` and measures from each accepted response. Missing or mistyped fields are null."""
    values = F.col("answer.data.values")
    measures = [
        _clamp_to_finite(values[measure.message_key]).alias(name)
        for name, measure in MEASURES.items()
    ]
    return accepted.select(
        *SITE_KEY, text_value(F.col("answer.data.time")).alias("time_text"), *measures
    )


def summarise_failures(responses: DataFrame) -> DataFrame:
    """Aggregate failed requests by UTC date, reason and HTTP status (0 if there was no response)."""
    _, failed = split_responses(validate_responses(responses))
    return failed.groupBy(
        utc_date("requested_at").alias("request_date"),
        "reason",
        F.coalesce("http_status", F.lit(0)).alias("http_status"),
    ).agg(
        F.count("*").alias("responses"),
        F.count_distinct(*SITE_KEY).alias("site_count"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def summarise_runs(responses: DataFrame) -> DataFrame:
    """Report each run's sites by outcome (first-try success, recovered, failed), throttling and exact p95 latency."""
    succeeded = F.col("http_status").eqNullSafe(200)
    site_stats = responses.groupBy("run_at", *SITE_KEY).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.bool_or(succeeded & (F.col("attempt") == 1)).alias("at_once"),
        F.bool_or(succeeded).alias("served"),
    )
    run_stats = site_stats.groupBy("run_at").agg(
        F.sum("calls").alias("calls"),
        F.sum("throttled").alias("throttled"),
        F.count_if("at_once").alias("sites_ok"),
        F.count_if(F.col("served") & ~F.col("at_once")).alias("sites_recovered"),
        F.count_if(~F.col("served")).alias("sites_failed"),
    )
    p95_latency = values_at_ranks(
        responses, ["run_at"], "latency_ms", {"p95_latency_ms": percentile_rank(95)}, 64
    )
    return run_stats.join(p95_latency, "run_at", "left")


def _clamp_to_finite(value: Column) -> Column:
    """Clamp values that overflow a double to the finite double range, since JSON cannot represent infinity."""
    return F.when(is_finite(value), value).otherwise(
        F.signum(value) * sys.float_info.max
    )
