"""Job-level tests for valid JSON that exceeds typical parser limits. The payloads are synthetic."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import collection, ingestion, monitoring, topic, upkeep
from tests.awkward import DEFAULT_SITE
from tests.support import utc, values, write_dataset

TEN_AM = utc("2024-04-01T10:00")
TIMESTAMP_CASES = {
    '"2024-04-01T10:00:00,5Z"': TEN_AM.timestamp() + 0.5,
    '"2024-04-01T10Z"': TEN_AM.timestamp(),
    '"20240401T1001Z"': TEN_AM.timestamp() + 60,
    '"20240401T120002+0200"': TEN_AM.timestamp() + 2,
    "1712715360000": 1712715360000,
}
# Unknown JSON fields as (key, value, JSON type).
EXTRA_FIELDS = [
    ("deep", "[" * 1200 + "]" * 1200, "array"),
    ("deeper", '{"a":' * 110_000 + "0" + "}" * 110_000, "object"),
    ("long", "9" * 110_000, "number"),
    ("k" * 60_000, "null", "null"),
    ("end_of_text", "true", "boolean"),
]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    members = [f'"{key}":{value}' for key, value, _ in EXTRA_FIELDS]
    base_message = {
        "partition_id": 0,
        "topic": "weather",
        "msg_time": TEN_AM,
        "msg_time_type": 0,
    }
    messages = [
        {
            **base_message,
            "msg_offset": offset,
            "msg_value": f'{{{member},"temperature":20,"timestamp":{ts}}}'.encode(),
        }
        for offset, (member, ts) in enumerate(zip(members, TIMESTAMP_CASES))
    ]
    base_response = {
        **DEFAULT_SITE,
        "run_at": TEN_AM,
        "requested_at": TEN_AM,
        "attempt": 1,
        "http_status": 200,
    }
    bodies = [
        f'{{"data":{{{member},"values":{value}}}}}'
        for member in members
        for value in ('{"humidity":7}', "null")
    ]
    return write_dataset(
        tmp_path_factory.mktemp("extreme"),
        topic_messages=messages,
        api_responses=[
            {**base_response, "response_id": index, "body": body}
            for index, body in enumerate(bodies)
        ],
        dim_localisation=[
            {**DEFAULT_SITE, "localisation_id": 1, "ville": "Ville", "pays": "Pays"}
        ],
    )


@pytest.mark.parametrize(
    "job", [ingestion.ingest_topic_to_lake, upkeep.merge_topic_corrections]
)
def test_all_readings_are_parsed(spark, dataset, job):
    readings = job(spark, dataset).select(
        "temperature", F.unix_micros("observed_at") / 10**6
    )
    assert sorted(readings.collect()) == [
        (20, seconds) for seconds in sorted(TIMESTAMP_CASES.values())
    ]


def test_no_messages_are_quarantined(spark, dataset):
    assert topic.quarantine_bad_messages(spark, dataset).isEmpty()


def test_all_keys_are_counted(spark, dataset):
    field_counts = topic.message_field_census(spark, dataset).select(
        "field_name", "json_type", "messages"
    )
    known = [
        ("temperature", "number", 5),
        ("timestamp", "string", 4),
        ("timestamp", "number", 1),
    ]
    assert sorted(field_counts.collect()) == sorted(
        known + [(key, json_type, 1) for key, _, json_type in EXTRA_FIELDS]
    )
    assert set(
        monitoring.fan_out_monitoring(spark, dataset)
        .select("parsed", "field_count")
        .collect()
    ) == {(True, 3)}


def test_responses_are_validated_by_structure_only(spark, dataset):
    assert values(collection.collect_and_publish(spark, dataset), "humidity") == [
        7
    ] * len(EXTRA_FIELDS)
    failures = collection.report_failed_responses(spark, dataset).select(
        "reason", "responses"
    )
    assert failures.collect() == [("bad_shape", len(EXTRA_FIELDS))]
