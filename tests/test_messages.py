"""Tests for encoding and parsing reading messages. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.collection.messages import (
    encode_messages,
    find_bad_messages,
    parse_readings,
)
from skyledger.functions.measures import MEASURES
from tests.support import assert_same_rows, make_df, collect_records, site, utc, values

DEFAULT_READING = {
    **site(14.6937, -17.4441),
    "observed_at": None,
    **dict.fromkeys(MEASURES),
}
NOON = {"observed_at": utc("2025-08-05T12:00")}

# Each case is (payload, expected parsed fields, (quarantine reason, bad fields) or None).
CASES = [
    (
        b'{"temperature":27.5,"humidity":78,"uv":3}',
        {"temperature": 27.5, "humidity": 78.0},
        None,
    ),
    (
        b'\r\n {"windSpeed":4,"windspeed":5,"cloudCover":null}\n',
        {"windspeed": 4.0},
        None,
    ),
    (
        b'{"temperature":NaN,"humidity":"NaN"}',
        {"temperature": math.nan, "humidity": math.nan},
        None,
    ),
    (b'{"temperature":-1e40}', {"temperature": -math.inf}, None),
    (b'{"timestamp":"2025-08-05T14:00:00+02:00"}', NOON, None),
    (b'{"timestamp":1754395200}', NOON, None),
    (b'{"latitude":-1.000000005,"longitude":181}', site(-1.00000001, 181), None),
    (b'{"latitude":100,"longitude":3}', {}, None),
    (b'{"latitude":"1","longitude":3}', {}, None),
    (b'{"latitude":NaN,"longitude":3}', {}, None),
    (b"{}", {}, None),
    (
        b'{"temperature":"27.5","humidity":78}',
        {"humidity": 78.0},
        ("bad_field", "temperature"),
    ),
    (
        b'{"humidity":"Infinity","temperature":""}',
        {},
        ("bad_field", "temperature,humidity"),
    ),
    (
        b'{"windSpeed":{"humidity":1},"timestamp":1754395200}',
        NOON,
        ("bad_field", "windSpeed"),
    ),
    (
        b'{"timestamp":"1754395200","rainIntensity":[0]}',
        {},
        ("bad_field", "rainIntensity,timestamp"),
    ),
    (
        b'{"timestamp":1754395200.5,"cloudCover":true}',
        {},
        ("bad_field", "cloudCover,timestamp"),
    ),
    (b'{"timestamp":9000000000000000000}', {}, ("bad_field", "timestamp")),
    (b'{"temperature":27.5,', {}, ("malformed", "")),
    (b'{"temperature":27.5} and more', {}, ("malformed", "")),
    (b'[{"temperature":27.5}]', {}, ("malformed", "")),
    (b'{"temperature":27.5,"note":"\xe9"}', {}, ("malformed", "")),
    (b" ", {}, ("malformed", "")),
    (b"", {}, ("empty", "")),
    (None, {}, ("empty", "")),
]


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(
        spark,
        "topic_messages",
        [{"msg_offset": n, "msg_value": case[0]} for n, case in enumerate(CASES)],
    )


def test_parses_one_reading_per_message(messages):
    expected = [
        {"msg_offset": offset, **DEFAULT_READING, **fields}
        for offset, (_, fields, _) in enumerate(CASES)
    ]
    assert_same_rows(parse_readings(messages, keep=["msg_offset"]), expected)


def test_bad_messages_preserve_raw_payload(messages):
    actual = {
        row["msg_value"]: (row["reason"], row["bad_fields"])
        for row in collect_records(find_bad_messages(messages))
    }
    assert actual == {payload: error for payload, _, error in CASES if error}


READINGS = st.fixed_dictionaries(
    {
        "latitude": st.decimals("-99.99999999", "99.99999999", places=8),
        "longitude": st.decimals("-999.99999999", "999.99999999", places=8),
        "observed_at": st.none()
        | st.datetimes(min_value=datetime(1, 1, 2), timezones=st.just(UTC)),
        **dict.fromkeys(MEASURES, st.none() | st.floats(width=32)),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(readings=st.lists(READINGS, min_size=20, max_size=30))
def test_encode_parse_round_trip(spark, readings):
    encoded = encode_messages(make_df(spark, "lake_readings", readings))
    for payload in values(encoded, "msg_value"):
        assert len(json.loads(payload, parse_constant=pytest.fail)) == 8

    def nullify_non_finite(row: dict) -> dict:
        return {
            **row,
            **{name: None for name in MEASURES if not math.isfinite(row[name] or 0)},
        }

    assert_same_rows(
        parse_readings(encoded, keep=[]),
        [nullify_non_finite(row) for row in readings],
        tolerance=0,
    )
