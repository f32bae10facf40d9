import io
import json
import urllib.error
import urllib.request
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from skyledger.collection.collector import fetch_observations, store_responses
from skyledger.collection.scheduled_run import make_run_label
from skyledger.sources.table import Table
from skyledger.sources.weather_service import (
    API_KEY_SETTING,
    HttpTransport,
    live_service,
)
from tests.support import make_df, site, values

# Dummy API key, URL and response bodies for testing.
API_KEY = "not a/real key"
URL = "https://weather.invalid/now"
VALID_BODY = '{"data": {"time": "INFO soon", "values": {"temperature": 20.5, "humidity": "61", "uv": 3}}}'


@pytest.fixture
def spark_with_key(spark):
    session = spark.newSession()
    session.conf.set(API_KEY_SETTING, API_KEY)
    return session


@pytest.fixture
def responses(spark):
    raw_responses = [
        (200, VALID_BODY),
        (200, "{}"),
        (200, '{"data": null}'),
        (200, "<html>"),
        (429, VALID_BODY),
        (None, None),
    ]
    return make_df(
        spark,
        "api_responses",
        [
            {**site(1, 2), "http_status": status, "body": body}
            for status, body in raw_responses
        ],
    )


def test_fetches_each_site_once_and_redacts_api_key_from_rows(
    spark_with_key, folder, tmp_path
):
    def fake_transport(latitude, longitude, api_key):
        (tmp_path / f"call-{uuid.uuid4()}").touch()
        if latitude == 3:
            raise TimeoutError(api_key)
        return 401, f"bad key {api_key}"

    sites_df = make_df(
        spark_with_key, "sites", [site(1, 2), site(1, 2), site(3, 180), site(91, 0), {}]
    )
    stored_df = store_responses(
        fetch_observations(sites_df, live_service(fake_transport, 2)),
        folder / "responses",
        "run",
    )
    assert values(stored_df, "http_status") == [None, 401]
    assert values(stored_df, "body") == [None, "bad key ***"]
    assert len(list(tmp_path.glob("call-*"))) == 2


def test_redacts_api_key_from_errors(spark_with_key):
    def failing_transport(latitude, longitude, api_key):
        raise ValueError(f"cannot use {api_key}")

    with pytest.raises(PythonException, match=r"cannot use \*\*\*") as exc_info:
        fetch_observations(
            make_df(spark_with_key, "sites", [site(1, 2)]),
            live_service(failing_transport, 1),
        ).collect()
    assert API_KEY not in str(exc_info.value)


def test_live_service_requires_api_key(spark):
    with pytest.raises(LookupError, match=API_KEY_SETTING):
        fetch_observations(
            make_df(spark, "sites", []), live_service(HttpTransport(URL))
        )


def test_transport_returns_http_error_as_response(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(url.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    response = HttpTransport(URL)(Decimal("0E-8"), Decimal("-17.5"), API_KEY)
    assert response == (
        429,
        f"{URL}?location=0.00000000%2C-17.5&apikey=not+a%2Freal+key",
    )


def test_runs_in_same_schedule_slot_share_label():
    start_times = [
        "2024-04-11T02:00:00Z",
        "2024-04-11T06:59:59+03:00",
        "2024-04-11T04:00:00Z",
    ]
    labels = [
        make_run_label(datetime.fromisoformat(start_time)) for start_time in start_times
    ]
    assert labels == ["20240411T0200Z", "20240411T0200Z", "20240411T0400Z"]
