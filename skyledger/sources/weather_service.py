"""Weather service clients: functions that map sites to a response `http_status` and `body`."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merging import get_latest_by_key
from skyledger.schemas import SITE_KEY, SITE_COLUMNS
from skyledger.session import register_module_by_value

# Spark redacts settings with "secret" in their name from its logs and event logs.
API_KEY_SETTING = "spark.skyledger.weather.secret"
RESPONSE_COLUMNS = f"{SITE_COLUMNS}, http_status int, body string"

Service = Callable[[DataFrame], DataFrame]
# Maps (latitude, longitude, API key) to (status, body). Raises OSError if there is no response.
Transport = Callable[[Decimal, Decimal, str], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """GET `<url>?location=<latitude>,<longitude>&apikey=<key>`."""

    url: str
    timeout_seconds: float = 10.0

    def __call__(
        self, latitude: Decimal, longitude: Decimal, api_key: str
    ) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {"location": f"{latitude:f},{longitude:f}", "apikey": api_key}
        )
        try:
            response = urllib.request.urlopen(
                f"{self.url}?{query}", timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")


def live_service(transport: Transport, concurrency: int | None = None) -> Service:
    """Build a client that calls the API from the executors, with at most `concurrency` requests in flight.

    The API key is read from the session's `API_KEY_SETTING` and passed only through the task closure. A retried
    task repeats its requests, so materialize the responses before using them.
    """
    register_module_by_value(__name__)

    def fetch(sites: DataFrame) -> DataFrame:
        spark = sites.sparkSession
        api_key = spark.conf.get(API_KEY_SETTING, None)
        if not api_key:
            raise LookupError(f"set {API_KEY_SETTING} to the weather service's API key")
        requests = sites.select(*SITE_KEY).repartition(
            concurrency or spark.sparkContext.defaultParallelism, *SITE_KEY
        )
        return requests.mapInPandas(
            lambda batches: _fetch_batches(batches, transport, api_key),
            RESPONSE_COLUMNS,
        )

    return fetch


def recorded_service(responses: DataFrame) -> Service:
    """Build a client that replays each site's latest response, or 404, for dry runs that use no API quota."""
    recorded = responses.select(
        *SITE_KEY, "requested_at", "response_id", "http_status", "body"
    )
    latest = get_latest_by_key(recorded, SITE_KEY, ["requested_at", "response_id"])

    def fetch(sites: DataFrame) -> DataFrame:
        status = F.when(F.col("response_id").isNull(), 404).otherwise(
            F.col("http_status")
        )
        return sites.join(latest, list(SITE_KEY), "left").select(
            *SITE_KEY, status.alias("http_status"), "body"
        )

    return fetch


def _fetch_batches(
    batches: Iterator[pd.DataFrame], transport: Transport, api_key: str
) -> Iterator[pd.DataFrame]:
    for sites in batches:
        responses = [
            _fetch_response(transport, *site, api_key)
            for site in zip(sites["latitude"], sites["longitude"])
        ]
        yield sites.assign(
            http_status=pd.array([status for status, _ in responses], dtype="Int32"),
            body=pd.array([body for _, body in responses], dtype="string"),
        )


def _fetch_response(
    transport: Transport, latitude: Decimal, longitude: Decimal, api_key: str
) -> tuple:
    # Exception messages and error pages may echo the request, including the API key.
    try:
        status, body = transport(latitude, longitude, api_key)
    except (OSError, http.client.HTTPException):
        return None, None
    except Exception as error:
        raise RuntimeError(_redact_api_key(repr(error), api_key)) from None
    return status, body and _redact_api_key(body, api_key)


def _redact_api_key(text: str, api_key: str) -> str:
    return text.replace(api_key, "***").replace(urllib.parse.quote_plus(api_key), "***")
