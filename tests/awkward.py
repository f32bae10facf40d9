"""A synthetic dataset covering the jobs' edge cases and boundary conditions.

Timestamps are on the hour or one microsecond off, values are at thresholds, and sites are at the poles and on both
sides of the antimeridian. The data is skewed: one site has a third of the readings, and half of those are duplicates
of a single reading. The malformed payloads and response bodies are synthetic test data.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import make_reading as lake_row
from tests.support import site, utc

NAN, INFINITY = float("nan"), float("inf")
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
LARGE_ID = 2**40

DEFAULT_SITE = site(14.6937, -17.4441)
SITES = [
    DEFAULT_SITE,
    *[site(14.70 + step * 0.031, -17.40 + step * step * 0.013) for step in range(4)],
    *[
        site(-20.1, 179.93),
        site(-20.0, -179.95),
        site(-20.17, 180),
        site(-20.05, -179.81),
    ],
    *[site(89.9, 10), site(89.93, -171), site(90, 0), site(89.85, 97)],
    *[site(0, 0), site(0.00000001, -0.00000001), site(95, 10)],
]
# Each site is within range of only the previous one, and none of them has any readings.
CHAINED_SITES_WITHOUT_READINGS = [
    site(0.2 * step, 0.01 * step * step) for step in range(1, 5)
]

TEMPERATURES = [
    None,
    NAN,
    INFINITY,
    -9999,
    -90,
    60,
    60.01,
    0.0,
    -0.0,
    21.675,
    999.995,
    2.675,
    12,
    20,
    28,
    28.01,
    32,
]
PERCENTAGES = [None, NAN, -1, 0, 100, 255, 35, 61.5, 80.125]
WIND_SPEEDS = [None, -INFINITY, 0, 24.99, 25, 39.99, 40, 55, 400, 65535]
PRECIPITATION_VALUES = [None, NAN, -1, 0, 0, 0, 0.0005, 0.49, 0.5, 7.25, 500, 501]
EXTREME_DATES = ["0001-01-01", "1582-10-10"]
NAMES = [None, "", " Thiès", "Thiès", "thiès", "é" * 100, "𝒳" * 100, "x" * 101]
ZONES = [None, "urbain", " URBAIN ", "côtier", "côtier", "Rural", "mixte", "z" * 21]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    hours = _generate_hours()
    locations = _generate_locations(rng)
    facts = _generate_facts(rng, hours, locations)
    # A partially loaded file: two duplicate readings, only one of which is in the fact table.
    partial_readings = [
        lake_row(-LARGE_ID - i, "2022-03-05", **DEFAULT_SITE, source_file="half")
        for i in (0, 1)
    ]
    foreign_keys = {
        "temps_id": hours[0]["temps_id"],
        "localisation_id": locations[0]["localisation_id"],
    }
    loaded_fact = {"mesure_id": 1, **foreign_keys, "source_fichier": "half"}
    return {
        "sites": _generate_register(rng),
        "api_responses": _generate_responses(rng),
        "topic_messages": _generate_messages(rng, readings),
        "consumer_commits": _generate_commits(rng),
        "lake_readings": readings + partial_readings,
        "index_docs": _generate_documents(rng, readings),
        "dim_temps": hours,
        "dim_localisation": locations,
        "fait_mesures_meteo": [*facts, loaded_fact],
        "staged_facts": _staged(rng, facts),
    }


def _random_time_near_hour(rng: random.Random, start: str, hours: int):
    return (
        utc(start)
        + rng.randrange(hours) * HOUR
        + rng.choice([0, 0, 0, -1, 1]) * MICROSECOND
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for coordinates in SITES:
        for _ in range(260 if coordinates == DEFAULT_SITE else 70):
            observed_at = _random_time_near_hour(rng, "2024-03-20", 12 * 24 + 2)
            delay = (
                rng.choice([0, 0, 1, 1, 2, 6, 24, 30, -3, -60]) * HOUR
                + rng.choice([0, 0, 1]) * MICROSECOND
            )
            is_sensor_stuck = observed_at.day in (22, 23)
            temperature = (
                rng.choice(TEMPERATURES)
                if rng.random() < 0.4
                else round(rng.uniform(15, 40), 3)
            )
            rows.append(
                {
                    **coordinates,
                    "observed_at": rng.choice(
                        [observed_at] * 40 + [None, utc("1969-12-31T23:59:59.5")]
                    ),
                    "ingested_at": observed_at + delay,
                    "temperature": 33.5 if is_sensor_stuck else temperature,
                    "humidity": rng.choice(PERCENTAGES),
                    "windspeed": rng.choice(
                        [0.0, -0.0] if is_sensor_stuck else WIND_SPEEDS
                    ),
                    "cloudcover": rng.choice(PERCENTAGES),
                    "rainintensity": rng.choice(PRECIPITATION_VALUES),
                    "source_file": rng.choice(
                        ["a", "a", "A", "b ", "", "é" * 200, "x" * 201]
                    ),
                }
            )
    duplicate = {
        **DEFAULT_SITE,
        "observed_at": utc("2024-03-30T06:00"),
        "ingested_at": utc("2024-03-30T07:00"),
    }
    for _ in range(260):
        rows.append(
            {
                **duplicate,
                "temperature": 25,
                "windspeed": rng.choice(WIND_SPEEDS),
                "source_file": "copies",
            }
        )
    rng.shuffle(rows)
    rows += [
        {**rows[0], "observed_at": utc(day), "ingested_at": utc("2024-03-26")}
        for day in EXTREME_DATES
    ]
    return [
        {**row, "reading_id": (i - 5) * LARGE_ID // 1000} for i, row in enumerate(rows)
    ]


def _generate_register(rng: random.Random) -> list[dict]:
    chained_sites = [
        site(40 + 0.008 * step, 179.999 if step % 2 else -179.999) for step in range(12)
    ]
    sites = [
        *SITES[:-2],
        SITES[-1],
        *chained_sites,
        *[DEFAULT_SITE] * 12,
        {"latitude": Decimal(1)},
        {},
    ]
    entries = [
        {
            **coordinates,
            "entry_id": LARGE_ID - 3 * i,
            "ville": rng.choice(["Thiès", "Thiès", "Thiès", *NAMES]),
            "region": rng.choice([None] * 8 + NAMES[-2:]),
            "pays": rng.choice(["Pays"] * 20 + NAMES),
            "type_zone": rng.choice([None] * 8 + ZONES),
            "valid_from": rng.choice(
                [
                    None,
                    *[
                        _random_time_near_hour(rng, f"2024-03-{day}", 1)
                        for day in (21, 25, 28)
                    ],
                ]
            ),
        }
        for i, coordinates in enumerate(sites * 4)
    ]
    return entries + entries[::9]


def _generate_locations(rng: random.Random) -> list[dict]:
    return [
        {
            **coordinates,
            "localisation_id": LARGE_ID - 7 * i,
            "ville": rng.choice(NAMES[1:-1]),
            "region": rng.choice([None, "", "Nord"]),
            "pays": rng.choice(["Pays", "pays", "inconnu"]),
            "type_zone": rng.choice(ZONES[:-1]),
        }
        for i, coordinates in enumerate(
            [*SITES[:3], *SITES[4:], *CHAINED_SITES_WITHOUT_READINGS]
        )
    ]


def _generate_hours() -> list[dict]:
    days = [
        "2022-03-05",
        "2023-01-31",
        "2023-02-28",
        "2023-03-01",
        "2023-03-02",
        "2024-01-31",
        "2024-02-01",
    ]
    hour_starts = [
        utc(day).replace(hour=hour, tzinfo=None)
        for day in [*days, "2024-03-30"]
        for hour in (0, 6, 23)
    ]
    return [
        {
            "temps_id": 900 - 11 * i,
            "date_complete": start.date(),
            "annee": start.year,
            "mois": start.month,
            "jour": start.day,
            "heure": start.hour,
            "jour_semaine": start.isoweekday(),
            "nom_jour": "Lundi",
            "nom_mois": "Février",
            "saison": "Printemps" if start.month == 3 else "Hiver",
            "timestamp_complet": start,
        }
        for i, start in enumerate(hour_starts)
    ]


def _random_decimal(rng: random.Random, choices: str) -> Decimal | None:
    return rng.choice([None, *map(Decimal, choices.split())])


def _generate_facts(
    rng: random.Random, hours: list[dict], locations: list[dict]
) -> list[dict]:
    hour_ids = [hour["temps_id"] for hour in hours] + [-1]
    site_ids = [
        location["localisation_id"] for location in locations + locations[:1] * 10
    ] + [-1]
    load_times = [
        None,
        *[
            utc("2024-02-01").replace(microsecond=micro, tzinfo=None)
            for micro in (0, 1)
        ],
    ]
    return [
        {
            "mesure_id": LARGE_ID + 3 * i,
            "temps_id": rng.choice(hour_ids),
            "localisation_id": rng.choice(site_ids),
            "temperature": _random_decimal(
                rng, "-999.99 -90 -3.07 0 11.11 25.5 25.5 31.02 60 60.01"
            ),
            "humidity": _random_decimal(rng, "0 33.33 999.99"),
            "wind_speed": _random_decimal(rng, "0 9999.99"),
            "cloud_cover": None,
            "rain_intensity": _random_decimal(rng, "0 0.001 99999.999"),
            "timestamp_ingestion": rng.choice(load_times),
            "source_fichier": rng.choice([None, "A", "b", " trailing ", "𝒳" * 200]),
            "api_source": rng.choice([None, "weather_api", "l'autre"]),
        }
        for i in range(1500)
    ]


def _staged(rng: random.Random, facts: list[dict]) -> list[dict]:
    rows = []
    for i in range(300):
        fact = rng.choice(facts[:60])
        row = {
            **fact,
            "line_id": LARGE_ID - i,
            "mesure_id": fact["mesure_id"] + rng.choice([0, 0, 1]),
            "temperature": _random_decimal(rng, "1.005 -1.005 20 999.9949 -999.995"),
            "wind_speed": _random_decimal(rng, "3 3 3 9999.9949 9999.995"),
            "rain_intensity": _random_decimal(
                rng, "0.0005 0.0005 99999.9994 99999.9995"
            ),
            "api_source": rng.choice([None, None, "é" * 50, "tool", "x" * 50 + " "]),
        }
        rows.append(
            {
                **row,
                rng.choice(
                    ["humidity"] * 12 + ["mesure_id", "temps_id", "localisation_id"]
                ): None,
            }
        )
    return rows + rows[::7]


def _make_payload(reading: dict, timestamp_str) -> dict:
    is_default_site = reading["latitude"] == DEFAULT_SITE["latitude"]
    coordinates = (
        {} if is_default_site else {key: float(reading[key]) for key in DEFAULT_SITE}
    )
    return {
        "temperature": 21.675,
        "windSpeed": 7,
        "humidity": None,
        "timestamp": timestamp_str,
        **coordinates,
    }


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    malformed = [
        None,
        b"",
        b" ",
        b"{}",
        b"[{}]",
        b"12",
        b"null",
        b'{"temperature": 2',
        b"\xff\xfe{}",
        b"plain words",
    ]
    edge_cases = [
        '\n {"temperature": NaN, "humidity": "61", "timestamp": 1712000000}\t',
        '{"temperature": 1e40, "cloudCover": [1], "windSpeed": true, "timestamp": "soon"}',
        '{"Temperature": 3, "a.b": {"c": 1}, "température": "x", "timestamp": "2024-04-02T03:00:00+02:00"}',
        '{"latitude": 3, "rainIntensity": 0.0005, "timestamp": "2024-04-02T01:00:00"}',
        '{"latitude": 100, "longitude": 3, "temperature": 999.995, "timestamp": "2024-04-02T01:00:00.000001Z"}',
    ]
    timestamped = [reading for reading in readings[:80] if reading["observed_at"]]
    updates = [
        json.dumps(_make_payload(reading, reading["observed_at"].isoformat()))
        for reading in timestamped
    ]
    payloads = malformed * 2 + [text.encode() for text in edge_cases * 4 + updates]

    messages = []
    for partition_id, offset, count, start in (
        (0, 4090, 200, "04"),
        (7, LARGE_ID, 60, "04"),
        (LARGE_ID, 0, 5, "09"),
    ):
        for _ in range(count):
            offset += rng.choice([1] * 12 + [2, 5000])
            messages.append(
                {
                    "partition_id": partition_id,
                    "msg_offset": offset,
                    "topic": "weather",
                    "msg_value": rng.choice(payloads),
                    "msg_time": _random_time_near_hour(rng, f"2024-04-{start}", 12)
                    + len(messages) % 200 * HOUR,
                    "msg_time_type": 0,
                }
            )
    return rng.sample(messages, len(messages))


def _generate_commits(rng: random.Random) -> list[dict]:
    commits = [
        {
            "consumer_group": rng.choice(["lake_writer", "Lake_writer", "monitor"]),
            "partition_id": rng.choice([0, 0, 7, 3]),
            "next_offset": rng.choice([0, 4100, 30_000, 2 * LARGE_ID]),
            "committed_at": _random_time_near_hour(rng, "2024-04-03T20:00", 40),
        }
        for _ in range(200)
    ]
    return commits + commits[::5]


def _generate_responses(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        "{}",
        "[]",
        "<html>",
        '{"data":',
        '{"data":null}',
        '{"data":[]}',
        '{"Data":3}',
    ]
    bodies += [
        '{"data":{"values":null}}',
        '{"data":{"time":5,"values":{"temperature":"20","humidity":1e40}}}',
    ]
    bodies += [
        '{"data":{"time":"soon \\u00e9","values":{"temperature":21.675,"windSpeed":0,"uv":3}}}'
    ]
    for temperature in (21.675, -3, 999.995, None):
        data = {
            "time": "2024-04-13T01:00:00+02:00",
            "values": {"temperature": temperature},
        }
        bodies.append(json.dumps({"data": data}))
    responses = []
    for i in range(300):
        run_at = utc("2024-04-12T22:00") + rng.randrange(3) * 2 * HOUR
        responses.append(
            {
                **rng.choice([DEFAULT_SITE] * 4 + SITES[:9]),
                "response_id": LARGE_ID - i,
                "run_at": run_at,
                "attempt": rng.choice([1, 2]),
                "requested_at": run_at + rng.choice([-1, 0]) * MICROSECOND,
                "http_status": rng.choice([None, 200, 200, 200, 204, 429, 503]),
                "latency_ms": (
                    rng.choice([None, rng.randrange(5000)]) if run_at.hour else None
                ),
                "body": rng.choice(bodies),
            }
        )
    return responses


def _generate_documents(rng: random.Random, readings: list[dict]) -> list[dict]:
    documents = []
    for reading in readings:
        if reading["observed_at"] and reading["observed_at"] >= utc("2024-03-29"):
            for _ in range(rng.choice([0, 1, 1, 2])):
                lag = rng.choice(
                    [
                        -3 * HOUR - MICROSECOND,
                        -3 * HOUR,
                        0 * HOUR,
                        HOUR,
                        HOUR + MICROSECOND,
                    ]
                )
                payload = _make_payload(reading, reading["observed_at"].isoformat())
                documents.append(
                    ("weather_data", reading["ingested_at"] + lag, json.dumps(payload))
                )
    log_lines = [
        "TimeOut!",
        "timeouts",
        "read_timeout",
        "étimeout",
        "refused, refused",
        "a\ntimeout",
        None,
        ["timeout"],
    ]
    texts = [
        json.dumps({"message": line, "service": service})
        for line in log_lines
        for service in ("api", "", 3, None)
    ]
    texts += [
        '{"message": "time\\u006fut"}',
        '{"Message": "timeout"}',
        '["timeout"]',
        '{"message": "timeout"',
    ]
    for text in texts:
        index_name = rng.choice(
            ["service_logs", "weather_data", "Weather", " weather", "weather"]
        )
        documents.append(
            (index_name, _random_time_near_hour(rng, "2024-03-30", 2), text)
        )
    return [
        {
            "doc_id": str(i),
            "index_name": index_name,
            "indexed_at": indexed_at,
            "doc": doc,
        }
        for i, (index_name, indexed_at, doc) in enumerate(documents)
    ]
