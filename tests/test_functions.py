import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.functions.algebra import invert_symmetric, multiply
from skyledger.functions.columns import floor_div
from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.functions.measures import MEASURES, is_unrepresentable, round_to_decimal
from skyledger.functions.times import parse_iso_time, utc_date, utc_hour, utc_wall_time
from tests.support import collect_records, utc

ISO_TIMES = {
    "2024-03-10T02:30:00Z": "2024-03-10T02:30",
    "2024-03-10T02:30:00": "2024-03-10T02:30",
    "2024-03-10 02:30:00.000001": "2024-03-10T02:30:00.000001",
    "2024-03-10T02:30:00.123456789Z": "2024-03-10T02:30:00.123456",
    "2024-03-10T02:30+02:00": "2024-03-10T00:30",
    "2024-03-10T02:30:00-0330": "2024-03-10T06:00",
    "2024-03-10T02:30:00+01": "2024-03-10T01:30",
    "20240310T023000Z": "2024-03-10T02:30",
    "20240310T0230-0100": "2024-03-10T03:30",
    "2024-03-10T02Z": "2024-03-10T02:00",
    "2024-03-10T02:30:00,5Z": "2024-03-10T02:30:00.5",
    "2024-03-10": "2024-03-10T00:00",
    "2024-070T02:30:00Z": "2024-03-10T02:30",
    "2024070T0230+01": "2024-03-10T01:30",
    "2024-366": "2024-12-31T00:00",
    "2024-W10-7T02:30:00Z": "2024-03-10T02:30",
    "2024W107T023000": "2024-03-10T02:30",
    "2020-W53-5": "2021-01-01T00:00",
    "2025-W01-1 12:00": "2024-12-30T12:00",
}
INVALID_TIMES = [
    None,
    "",
    "2024",
    "12:00",
    "now",
    "1710000000",
    "2024-02-30T00:00:00Z",
    "2024-03-10T25:00:00Z",
]
INVALID_TIMES += [
    "2024070",
    "2023-366",
    "2024-000",
    "2024-W53-1",
    "2024-W00-1",
    "2024-W10-8",
    "2024-W10",
    "0000-001",
]


def test_parse_iso_time_ignores_session_time_zone(strained_spark):
    df = strained_spark.createDataFrame(
        [(text,) for text in [*ISO_TIMES, *INVALID_TIMES]], "text string"
    )
    parsed = {
        row["text"]: row["time"]
        for row in collect_records(df.withColumn("time", parse_iso_time(F.col("text"))))
    }
    assert parsed == {
        **{text: utc(time) for text, time in ISO_TIMES.items()},
        **dict.fromkeys(INVALID_TIMES),
    }


@pytest.mark.parametrize(
    "text", ["1969-12-31T23:59:59.999999", "2024-03-10T02:30", "2024-11-03T04:00"]
)
def test_dates_and_hours_are_in_utc(strained_spark, text):
    timestamp = F.lit(utc(text))
    parts = (
        strained_spark.range(1)
        .select(utc_date(timestamp), utc_hour(timestamp), utc_wall_time(timestamp))
        .first()
    )
    assert parts == (
        date.fromisoformat(text[:10]),
        utc(text).hour,
        utc(text).replace(tzinfo=None),
    )


def test_floor_division_rounds_down_and_is_exact(spark):
    dividends = [-(2**62) - 1, -8, -7, -1, 0, 6, 7, 2**63 - 1]
    quotients = (
        spark.range(1)
        .select(*[floor_div(F.lit(dividend), 7) for dividend in dividends])
        .first()
    )
    assert list(quotients) == [dividend // 7 for dividend in dividends]


@pytest.mark.parametrize("measure", ["temperature", "windspeed", "rainintensity"])
def test_rounding_uses_shortest_float_representation(spark, measure):
    dtype = MEASURES[measure].warehouse_type
    unscaled = np.concatenate(
        [
            np.random.default_rng(1).integers(0, 10**dtype.precision, 3000),
            np.arange(300),
        ]
    )
    ties = (
        (np.concatenate([unscaled, 10**dtype.precision - np.arange(20)]) + 0.5)
        / 10**dtype.scale
    ).astype("f4")
    edge_cases = np.array([0, 1e-30, 3e38, np.inf, np.nan], "f4")
    floats = np.concatenate(
        [
            ties,
            np.nextafter(ties, np.float32(0)),
            np.nextafter(ties, edge_cases[3]),
            edge_cases,
        ]
    )
    df = spark.createDataFrame(pa.table({"value": np.concatenate([floats, -floats])}))

    result = df.select(
        "value",
        round_to_decimal(F.col("value"), dtype),
        is_unrepresentable(F.col("value"), dtype),
    )
    for value, rounded, unrepresentable in result.collect():
        expected = None
        if abs(value) < 1e9:
            expected = Decimal(str(np.float32(value))).quantize(
                Decimal(1).scaleb(-dtype.scale), ROUND_HALF_UP
            )
            expected = (
                expected
                if abs(expected) < 10 ** (dtype.precision - dtype.scale)
                else None
            )
        assert (rounded, unrepresentable) == (expected, expected is None), value


@pytest.mark.parametrize(
    "ends, degrees",
    [
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((10, 20, -10, -160), 180),
        ((5, 5, 5, 5), 0),
    ],
)
def test_distance_km_returns_great_circle_distance(spark, ends, degrees):
    (distance,) = spark.range(1).select(distance_km(*map(F.lit, ends))).first()
    assert distance == pytest.approx(math.radians(degrees) * EARTH_RADIUS_KM)


def test_linear_systems_are_solved_unless_singular(spark):
    def solve(matrix):
        inverse = invert_symmetric([[F.lit(float(x)) for x in row] for row in matrix])
        return list(spark.range(1).select(*multiply(inverse, [F.lit(1.0)] * 3)).first())

    invertible = [[4, 1, 2], [1, 3, 0], [2, 0, 5]]
    assert solve(invertible) == pytest.approx(np.linalg.solve(invertible, np.ones(3)))
    assert solve(np.ones((3, 3))) == [None] * 3
