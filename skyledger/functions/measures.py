"""The five measures of a reading: their names, plausible ranges and warehouse rounding."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Measure:
    """A measure's message key, warehouse column and type, and physically plausible range (inclusive)."""

    message_key: str
    warehouse_column: str
    warehouse_type: DecimalType
    lowest: float
    highest: float


# Keyed by lake column name. Units: degrees Celsius, %, km/h, %, mm/h.
MEASURES = {
    "temperature": Measure("temperature", "temperature", DecimalType(5, 2), -90, 60),
    "humidity": Measure("humidity", "humidity", DecimalType(5, 2), 0, 100),
    "windspeed": Measure("windSpeed", "wind_speed", DecimalType(6, 2), 0, 400),
    "cloudcover": Measure("cloudCover", "cloud_cover", DecimalType(5, 2), 0, 100),
    "rainintensity": Measure(
        "rainIntensity", "rain_intensity", DecimalType(8, 3), 0, 500
    ),
}


def is_finite(value: ColumnOrName) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity; null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def is_plausible(name: str) -> Column:
    """Check whether the measure is within its plausible range; false for NaN and null for null input."""
    return F.col(name).between(MEASURES[name].lowest, MEASURES[name].highest)


def plausible(name: str) -> Column:
    """Return the measure if it is within its plausible range, otherwise null."""
    return F.when(is_plausible(name), F.col(name))


def all_plausible(names: Iterable[str]) -> Column:
    condition = F.lit(True)
    for name in names:
        condition &= is_plausible(name)
    return condition


def round_to_decimal(value: Column, target_type: DecimalType) -> Column:
    """Round a float's shortest decimal representation half away from zero; null if it overflows `target_type`.

    Casting via string rounds a reported 2.675 to 2.68, even though the nearest float is just below 2.675.
    """
    return value.cast("string").try_cast(target_type)


def is_unrepresentable(value: Column, target_type: DecimalType) -> Column:
    """Check, without rounding, whether `round_to_decimal` would reject the float; null for null input."""
    overflow_threshold = (
        10 ** (target_type.precision - target_type.scale) - 0.5 / 10**target_type.scale
    )
    return F.abs(value) >= F.lit(overflow_threshold).cast("float")


def exact_sum(name: str) -> Column:
    """Sum a warehouse measure using the widest decimal type that Spark still aggregates as an unscaled long."""
    return F.sum(F.col(name).cast("decimal(8,3)"))


def exact_mean(name: str) -> Column:
    """Return the unrounded mean of a warehouse measure. `avg` would round it to six decimal places."""
    return F.try_divide(exact_sum(name).cast("double"), F.count(name))


def vapour_pressure(temperature: Column, humidity: Column) -> Column:
    """Compute the vapour pressure in hPa using the Magnus formula."""
    return 6.112 * F.exp(17.62 * temperature / (243.12 + temperature)) * humidity / 100


def humidex(temperature: Column, humidity: Column) -> Column:
    """Compute the humidex (perceived temperature) in degrees Celsius."""
    return temperature + (vapour_pressure(temperature, humidity) - 10) * 5 / 9
