"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the whole bigint range."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds. `value` must not be null."""
    return F.greatest(F.lit(lower_bound), F.least(F.lit(upper_bound), value))


def any_true(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. Unlike `|`, this treats null as false."""
    return F.greatest(F.lit(False), *(list(conditions) or [F.lit(False)]))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def integer_array(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal in a single JVM call, whereas `F.lit` makes several per value."""
    return F.expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")
