"""Tables derived from the lake. They are partitioned by date, and updates overwrite only the affected partitions."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.collection.messages import parse_readings
from skyledger.functions.measures import MEASURES, plausible
from skyledger.functions.times import DAY, to_micros
from skyledger.lake.series import observed_date, filter_valid_readings
from skyledger.operators.merging import (
    append_new_rows,
    by_date,
    get_latest_by_key,
    upsert,
)
from skyledger.operators.skew import join_lookup
from skyledger.schemas import (
    POSITION_KEY,
    POSITION_COLUMNS,
    READING_COLUMNS,
    SITE_KEY,
    SITE_COLUMNS,
    TABLE_SCHEMAS,
)
from skyledger.sources.folders import Folder, materialize
from skyledger.sources.table import Table

_OBSERVATION_KEY = (*SITE_KEY, "observed_at")
_SITE_DAY_KEY = (*SITE_KEY, "observed_date")
_MESSAGE_ORDER = ("msg_time", *POSITION_KEY)


class CleanReadings:
    """Readings deduplicated by site and time: the lake's latest row, unless a message inserted or replaced it.

    `origin` is `lake`, `inserted` or `replaced`. Each row records the message that last set it, so merges are
    idempotent and order-independent.
    """

    def __init__(self, folder: Folder):
        schema = f"{READING_COLUMNS}, origin string, msg_time timestamp, {POSITION_COLUMNS}, observed_date date"
        self.table = Table(folder / "readings", schema, partition_by="observed_date")
        self.untimed_rows = Table(
            folder / "untimed_rows", TABLE_SCHEMAS["lake_readings"]
        )
        self.untimed_messages = Table(
            folder / "untimed_messages", f"{POSITION_COLUMNS}, msg_value binary"
        )

    def build(self, readings: DataFrame) -> None:
        self.untimed_rows.replace(readings.filter("observed_at IS NULL"))
        latest = get_latest_by_key(
            filter_valid_readings(readings).select(
                *_OBSERVATION_KEY, *MEASURES, "reading_id"
            ),
            _OBSERVATION_KEY,
            ["reading_id"],
        )
        null_message_columns = [F.lit(None).alias(name) for name in _MESSAGE_ORDER]
        df = latest.select(
            "*", F.lit("lake").alias("origin"), *null_message_columns, observed_date()
        )
        self.table.replace(by_date(df, "observed_date"))

    def merge(self, messages: DataFrame) -> None:
        is_missing_time = F.col("observed_at").isNull()
        parsed = parse_readings(messages, keep=[*_MESSAGE_ORDER, "msg_value"])
        parsed = materialize(
            parsed.withColumn("msg_value", F.when(is_missing_time, F.col("msg_value")))
        )
        append_new_rows(
            self.untimed_messages, parsed.filter(is_missing_time), POSITION_KEY
        )

        timestamped = (
            parsed.filter(~is_missing_time)
            .drop("msg_value")
            .select("*", observed_date())
        )
        dates = self.table.partitions_of(timestamped)
        if not dates:
            return
        value_columns = [*MEASURES, *_MESSAGE_ORDER]
        existing = self.table.read_partitions(dates).select(
            *_OBSERVATION_KEY, "origin", F.struct(*value_columns).alias("old")
        )
        updates = get_latest_by_key(
            timestamped, _OBSERVATION_KEY, _MESSAGE_ORDER
        ).select(*_OBSERVATION_KEY, F.struct(*value_columns).alias("new"))

        old_order, new_order = (
            F.struct(*[f"{side}.{name}" for name in _MESSAGE_ORDER])
            for side in ("old", "new")
        )
        origin = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNotNull() & (F.col("origin") == "lake"), "replaced")
            .otherwise(F.col("origin"))
        )
        latest = F.when(new_order > old_order, F.col("new")).otherwise(F.col("old"))
        merged = existing.join(updates, list(_OBSERVATION_KEY), "full").withColumns(
            {"origin": origin, "winner": latest}
        )
        df = merged.select(*_OBSERVATION_KEY, "origin", "winner.*", observed_date())
        self.table.replace_partitions(by_date(df, "observed_date"), dates)

    def read(self) -> DataFrame:
        return self.table.read().select(*_OBSERVATION_KEY, *MEASURES, "origin")


class DailySummary:
    """Statistics per site and UTC date, using only the latest revision of each reading."""

    def __init__(self, folder: Folder):
        schema = (
            f"{SITE_COLUMNS}, observed_date date, readings bigint, min_temperature float, max_temperature float, "
            "mean_temperature double, max_windspeed float, refreshed boolean"
        )
        self.table = Table(folder, schema, partition_by="observed_date")

    def build(self, readings: DataFrame) -> None:
        self.table.replace(
            by_date(
                summarise_days(readings).withColumn("refreshed", F.lit(False)),
                "observed_date",
            )
        )

    def refresh(self, lake: DataFrame, arrivals: DataFrame) -> None:
        """Recompute the sites and dates affected by `arrivals`. `lake` must contain all rows, including `arrivals`.

        A minimum cannot be updated incrementally when a value is revised, so these days are recomputed from the lake.
        """
        affected_keys = materialize(
            filter_valid_readings(arrivals)
            .select(*SITE_KEY, observed_date())
            .distinct()
        )
        epoch_days = [
            day
            for (day,) in affected_keys.select(F.unix_date("observed_date"))
            .distinct()
            .collect()
        ]
        if not epoch_days:
            return
        candidates = filter_by_days(lake, epoch_days)
        affected = join_lookup(
            candidates, affected_keys, _SITE_DAY_KEY, ["reading_id"], "left_semi"
        )
        upsert(
            self.table,
            materialize(summarise_days(affected).withColumn("refreshed", F.lit(True))),
            _SITE_DAY_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read()


def filter_by_days(lake: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Return the readings for the given days since the epoch, including their `observed_date`.

    Consecutive days are merged into one range predicate on `observed_at`. Unlike a list of dates, ranges can be
    pushed down to Parquet statistics when the lake is not partitioned by date.
    """
    epoch_days = set(epoch_days)
    starts, ends = (
        sorted(day for day in epoch_days if day + step not in epoch_days)
        for step in (-1, 1)
    )

    def build_predicate(column: str, day_to_sql: Callable[[int], str]) -> str:
        ranges = [
            f"{column} >= {day_to_sql(a)} AND {column} < {day_to_sql(b + 1)}"
            for a, b in zip(starts, ends)
        ]
        return " OR ".join(ranges) or "false"

    if "observed_date" in lake.columns:
        return lake.filter(
            build_predicate("observed_date", lambda day: f"date_from_unix_date({day})")
        )
    filtered = lake.filter(
        build_predicate(
            "observed_at", lambda day: f"timestamp_micros({day * to_micros(DAY)})"
        )
    )
    return filtered.select("*", observed_date())


def summarise_days(readings: DataFrame) -> DataFrame:
    """Compute statistics per site and date from the most recently ingested version of each observation."""
    valid_readings = filter_valid_readings(readings).select(
        *_OBSERVATION_KEY, "ingested_at", "reading_id", "temperature", "windspeed"
    )
    temperature = plausible("temperature")
    return (
        get_latest_by_key(
            valid_readings, _OBSERVATION_KEY, ["ingested_at", "reading_id"]
        )
        .groupBy(*SITE_KEY, observed_date())
        .agg(
            F.count("*").alias("readings"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            F.max(plausible("windspeed")).alias("max_windspeed"),
        )
    )
