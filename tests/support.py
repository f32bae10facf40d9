"""Test helpers for building small datasets, querying them with DuckDB, and comparing results."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.folders import Folder


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def site(latitude: float, longitude: float) -> dict:
    return {
        "latitude": Decimal(f"{latitude:.8f}"),
        "longitude": Decimal(f"{longitude:.8f}"),
    }


def make_reading(
    reading_id: int, observed_at: str | None = "2024-03-01T12:00", **columns
) -> dict:
    """Build a lake reading with a default site and `ingested_at` set to `observed_at`, unless overridden by `columns`."""
    timestamps = {
        "observed_at": observed_at and utc(observed_at),
        "ingested_at": utc(observed_at or "2024-03-01"),
    }
    return {
        "reading_id": reading_id,
        **site(1, 2),
        **timestamps,
        "source_file": "file",
        **columns,
    }


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a record are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark, table_name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet dataset. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql).arrow())


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return (
        df.select(column)
        .toArrow()
        .sort_by(column, null_placement="at_start")[column]
        .to_pylist()
    )


def make_payloads_df(spark, *payloads: str) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {
                "msg_value": pa.array(
                    [payload.encode() for payload in payloads], pa.binary()
                )
            }
        )
    )


def remove_last_batch_commit(checkpoint_dir: Folder) -> None:
    """Delete the checkpoint's latest commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(checkpoint_dir.path) / "commits"
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that DataFrames, Arrow tables or lists of dicts are equal as multisets, with floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            result if isinstance(result, list) else collect_records(result),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        rows_match = all(
            _values_match(value, expected_row[column], tolerance)
            for column, value in actual_row.items()
        )
        assert (
            rows_match
        ), f"got {len(actual_rows)} rows with {actual_row}, wanted {len(expected_rows)} with {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: dict) -> list:
    exact_keys, float_keys = [], []
    for _, value in sorted(row.items()):
        if isinstance(value, float):
            exact_keys.append((2 if math.isnan(value) else 1,))
            float_keys.append(0.0 if math.isnan(value) else value)
        else:
            exact_keys.append((0,) if value is None else (1, value))
    return [exact_keys, float_keys]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
