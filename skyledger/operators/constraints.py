"""Define and validate relational constraints that Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from skyledger.functions.columns import join_matching_names
from skyledger.operators.skew import join_lookup
from skyledger.sources.folders import Folder

# Column default: the UTC wall-clock time at which the row is inserted.
INSERTION_TIME = "convert_timezone('UTC', localtimestamp())"


@dataclass(frozen=True)
class TableModel:
    """A table's schema and constraints.

    `max_lengths` are in characters. `foreign_keys` maps each column to the table it references.
    """

    name: str
    comment: str
    columns: str
    primary_key: str
    required: Sequence[str]
    max_lengths: Mapping[str, int]
    unique_key: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


def build_violation_conditions(
    df: DataFrame, model: TableModel
) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) to its violation condition, in schema order. Columns absent from `df` are skipped."""
    conditions = {}
    for column in model.schema:
        if column.name not in df.columns:
            continue
        value = F.col(column.name)
        if column.name in model.required:
            conditions[column.name, "null"] = value.isNull()
        if column.name in model.max_lengths:
            conditions[column.name, "too_long"] = (
                F.length(value) > model.max_lengths[column.name]
            )
        if (
            isinstance(column.dataType, DecimalType)
            and df.schema[column.name].dataType != column.dataType
        ):
            conditions[column.name, "unfit"] = (
                value.isNotNull() & value.try_cast(column.dataType).isNull()
            )
    return conditions


def with_violations(df: DataFrame, model: TableModel) -> DataFrame:
    """Add `violations` (e.g. `ville_null,pays_too_long`) and `bad_columns`. Both are empty for valid rows."""
    conditions = build_violation_conditions(df, model)
    return df.withColumns(
        {
            "violations": join_matching_names(
                {
                    f"{name}_{rule}": violated
                    for (name, rule), violated in conditions.items()
                }
            ),
            "bad_columns": F.concat_ws(
                ",",
                *[F.when(violated, name) for (name, _), violated in conditions.items()],
            ),
        }
    )


def split_by_validity(df: DataFrame, model: TableModel) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows using the not-null, string length and decimal range constraints."""
    validated = with_violations(df, model)
    return validated.filter("violations = ''").select(*df.columns), validated.filter(
        "violations != ''"
    )


def write_validated_rows(df: DataFrame, model: TableModel, folder: Folder) -> DataFrame:
    """Write valid and rejected rows to a new folder in one pass, partitioned by `is_valid`.

    Returns all rows, including their violations, read back from the output.
    """
    validated = with_violations(df, model).withColumn(
        "is_valid", F.col("violations") == ""
    )
    validated.write.parquet(folder.path, partitionBy="is_valid")
    return folder.spark.read.schema(validated.schema).parquet(folder.path)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. As in SQL, keys containing nulls are never duplicates."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def find_orphan_rows(
    df: DataFrame, dimension: DataFrame, foreign_key: str
) -> DataFrame:
    """Return rows whose `foreign_key` is null or has no match in the dimension table."""
    return join_lookup(
        df, dimension.select(foreign_key), [foreign_key], df.columns, "left_anti"
    )
