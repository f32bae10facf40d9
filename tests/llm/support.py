"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "item",
    "first",
    "spans",
    "words",
    "digest",
    "fingerprint",
    "label",
    "lot",
    "rank",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "ne", "lo", "ri", "tu", "ké", "sa", "mo", "vi", "de", "ga", "pu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (101, None),
    (102, ""),
    (103, " \t\n\r\n "),
    (104, "One"),
    (105, "Two  Words\n"),
    (
        106,
        " ÉTÉ Straße İ ﬁn\u00a0x 梦里花落 🙂 \x00 ▁mark <|endoftext|> <s> back\\slash\x0b\x0c\x1cend ",
    ),
    (107, "a" * 3000),
    (108, generate_text(108, 40)),
    (108, generate_text(108, 40)),
    (109, generate_text(109, 30)),
    (109, generate_text(110, 30)),
    (None, generate_text(111, 30)),
    (None, generate_text(108, 40)),
    (-(2**40), generate_text(112, 5)),
]


def table(
    spark, table_or_ddl: str, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `rows`. `table_or_ddl` is a corpus table name or a DDL schema string."""
    return spark.createDataFrame(_make_arrow_table(table_or_ddl, rows)).repartition(
        partitions
    )


def documents(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns, each set to its own name, to detect name collisions."""
    return table(spark, "documents", rows, partitions).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with `sort_rows`."""
    return sort_rows(zip(*df.select(*columns).toArrow().to_pydict().values()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert set(
        collect_sorted_tuples(df, *[f"`{name}`" for name in CONFLICTING_COLUMNS])
    ) == {tuple(CONFLICTING_COLUMNS)}


def split_ascii_words(text: str | None) -> list[str]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_table))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write a Parquet corpus with the given rows. Unspecified tables are written empty."""
    for name in TABLES:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _make_arrow_table(table_or_ddl: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLES.get(table_or_ddl, table_or_ddl)))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
