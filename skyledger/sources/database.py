"""JDBC access to PostgreSQL or an embedded Derby database."""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from skyledger.functions.columns import any_true
from skyledger.operators.constraints import INSERTION_TIME, TableModel
from skyledger.schemas import WAREHOUSE_SCHEMA
from skyledger.sources.folders import is_local, materialize, temporary_tables

log = logging.getLogger(__name__)

EXPORT_URL_SETTING = "spark.skyledger.export.url"
_CREDENTIAL_SETTINGS = {
    "user": "spark.skyledger.export.user",
    "password": "spark.skyledger.export.password",
}
_DERBY_DROPPED_SQLSTATE = "08006"
_DERBY_CHAR_LENGTH = (
    "CREATE FUNCTION {name} (text VARCHAR(32672)) RETURNS INTEGER LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL "
    "DETERMINISTIC RETURNS NULL ON NULL INPUT EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'"
)
_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` holds connection settings such as the user; `connections` caps parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    schema: str = WAREHOUSE_SCHEMA

    def create_if_absent(self, comment: str, models: Iterable[TableModel]) -> None:
        """Create the schema and tables if missing, with constraints, defaults and comments, in one transaction.

        Derby does not support comments, so they are stored in a `comments` table instead.
        """
        with self._connect() as connection:
            catalog, statements = connection.getMetaData(), []
            if not catalog.getSchemas(None, self.schema).next():
                statements.append(f'CREATE SCHEMA "{self.schema}"')
                if self._is_derby:
                    statements.append(
                        f'CREATE TABLE {self._name("comments")} ("name" VARCHAR(128), "comment" CLOB)'
                    )
                    statements.append(
                        _DERBY_CHAR_LENGTH.format(name=self._name("char_length"))
                    )
                statements.append(self._comment(None, comment))
            for model in models:
                if not catalog.getTables(None, self.schema, model.name, None).next():
                    statements += [
                        self._table_definition(model),
                        self._comment(model.name, model.comment),
                    ]
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(self, model: TableModel) -> DataFrame:
        """Read the table in parallel, partitioned by primary key range."""
        key = f'"{model.primary_key}"'
        table = self._name(model.name)
        min_key, max_key = (
            self.value(f"SELECT {agg}({key}) FROM {table}") or 0
            for agg in ("MIN", "MAX")
        )
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE
        )
        df = reader.jdbc(
            self.url,
            table,
            key,
            min_key,
            max_key,
            self.connections,
            properties=dict(self.properties),
        )
        return df.select(*[F.col(name).alias(name, metadata={}) for name in df.columns])

    def upsert(self, model: TableModel, df: DataFrame, max_attempts: int = 3) -> None:
        """Upsert rows by primary key, writing only new or changed rows.

        Each task runs in its own transaction. A task lost just after committing is retried and violates the
        primary key, so each attempt recomputes the diff and writes only the remaining changes.
        """
        for attempt in range(1, max_attempts + 1):
            try:
                with temporary_tables():
                    return self._send_differences(model, df)
            except Py4JJavaError:
                if attempt == max_attempts:
                    raise
                log.warning(
                    "attempt %d to write %s failed; sending what is still missing",
                    attempt,
                    model.name,
                )

    def delete_others(self, model: TableModel, df: DataFrame) -> None:
        """Delete rows whose primary key is not in `df`."""
        key = model.primary_key
        table = self._name(model.name)
        with temporary_tables():
            stale_keys = materialize(
                self.read(model).select(key).join(df, key, "left_anti")
            )
            if not stale_keys.isEmpty():
                with self._staged(stale_keys, key) as staging:
                    self.execute(
                        f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {staging})'
                    )

    def execute(self, statement: str) -> None:
        with self._connect() as connection:
            connection.createStatement().execute(statement)

    def value(self, query: str):
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getObject(1)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _name(self, table: str) -> str:
        return f'"{self.schema}"."{table}"'

    def _table_definition(self, model: TableModel) -> str:
        parts = [self._column_definition(model, column) for column in model.schema]
        parts.append(f'PRIMARY KEY ("{model.primary_key}")')
        if model.unique_key:
            parts.append(f"UNIQUE ({_quote_identifiers(model.unique_key)})")
        parts += [
            f'FOREIGN KEY ("{key}") REFERENCES {self._name(table)}'
            for key, table in model.foreign_keys.items()
        ]
        return f'CREATE TABLE {self._name(model.name)} ({", ".join(parts)})'

    def _column_definition(self, model: TableModel, column: StructField) -> str:
        name = f'"{column.name}"'
        max_length = model.max_lengths.get(column.name)
        constraints = []
        if default := model.defaults.get(column.name):
            now = (
                "CURRENT_TIMESTAMP"
                if self._is_derby
                else "(CURRENT_TIMESTAMP AT TIME ZONE 'UTC')"
            )
            constraints.append(
                f"DEFAULT {now if default == INSERTION_TIME else default}"
            )
        if column.name in model.required:
            constraints.append("NOT NULL")
        if max_length and self._is_derby:
            constraints.append(
                f'CHECK ({self._name("char_length")}({name}) <= {max_length})'
            )
        return " ".join([name, self._sql_type(model, column), *constraints])

    def _sql_type(self, model: TableModel, column: StructField) -> str:
        if max_length := model.max_lengths.get(column.name):
            # Derby measures string length in UTF-16 code units, and a character can take up to two.
            return f"VARCHAR({2 * max_length if self._is_derby else max_length})"
        if isinstance(column.dataType, StringType):
            return "CLOB" if self._is_derby else "TEXT"
        return (
            "TIMESTAMP"
            if isinstance(column.dataType, TimestampNTZType)
            else column.dataType.simpleString()
        )

    def _comment(self, table: str | None, text: str) -> str:
        if self._is_derby:
            return f'INSERT INTO {self._name("comments")} VALUES ({_quote_literal(table or self.schema)}, {_quote_literal(text)})'
        target = f"TABLE {self._name(table)}" if table else f'SCHEMA "{self.schema}"'
        return f"COMMENT ON {target} IS {_quote_literal(text)}"

    def _send_differences(self, model: TableModel, df: DataFrame) -> None:
        key = model.primary_key
        columns = model.schema.names
        table = self._name(model.name)
        joined = df.join(
            self.read(model).select(key, F.struct(*columns).alias("stored")),
            key,
            "left",
        )
        # Spark binds null strings as CLOBs in Derby, which a VARCHAR column accepts only from another table.
        has_null_varchar = any_true(
            F.isnull(name) for name in model.max_lengths if self._is_derby
        )
        route = (
            F.when(F.isnotnull("stored"), "update")
            .when(has_null_varchar, "staged_insert")
            .otherwise("insert")
        )
        new_or_changed = joined.filter(~F.col("stored").eqNullSafe(F.struct(*columns)))
        changes = materialize(new_or_changed.select(*columns, route.alias("route")))
        changes_by_route = {
            route: changes.filter(F.col("route") == route).drop("route")
            for (route,) in changes.select("route").distinct().collect()
        }
        # Apply updates first, since an update may free a unique key value that an insert needs.
        if "update" in changes_by_route:
            with self._staged(changes_by_route["update"], key) as staging:
                self.execute(self._update_statement(model, staging))
        if "staged_insert" in changes_by_route:
            with self._staged(changes_by_route["staged_insert"], key) as staging:
                self.execute(
                    f"INSERT INTO {table} ({_quote_identifiers(columns)}) SELECT {_quote_identifiers(columns)} FROM {staging}"
                )
        if "insert" in changes_by_route:
            self._append(changes_by_route["insert"], table, key)

    def _update_statement(self, model: TableModel, staging: str) -> str:
        key = f'"{model.primary_key}"'
        lookup_clause = f"FROM {staging} s WHERE s.{key} = t.{key}"
        assignments = ", ".join(
            f'"{column.name}" = (SELECT CAST(s."{column.name}" AS {self._sql_type(model, column)}) {lookup_clause})'
            for column in model.schema
            if column.name != model.primary_key
        )
        return f"UPDATE {self._name(model.name)} t SET {assignments} WHERE {key} IN (SELECT {key} FROM {staging})"

    def _append(self, df: DataFrame, table: str, key: str) -> None:
        # Each connection writes a disjoint, sorted key range to avoid lock contention on the index.
        sorted_df = df.repartitionByRange(self.connections, key).sortWithinPartitions(
            key
        )
        sorted_df.write.option("batchsize", _JDBC_BATCH_SIZE).jdbc(
            self.url, table, "append", dict(self.properties)
        )

    @contextmanager
    def _staged(self, df: DataFrame, key: str) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex}"
        staging = self._name(name)
        df.limit(0).write.jdbc(
            self.url, staging, "errorifexists", dict(self.properties)
        )
        try:
            self._append(df, staging, key)
            self.execute(f'CREATE INDEX "{name}_key" ON {staging} ("{key}")')
            yield staging
        finally:
            self.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        if driver_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """Return a Database using the JDBC URL and credentials from the session config."""
    if not (url := spark.conf.get(EXPORT_URL_SETTING, None)):
        raise LookupError(f"set {EXPORT_URL_SETTING} to the database's JDBC URL")
    credentials = {
        name: spark.conf.get(setting, None)
        for name, setting in _CREDENTIAL_SETTINGS.items()
    }
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. It opens no port, so it requires a local session."""
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; name a shared one in {EXPORT_URL_SETTING}"
        )
    # Prevent Derby from writing a log file to the working directory. Errors are still raised.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
