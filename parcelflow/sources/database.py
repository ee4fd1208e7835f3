"""Publish stored tables to a relational database and read tables from it over JDBC.

Executors write rows to a staging table in parallel, then a single standard SQL ``MERGE`` applies them to the
target table. ``MERGE`` is supported by PostgreSQL 15+ and Derby, among others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    ExitStack,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnull, sha2, to_json
from pyspark.sql.types import StringType

from parcelflow.session import DATABASE_URL_CONF, is_local
from parcelflow.sources.store import WriteMode, Store, Table

# Overrides of the default TEXT type, by JDBC subprotocol. Derby has no unbounded string type that supports comparison.
_TEXT_TYPES = {"sqlserver": "NVARCHAR(MAX)", "h2": "VARCHAR", "derby": "VARCHAR(32672)"}
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_DIGEST_COLUMN = "natural_key_digest"

# Control table that tracks which stored parts have been published to the database.
PUBLISHED_PARTS_TABLE = "published_parts"


@dataclass(frozen=True)
class Relation:
    """A stored table and its database constraints.

    ``unique`` lists the natural key columns. Databases may ignore case or trailing spaces in string comparisons,
    so the unique constraint is on a hash of those columns. ``references`` maps foreign keys to their target tables.
    """

    table: Table
    primary_key: str
    unique: Sequence[str] = ()
    references: Mapping[str, Table] = field(default_factory=dict)
    text_type: str = "TEXT"

    def for_database(self, url: str) -> Relation:
        """Return a copy that uses the widest string type of the database at the JDBC ``url``."""
        return replace(
            self, text_type=_TEXT_TYPES.get(url.split(":")[1], self.text_type)
        )

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL type of each column in the database."""
        sql_types = _SQL_TYPES | {"string": self.text_type}
        types = {
            column.name: sql_types[column.dataType.simpleString()]
            for column in self.table.schema
        }
        return types | ({_DIGEST_COLUMN: "VARCHAR(64)"} if self.unique else {})

    @property
    def null_flags(self) -> dict[str, str]:
        """The staging null flag for each string column. Spark binds null strings as CLOBs, which Derby rejects."""
        string_columns = (
            column.name
            for column in self.table.schema
            if column.dataType == StringType()
        )
        return {name: f"{name}_is_null" for name in string_columns}

    def create_statement(self) -> str:
        """Build the DDL for the table and its constraints."""
        constraints = {
            column: f"NOT NULL REFERENCES {target.name}"
            for column, target in self.references.items()
        }
        constraints |= {
            self.primary_key: "NOT NULL PRIMARY KEY",
            _DIGEST_COLUMN: "NOT NULL UNIQUE",
        }
        columns = (
            f'"{name}" {sql_type} {constraints.get(name, "")}'
            for name, sql_type in self.column_types.items()
        )
        return f"CREATE TABLE {self.table.name} ({', '.join(columns)})"

    def create_stage_statement(self, staging_table: str) -> str:
        """Build the DDL for a staging table that matches the output of ``stage_rows``."""
        types = self.column_types | dict.fromkeys(self.null_flags.values(), "BOOLEAN")
        columns = (f'"{name}" {sql_type}' for name, sql_type in types.items())
        return f"CREATE TABLE {staging_table} ({', '.join(columns)})"

    def stage_rows(self, df: DataFrame) -> DataFrame:
        """Add the natural key hash and null flags for staging, and replace null strings with empty strings."""
        if self.unique:
            df = df.withColumn(_DIGEST_COLUMN, sha2(to_json(array(*self.unique)), 256))
        return df.withColumns(
            {flag: isnull(name) for name, flag in self.null_flags.items()}
        ).fillna("")

    def merge_statement(self, staging_table: str) -> str:
        """Build a ``MERGE`` that inserts new staged rows and, for upsert tables, updates existing rows."""
        values = {name: f's."{name}"' for name in self.column_types}
        for name, flag in self.null_flags.items():
            values[name] = f'CASE WHEN s."{flag}" THEN NULL ELSE s."{name}" END'
        key_columns = {self.primary_key, _DIGEST_COLUMN, *self.unique}
        assignments = ", ".join(
            f'"{name}" = {value}'
            for name, value in values.items()
            if name not in key_columns
        )
        update_clause = (
            f"WHEN MATCHED THEN UPDATE SET {assignments}"
            if assignments and self.table.mode is WriteMode.UPSERT
            else ""
        )
        columns = ", ".join(f'"{name}"' for name in values)
        return f"""
            MERGE INTO {self.table.name} t USING {staging_table} s ON t."{self.primary_key}" = s."{self.primary_key}"
            {update_clause}
            WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({", ".join(values.values())})"""


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``. Spark opens at most ``max_connections`` concurrent connections to it."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8

    def publish(self, store: Store, relations: Sequence[Relation]) -> None:
        """Create missing tables and merge the unpublished parts of ``store``, in the order of ``relations``.

        Each table's rows and its control table entries commit in one transaction, so an interrupted run resumes
        where it stopped and rerunning a completed one is a no-op. Deletes are not propagated.
        """
        relations = [relation.for_database(self.url) for relation in relations]
        with self._connect() as connection:
            existing_tables = connection.table_names()
            statements = {r.table.name: r.create_statement() for r in relations}
            statements[PUBLISHED_PARTS_TABLE] = (
                f"CREATE TABLE {PUBLISHED_PARTS_TABLE} (part VARCHAR(255) NOT NULL PRIMARY KEY)"
            )
            connection.transact(
                *(
                    statement
                    for name, statement in statements.items()
                    if name not in existing_tables
                )
            )
            published_parts = {
                part
                for (part,) in connection.fetch(
                    f"SELECT part FROM {PUBLISHED_PARTS_TABLE}"
                )
            }
            for relation in relations:
                name = relation.table.name
                parts = [
                    part
                    for part in store.parts(relation.table)
                    if f"{name}/{part}" not in published_parts
                ]
                if parts:
                    part_inserts = [
                        f"INSERT INTO {PUBLISHED_PARTS_TABLE} VALUES ('{name}/{part}')"
                        for part in parts
                    ]
                    with self._staged(
                        connection, relation, store.read_parts(relation.table, parts)
                    ) as staging_table:
                        connection.transact(
                            relation.merge_statement(staging_table), *part_inserts
                        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer or timestamp partition column.

        Predicate pushdown is disabled because databases may ignore case or trailing spaces in string comparisons.
        """
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "pushDownPredicate": "false",
            **self.properties,
        }
        predicates = self._ranges(table, split_by) if split_by else None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        ).drop(_DIGEST_COLUMN)

    def _ranges(self, table: str, split_by: str) -> list[str] | None:
        """Return disjoint range predicates that cover all rows, or None if the read cannot be partitioned."""
        with self._connect() as connection:
            column = connection.quoted_column(table, split_by)
            [bounds] = connection.fetch(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
        if bounds[0] is None or self.max_connections < 2:
            return None
        low, high = (
            bound if isinstance(bound, int) else datetime.fromisoformat(str(bound))
            for bound in bounds
        )
        values = sorted(
            {
                low + (high - low) * n // self.max_connections
                for n in range(1, self.max_connections)
            }
        )
        boundaries = [
            value if isinstance(value, int) else f"{{ts '{value}'}}" for value in values
        ]
        inner_predicates = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    @contextmanager
    def _staged(
        self, connection: _Connection, relation: Relation, df: DataFrame
    ) -> Iterator[str]:
        """Write ``df`` to a temporary staging table, deduplicate it if needed, and yield the table name."""
        with ExitStack() as cleanup:

            def create_staging_table() -> str:
                name = f"stage_{uuid.uuid4().hex}"
                connection.transact(relation.create_stage_statement(name))
                cleanup.callback(connection.transact, f"DROP TABLE {name}")
                return name

            staging_table = create_staging_table()
            options = {
                "numPartitions": str(self.max_connections),
                "batchsize": "10000",
                **self.properties,
            }
            relation.stage_rows(df).write.jdbc(
                self.url, staging_table, "append", options
            )
            # If an executor is lost just after a task commits, the task is retried and writes duplicate rows.
            [(duplicate_count,)] = connection.fetch(
                f'SELECT COUNT(*) - COUNT(DISTINCT "{relation.primary_key}") FROM {staging_table}'
            )
            if duplicate_count:
                raw_staging_table, staging_table = staging_table, create_staging_table()
                connection.transact(
                    f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {raw_staging_table}"
                )
            yield staging_table

    @contextmanager
    def _connect(self) -> Iterator[_Connection]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Connection(connection)
        finally:
            connection.rollback()
            connection.close()


class _Connection:
    """A JDBC connection for DDL, merges and small lookups. Not used for bulk data transfer."""

    def __init__(self, connection) -> None:
        self._connection = connection
        self._statement = connection.createStatement()

    def transact(self, *statements: str) -> None:
        try:
            for statement in statements:
                self._statement.executeUpdate(statement)
        except Exception:
            self._connection.rollback()
            raise
        self._connection.commit()

    def fetch(self, query: str) -> list[tuple]:
        result_set = self._statement.executeQuery(query)
        return self._rows(
            result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
        )

    def quoted_column(self, table: str, column: str) -> str:
        """Return the column as a quoted identifier, using the database's casing and quote character."""
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        names = map(metadata.getColumnName, range(1, metadata.getColumnCount() + 1))
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return quote + {name.lower(): name for name in names}[column] + quote

    def table_names(self) -> set[str]:
        result_set = self._connection.getMetaData().getTables(
            None, self._connection.getSchema(), "%", None
        )
        return {name.lower() for (name,) in self._rows(result_set, ["TABLE_NAME"])}

    def _rows(self, result_set, columns: Sequence[int | str]) -> list[tuple]:
        rows = []
        while result_set.next():
            rows.append(tuple(result_set.getObject(column) for column in columns))
        result_set.close()
        self._connection.commit()
        return rows


def open_database(
    spark: SparkSession, url: str | None = None
) -> AbstractContextManager[Database]:
    """Open the database at ``url``, falling back to ``spark.parcelflow.databaseUrl``, then to a temporary database."""
    url = url or spark.conf.get(DATABASE_URL_CONF, None)
    return nullcontext(Database(spark, url)) if url else throwaway_database(spark)


@contextmanager
def throwaway_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for experimentation and drop it on exit. Local mode only."""
    if not is_local(spark):
        raise ValueError(
            f"pass a JDBC URL or set {DATABASE_URL_CONF} to a database that all executors can reach"
        )
    java = spark._jvm.java
    url = f"jdbc:derby:memory:parcelflow{uuid.uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
