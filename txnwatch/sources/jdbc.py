"""A JDBC-backed store, for teams whose tables are already in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from txnwatch.functions.times import TIMESTAMP_TYPE
from txnwatch.schemas import Table
from txnwatch.sources.store import Store
from txnwatch.sources.tables import empty_table

# Not all databases can index or compare unbounded text types.
_KEY_TEXT_TYPE = "varchar(1024)"


class JdbcStore(Store):
    """Tables accessed through a JDBC URL. The JDBC driver JAR must be on Spark's classpath.

    options: connection properties, such as `user` and `password`. For PostgreSQL tables that store
        alert evidence as JSONB, add `stringtype=unspecified`.
    names: mapping from logical table names to database table names, where they differ.
    read_tasks: number of parallel connections used to scan a table.
    """

    needs_checked_writes = True

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
        read_tasks: int = 8,
    ) -> None:
        super().__init__(spark)
        self._url = url
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(options or {}),
        }
        self._names = names or {}
        self._read_tasks = read_tasks

    def create(self, table: Table) -> None:
        """Create the table if missing, using Spark's JDBC type mapping and a unique index on the key."""
        table_name = self._name(table)
        if self._exists(table_name):
            return
        writer = empty_table(self.spark, table).write
        if text_keys := [
            column for column in table.key if table.columns[column] == "string"
        ]:
            key_types = ", ".join(f"{column} {_KEY_TEXT_TYPE}" for column in text_keys)
            writer = writer.option("createTableColumnTypes", key_types)
        writer.jdbc(self._url, table_name, "error", self._options)
        with self._statement() as stmt:
            stmt.execute(
                f"CREATE UNIQUE INDEX {table.name}_key ON {table_name} ({_quote_columns(*table.key)})"
            )

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.jdbc(
            self._url,
            self._name(table),
            predicates=self._ranges(table),
            properties=self._options,
        )
        return table.conform(df)

    def append(self, table: Table, df: DataFrame) -> int:
        return self.insert(table, df)

    def _append_absent(self, table: Table, df: DataFrame, micro_batch: bool) -> int:
        """Load a staging table in parallel, then insert rows with new keys in a single statement.

        The database checks keys against its index, so Spark never reads the existing rows.
        """
        target = self._name(table)
        staging = f"staging_{uuid.uuid4().hex}"
        columns = _quote_columns(*table.columns)
        key = _quote_columns(*table.key)
        join_condition = " AND ".join(
            f"t.{name} = s.{name}" for name in map(_quote_columns, table.key)
        )
        with self._statement() as stmt:
            stmt.execute(
                f"CREATE TABLE {staging} AS SELECT {columns} FROM {target} WITH NO DATA"
            )
            try:
                df.write.jdbc(self._url, staging, "append", self._options)
                # A task that fails just after committing is retried and writes duplicate rows.
                duplicates_query = (
                    f"SELECT {key} FROM {staging} GROUP BY {key} HAVING COUNT(*) > 1"
                )
                select = (
                    "SELECT DISTINCT"
                    if stmt.executeQuery(duplicates_query).next()
                    else "SELECT"
                )
                return stmt.executeLargeUpdate(
                    f"INSERT INTO {target} ({columns}) {select} {columns} FROM {staging} s "
                    f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {join_condition})"
                )
            finally:
                stmt.execute(f"DROP TABLE {staging}")

    def _name(self, table: Table) -> str:
        return self._names.get(table.name, table.name)

    def _ranges(self, table: Table) -> list[str] | None:
        """Build partition predicates on the first required timestamp or bigint column, if any."""
        candidates = [
            name
            for name in table.required
            if table.columns[name] in (TIMESTAMP_TYPE, "bigint")
        ]
        if not candidates or self._read_tasks < 2:
            return None
        column = _quote_columns(candidates[0])
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self._name(table)}) b"
        low, high = self.spark.read.jdbc(
            self._url, bounds_query, properties=self._options
        ).first()
        if low is None:
            return None
        split_indices = range(1, self._read_tasks)
        splits = [
            _to_sql_literal(low + (high - low) * i // self._read_tasks)
            for i in split_indices
        ]
        inner_ranges = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(splits)
        ]
        return [
            f"{column} < {splits[0]} OR {column} IS NULL",
            *inner_ranges,
            f"{column} >= {splits[-1]}",
        ]

    def _exists(self, table_name: str) -> bool:
        with self._statement() as stmt:
            try:
                stmt.executeQuery(f"SELECT 1 FROM {table_name} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection.createStatement()


def _quote_columns(*columns: str) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _to_sql_literal(value: int | datetime) -> str:
    return (
        f"{{ts '{value.isoformat(' ')}'}}"
        if isinstance(value, datetime)
        else str(value)
    )
