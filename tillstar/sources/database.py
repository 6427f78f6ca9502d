"""Warehouse implementation backed by a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice, pairwise

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstar.errors import ConfigurationError, RejectedRecordsError
from tillstar.model.record import TEXT
from tillstar.model.star import FEED, POSITION
from tillstar.model.table import Table
from tillstar.operators.joins import filter_new_keys
from tillstar.runtime import checkpoint
from tillstar.session import is_local
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 8

_MAX_INSERT_ATTEMPTS = 4
_MAX_REJECTIONS = 100
# SQLSTATE classes for data exceptions (22) and integrity constraint violations (23).
_REJECTION_SQLSTATE_CLASSES = ("22", "23")
_DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}
_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"


class DatabaseWarehouse(Warehouse):
    """A JDBC warehouse that reads and writes each table over at most ``connections`` connections.

    ``options`` are passed to Spark's JDBC source, e.g. ``user``, ``password`` and
    ``createTableOptions``. The JDBC driver jar must be on the classpath.
    """

    may_refuse = True

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        super().__init__(spark, url)
        self.connections = connections
        self._url = url
        self._options = {**_DEFAULT_OPTIONS, **(options or {})}
        self._appended: list[tuple[Table, DataFrame]] | None = None

    @classmethod
    def in_process(cls, spark: SparkSession) -> DatabaseWarehouse:
        """Create an in-memory Derby warehouse for testing, visible only to this process."""
        if not is_local(spark):
            raise ConfigurationError(
                "executors can't see an in-process database; name a real one"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        # Disable predicate pushdown: Derby stores text as CLOB, which it cannot compare.
        return cls(spark, url, {"pushDownPredicate": "false"})

    def exists(self, table: Table) -> bool:
        with self._connect(table) as (connection, options):
            return self._jvm_class("JdbcUtils").tableExists(connection, options)

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.read.jdbc(
            self._url, table.name, properties=self._options
        ).schema

    def read(
        self, table: Table, split_points: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table in parallel, partitioned by primary key ranges that cover all keys.

        ``split_points`` sets the range boundaries. Ranges have equal width by default; pass key
        quantiles if the ids are skewed. A table without a primary key is partitioned by the total
        length of each row's text columns, which costs one full table scan per connection.
        """
        predicates = None
        text_columns = [name for name in table.required if table.columns[name] == TEXT]
        if table.primary_key:
            key = self._quoted(table.primary_key)
            split_points = sorted(
                set(self._even_cuts(table) if split_points is None else split_points)
            )
            if split_points:
                inner_ranges = (
                    f"{key} >= {low} AND {key} < {high}"
                    for low, high in pairwise(split_points)
                )
                predicates = [
                    f"{key} < {split_points[0]} OR {key} IS NULL",
                    *inner_ranges,
                    f"{key} >= {split_points[-1]}",
                ]
        elif text_columns:
            length_expr = " + ".join(
                f"COALESCE(LENGTH({self._quoted(name)}), 0)" for name in text_columns
            )
            predicates = [
                f"MOD({length_expr}, {self.connections}) = {n}"
                for n in range(self.connections)
            ]
        reader = self.spark.read
        return table.conform(
            reader.jdbc(
                self._url, table.name, predicates=predicates, properties=self._options
            )
        )

    def append(self, table: Table, df: DataFrame) -> None:
        df = self._prepare(table, df)
        if self._appended is not None:
            self._appended.append((table, df))
        self._insert(table, df)

    @contextmanager
    def undoing_refusals(self) -> Iterator[None]:
        """Roll back the block's appends if it raises ``RejectedRecordsError``.

        Appended rows must have new primary keys. Child rows are deleted before their parents.
        """
        self._appended = []
        try:
            yield
        except RejectedRecordsError:
            for table, df in reversed(self._appended):
                sql = f"DELETE FROM {table.name} WHERE {self._quoted(table.primary_key)} = ?"
                self._execute(
                    table, sql, df.select(table.primary_key).toLocalIterator()
                )
            raise
        finally:
            self._appended = None

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Truncate and reload the table; dropping it would lose its types, keys and grants."""
        df = self._prepare(table, df)
        self._execute(table, f"TRUNCATE TABLE {table.name}")
        self._insert(table, df)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        df = self._prepare(table, df)
        predicate = " AND ".join(
            f"{self._quoted(name)} = ?" for name in table.partition_by
        )
        partitions = df.select(*table.partition_by).distinct().collect()
        self._execute(table, f"DELETE FROM {table.name} WHERE {predicate}", partitions)
        self._insert(table, df)

    def _prepare(self, table: Table, df: DataFrame) -> DataFrame:
        """Create the table if needed and materialize ``df`` before the table is modified.

        Evaluating ``df`` may read from the same table, or may fail.
        """
        self._create_if_absent(table)
        return checkpoint(table.conform(df))

    def _insert(self, table: Table, df: DataFrame) -> None:
        """Insert the rows, with exactly-once semantics if the table has a primary key.

        Each task commits independently. A task retried after its commit violates the primary key
        instead of writing duplicates, and the insert is then retried with only the missing rows.
        If the database rejects those too, the offending records are isolated.
        """
        missing_df = df
        for attempt in range(1, _MAX_INSERT_ATTEMPTS + 1):
            try:
                self._writer(table, missing_df).mode("append").save()
                return
            except Py4JJavaError as error:
                if table.primary_key is None or attempt == _MAX_INSERT_ATTEMPTS:
                    raise
                log.warning(
                    "insert into %s broke off; writing the missing rows", table.name
                )
                missing_df = self._missing(table, df)
                if attempt > 1 and POSITION in table.columns and self._objection(error):
                    reasons = dict(
                        islice(self._refusals(table, missing_df), _MAX_REJECTIONS + 1)
                    )
                    if len(reasons) > _MAX_REJECTIONS or None in reasons:
                        raise
                    if reasons:
                        raise RejectedRecordsError(table.name, reasons) from error
                    return

    def _missing(self, table: Table, df: DataFrame) -> DataFrame:
        return checkpoint(filter_new_keys(df, self.read(table), [table.primary_key]))

    def _refusals(self, table: Table, df: DataFrame) -> Iterator[tuple[int, str]]:
        """Insert the valid rows and yield ``(position, reason)`` for each rejected row.

        Tries a single transaction first, then recursively bisects the key range on rejection.
        """
        try:
            self._writer(table, df.coalesce(1)).mode("append").save()
            return
        except Py4JJavaError as error:
            if not (reason := self._objection(error)):
                raise
        key = col(table.primary_key)
        low, high, position = df.agg(F.min(key), F.max(key), F.min(POSITION)).first()
        if low == high:
            yield position, reason
            return
        for predicate in (key <= (low + high) // 2, key > (low + high) // 2):
            yield from self._refusals(table, df.filter(predicate))

    def _objection(self, error: Py4JJavaError) -> str | None:
        """Return the database's message for a data or constraint error, or None otherwise."""
        cause = error.java_exception
        while cause is not None:
            if is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            ):
                if (cause.getSQLState() or "").startswith(_REJECTION_SQLSTATE_CLASSES):
                    return cause.getMessage()
            cause = cause.getCause()
        return None

    def _create_if_absent(self, table: Table) -> None:
        if self.exists(table):
            return
        key = table.primary_key
        empty_df = table.empty(self.spark)
        # A non-nullable column is created as NOT NULL, which the primary key requires.
        schema_df = (
            empty_df.withColumn(key, lit(0).cast(table.columns[key]))
            if key
            else empty_df
        )
        writer = self._writer(table, schema_df)
        if FEED in table.partition_by:
            writer = writer.option("createTableColumnTypes", f"{FEED} VARCHAR(255)")
        writer.save()
        if key:
            self._execute(
                table, f"ALTER TABLE {table.name} ADD PRIMARY KEY ({self._quoted(key)})"
            )

    def _even_cuts(self, table: Table) -> list[int]:
        key = self._quoted(table.primary_key)
        query = (
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table.name}) bounds"
        )
        low, high = self.spark.read.jdbc(
            self._url, query, properties=self._options
        ).first()
        if low is None:
            return []
        return [
            low + (high - low) * n // self.connections
            for n in range(1, self.connections)
        ]

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self._table_options(table))
        return writer.option("numPartitions", self.connections)

    def _table_options(self, table: Table) -> dict[str, str]:
        return {**self._options, "url": self._url, "dbtable": table.name}

    def _execute(
        self, table: Table, sql: str, param_rows: Iterable[Sequence] = ((),)
    ) -> None:
        """Execute a prepared statement once for each row of parameter values."""
        with self._connect(table) as (connection, _):
            statement = connection.prepareStatement(sql)
            for params in param_rows:
                for index, value in enumerate(params, start=1):
                    statement.setObject(index, value)
                statement.executeUpdate()

    @contextmanager
    def _connect(self, table: Table) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Open a connection via Spark's connection factory, for DDL its writer cannot issue."""
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            self._table_options(table)
        )
        options = self._jvm_class("JdbcOptionsInWrite")(scala_options)
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            yield connection, options
        finally:
            connection.close()

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._url
        )

    def _jvm_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"{_JDBC_PACKAGE}.{name}")
