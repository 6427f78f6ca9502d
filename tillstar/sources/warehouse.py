"""The warehouse interface and its Parquet implementation. Tables support one writer at a time."""

from __future__ import annotations

import secrets
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillstar.errors import SchemaError
from tillstar.model.record import BIGINT, INT
from tillstar.model.table import Table
from tillstar.operators.joins import filter_new_keys
from tillstar.runtime import run_concurrently
from tillstar.session import WRITE_ATTEMPT_KEY
from tillstar.sources import files


class Warehouse(ABC):
    """Storage for declared tables. Warehouses with the same ``address`` hold the same tables."""

    # Whether the backend enforces its own constraints and may reject individual rows.
    may_refuse = False

    def __init__(self, spark: SparkSession, address: str) -> None:
        self.spark = spark
        self.address = address

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType:
        """Return the table's actual schema in storage."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, cast to the declared schema."""

    @abstractmethod
    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace all rows, keeping the declared schema. Creates the table if it is missing."""

    @abstractmethod
    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""

    def undoing_refusals(self) -> AbstractContextManager:
        """Return a context manager that rolls back its appends on ``RejectedRecordsError``."""
        return nullcontext()

    def create(self, *tables: Table) -> None:
        """Create missing tables and validate the schemas of existing ones.

        Partitioned tables are not validated, as an empty one has no file to infer a schema from.
        """

        def create_table(table: Table) -> None:
            if not self.exists(table):
                self.append(table, table.empty(self.spark))
            elif not table.partition_by:
                self.require(table)

        run_concurrently(self.spark, (partial(create_table, table) for table in tables))

    def recreate(self, *tables: Table) -> None:
        """Reset the tables to empty, creating any that are missing."""
        tasks = (
            partial(self.overwrite, table, table.empty(self.spark)) for table in tables
        )
        run_concurrently(self.spark, tasks)

    def require(self, *tables: Table) -> None:
        """Raise ``SchemaError`` listing any missing tables, missing columns and type mismatches."""
        results = run_concurrently(
            self.spark, (partial(self._problems, table) for table in tables)
        )
        errors = [error for table_errors in results for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def copy_from(self, source: Warehouse, *tables: Table) -> None:
        """Copy the rows from ``source`` whose primary keys are not yet in this warehouse.

        The copy is insert-only, so a rerun resumes an interrupted copy and keeps rows added since.
        """

        def copy_table(table: Table) -> None:
            df = source.read(table)
            if self.exists(table):
                df = filter_new_keys(df, self.read(table), [table.primary_key])
            self.append(table, df)

        if source.address != self.address:
            run_concurrently(
                self.spark, (partial(copy_table, table) for table in tables)
            )

    def _problems(self, table: Table) -> list[str]:
        if not self.exists(table):
            return [f"table {table.name} does not exist"]
        stored_types = {
            field.name: field.dataType for field in self.stored_schema(table)
        }
        errors = []
        for name in table.required:
            actual = stored_types.get(name)
            expected = table.columns[name]
            if actual is None:
                errors.append(f"{table.name} has no column {name}")
            elif actual != expected and (actual, expected) != (INT, BIGINT):
                errors.append(
                    f"{table.name}.{name} is {actual.simpleString()}, not {expected.simpleString()}"
                )
        return errors


class ParquetWarehouse(Warehouse):
    """A warehouse stored in a folder, with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, files.qualify_path(spark, folder))
        self.folder = folder
        # Cache schemas, since inferring one triggers a Spark job.
        self._schemas: dict[str, StructType] = {}

    def path(self, table: Table) -> str:
        return files.join(self.folder, f"{table.name}.parquet")

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, ignoring temp files from an interrupted first write."""
        names = files.list_names(self.spark, self.path(table))
        return any(not name.startswith(("_temporary", ".")) for name in names)

    def stored_schema(self, table: Table) -> StructType:
        if table.name not in self._schemas:
            stored_df = self.spark.read.parquet(files.escape_glob(self.path(table)))
            self._schemas[table.name] = stored_df.schema
        return self._schemas[table.name]

    def read(self, table: Table) -> DataFrame:
        """Read the table, raising ``SchemaError`` rather than reading a missing column as null."""
        if not table.partition_by and (errors := self._problems(table)):
            raise SchemaError("; ".join(errors))
        return self.spark.read.schema(table.schema).parquet(
            files.escape_glob(self.path(table))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        is_new = not self.exists(table)
        self._writer(table, df).mode("append").save()
        if is_new:
            self._schemas[table.name] = table.schema

    def overwrite(self, table: Table, df: DataFrame) -> None:
        writer = self._writer(table, df).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").save()
        self._schemas[table.name] = table.schema

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        writer = self._writer(table, df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save()

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = (
            table.conform(df).write.format("parquet").option("path", self.path(table))
        )
        writer = writer.option(WRITE_ATTEMPT_KEY, secrets.randbits(31))
        return writer.partitionBy(*table.partition_by) if table.partition_by else writer
