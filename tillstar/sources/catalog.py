"""Warehouse backed by a Spark catalog namespace, so tables can be queried by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.errors import SchemaError
from tillstar.model.star import DIMENSIONS
from tillstar.model.table import Table
from tillstar.sources.warehouse import Warehouse

_LARGE_DIMENSIONS = {
    dimension.table for dimension in DIMENSIONS if not dimension.has_surrogate_id
}


class CatalogWarehouse(Warehouse):
    """Parquet tables in a catalog namespace, which is created along with the first table.

    If ``buckets`` is set, new buyer, agent and item tables are bucketed by id. Reports and
    lookups that join to them then shuffle only the non-bucketed side.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, namespace.lower())
        self._namespace = namespace
        self._buckets = buckets

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.table(self._name(table)).schema

    def read(self, table: Table) -> DataFrame:
        # The cached file listing may be stale, since streaming queries write from another session.
        self.spark.catalog.refreshTable(self._name(table))
        return table.conform(self.spark.table(self._name(table)))

    def append(self, table: Table, df: DataFrame) -> None:
        self._insert(table, df, overwrite=False)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        if table.partition_by and self.exists(table):
            self.spark.sql(f"TRUNCATE TABLE {self._name(table)}")
        self._insert(table, df, overwrite=True)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        self._insert(table, df, overwrite=True)

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        self._create_if_absent(table)
        stored_columns = self.stored_schema(table).names
        if missing := [name for name in table.columns if name not in stored_columns]:
            raise SchemaError(
                f"{self._name(table)} needs the columns {', '.join(missing)}"
            )
        # insertInto resolves columns by position, and the catalog puts partition columns last.
        df = table.conform(df).select(*stored_columns)
        if self._is_bucketed(table):
            df = df.repartition(self._buckets, table.primary_key)
        df.write.insertInto(self._name(table), overwrite)

    def _create_if_absent(self, table: Table) -> None:
        if self.exists(table):
            return
        ddl_clauses = "USING parquet"
        if table.partition_by:
            ddl_clauses += " OPTIONS (partitionOverwriteMode 'dynamic')"
            ddl_clauses += f" PARTITIONED BY ({', '.join(table.partition_by)})"
        if self._is_bucketed(table):
            ddl_clauses += (
                f" CLUSTERED BY ({table.primary_key}) INTO {self._buckets} BUCKETS"
            )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}")
        self.spark.sql(
            f"CREATE TABLE {self._name(table)} ({table.schema.toDDL()}) {ddl_clauses}"
        )

    def _is_bucketed(self, table: Table) -> bool:
        return self._buckets is not None and table in _LARGE_DIMENSIONS

    def _name(self, table: Table) -> str:
        return f"{self._namespace}.{table.name}"
