"""Table definitions. Schemas are declared in code and never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    ``optional`` columns may be missing from tables written by other tools and are read as null.
    """

    name: str
    columns: Mapping[str, DataType]
    primary_key: str | None = None
    optional: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the declared columns, in order, and cast them to the declared types."""
        absent = set(self.optional) - set(df.columns)
        return self._cast(df, absent)

    def empty(self, spark: SparkSession) -> DataFrame:
        return self._cast(spark.range(0), absent=set(self.columns))

    def row(self, spark: SparkSession, *values: object) -> DataFrame:
        """Create a single-row DataFrame from one value per column."""
        literals = spark.range(1, numPartitions=1).select(*map(lit, values))
        return self.conform(literals.toDF(*self.columns))

    def _cast(self, df: DataFrame, absent: set[str]) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in absent else name} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )
