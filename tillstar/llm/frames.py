"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tillstar.runtime import scratch_path
from tillstar.sources import files

# A single row can be several megabytes, so keep batches and row groups small.
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 2,
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a size.

    The setting is not restored, because DataFrames are evaluated lazily. Workers retain the
    memory allocated for their largest batch, even while idle.
    """
    key, value = _ARROW_BATCH_BYTES
    spark.conf.set(key, spark.conf.get(key, value))


def materialize(
    df: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new table in shared storage, which survives executor loss, and read it back.

    Upstream shuffle files are released as soon as the table is written. If ``folder`` is omitted,
    the table stays under ``spark.checkpoint.dir`` for as long as the caller needs it.
    """
    spark = df.sparkSession
    path = (
        files.join(folder, uuid.uuid4().hex)
        if folder
        else scratch_path(spark, "corpus")
    )
    write_table(df, path, partition_by)
    table = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    return table.select(*df.columns) if partition_by else table


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new Parquet directory using settings tuned for multi-megabyte rows."""
    limit_arrow_batch_size(df.sparkSession)
    with _settings(df.sparkSession, _MATERIALIZE_CONF):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)


@contextmanager
def _settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session config, restoring only changed keys so threads never leak each other's overrides."""
    original_conf = {
        key: old for key, new in changes.items() if (old := spark.conf.get(key)) != new
    }
    try:
        for key in original_conf:
            spark.conf.set(key, changes[key])
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def row_key() -> Column:
    """Build a document key from its id and text hash, to handle duplicate and null ids.

    Keys are never null and sort by ``doc_id``, nulls last.
    """
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, overwriting fields with the same name."""
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")
