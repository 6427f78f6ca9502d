"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

A shard is the set of documents that share a hash prefix. All documents start in one bucket, and a
bucket is split on the next bit only if it exceeds the byte limit. As a corpus grows, shards that
stay within the limit therefore keep their documents and their ids.

The directory has one slot per fixed-length prefix, pointing to the shard that covers it. The few
buckets that need longer prefixes get additional pages, which avoids doubling the whole directory.
The directory is built from (hash, bytes) pairs alone, using only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillstar.llm.frames import materialize, unwrap_rows, wrap_rows
from tillstar.runtime import scratch_folder
from tillstar.sources import files

_HASH_BITS = 62
_SPARE_BITS = 2
_PAGE_BITS = 8


def assign_shards(
    docs: DataFrame, max_bytes: int = 16 << 20, order_by: str | None = None
) -> DataFrame:
    """Assign each row to a shard, and sort by shard and then by ``order_by`` or hash.

    Adds ``n_bytes`` (UTF-8 size of the text; 0 for null), ``shard_prefix`` (the hash prefix, empty
    if everything fits in one shard), ``shard_id`` (a 1 bit followed by the prefix) and
    ``shard_bytes``, replacing existing columns with those names. A shard exceeds ``max_bytes``
    only if it consists of a single oversized document.

    Rows are hashed by ``doc_id``. Rows with an equal or null id share a shard unless they are too
    large for one, in which case their hashes are salted per row. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    rows = wrap_rows(docs, hash=_shard_hash("doc_id"), n_bytes=n_bytes)
    with scratch_folder(docs.sparkSession, "sharding") as scratch:
        sizes = materialize(_aggregate_sizes_by_hash(rows), scratch)
        skewed_hashes = sizes.filter(f"bytes > {max_bytes} AND n_rows > 1").select(
            "hash"
        )
        if not skewed_hashes.isEmpty():
            rows = _salt_skewed_hashes(rows, materialize(skewed_hashes))
            sizes = materialize(_aggregate_sizes_by_hash(rows), scratch)
        rows = rows.withColumn("shard", lit(None))
        for depth, page in _iter_directory_pages(sizes, max_bytes, scratch):
            rows = rows.withColumn("slot", _hash_prefix(depth)).join(
                page, "slot", "left"
            )
            rows = rows.withColumn("shard", coalesce("shard", "entry")).drop(
                "slot", "entry"
            )
    rows = rows.select("row", "hash", "n_bytes", "shard.*")
    rows = rows.withColumn("shard_prefix", expr("substring(bin(shard_id), 2)"))
    sort_keys = ["shard_prefix", col("row")[order_by], "hash"] if order_by else ["hash"]
    return unwrap_rows(
        rows.orderBy(*sort_keys), "n_bytes", "shard_id", "shard_prefix", "shard_bytes"
    )


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = 16 << 20, order_by: str = "doc_id"
) -> DataFrame:
    """Write a new Parquet folder partitioned by ``shard_id`` and return the shard manifest."""
    return write_assigned(assign_shards(docs, max_bytes), folder, order_by)


def write_assigned(rows: DataFrame, folder: str, order_by: str = "doc_id") -> DataFrame:
    """Write the output of ``assign_shards`` and return the manifest, as in ``write_shards``."""
    sorted_rows = rows.repartition("shard_id").sortWithinPartitions(
        "shard_id", order_by
    )
    sorted_rows.write.partitionBy("shard_id").parquet(folder)
    written = rows.sparkSession.read.schema(rows.schema).parquet(
        files.escape_glob(folder)
    )
    return written.groupBy("shard_id", "shard_prefix").agg(
        count("*").alias("n_docs"), F.sum("n_bytes").alias("shard_bytes")
    )


def _shard_hash(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth)


def _aggregate_sizes_by_hash(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").agg(
        F.sum("n_bytes").alias("bytes"), count("*").alias("n_rows")
    )


def _salt_skewed_hashes(rows: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    """Salt skewed hashes per row, materializing them so they are stable across task retries."""
    salted = rows.join(skewed_hashes, "hash", "left_semi")
    salted = materialize(
        salted.withColumn("hash", _shard_hash("hash", monotonically_increasing_id()))
    )
    return rows.join(skewed_hashes, "hash", "left_anti").unionByName(salted)


def _iter_directory_pages(
    sizes: DataFrame, max_bytes: int, scratch: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (prefix length, page) for each page of the hash directory."""
    total_bytes, n_hashes = sizes.agg(F.sum("bytes"), count("*")).first()
    min_depth = 0
    max_depth = (
        min((total_bytes or 0) // max_bytes, n_hashes).bit_length() + _SPARE_BITS
    )
    while True:
        buckets = materialize(_buckets(sizes, min_depth, max_depth, max_bytes), scratch)
        shift = f"{max_depth} - depth"
        slots = (
            f"sequence(shiftleft(prefix, {shift}), shiftleft(prefix + 1, {shift}) - 1)"
        )
        entry = (
            "struct(shiftleft(1L, depth) | prefix AS shard_id, bytes AS shard_bytes)"
        )
        page = buckets.filter("fits").selectExpr(
            f"explode({slots}) AS slot", f"{entry} AS entry"
        )
        yield max_depth, materialize(page)
        oversized = buckets.filter(f"depth = {max_depth} AND NOT fits")
        if oversized.isEmpty():
            return
        sizes = materialize(
            sizes.join(oversized, _hash_prefix(max_depth) == col("prefix"), "semi"),
            scratch,
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _PAGE_BITS, _HASH_BITS)


def _buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that bit-by-bit splitting reaches from ``min_depth`` to ``max_depth``."""
    slots = sizes.groupBy(_hash_prefix(max_depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"), count("*").alias("hashes")
    )
    prefixes = (
        slots.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", expr(f"shiftright(slot, {max_depth} - depth) AS prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("hashes").alias("hashes"))
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_bytes = F.sum("bytes").over(sibling_window)
    parent_hashes = F.sum("hashes").over(sibling_window)
    return (
        prefixes.withColumn(
            "parent_splits", (parent_bytes > max_bytes) & (parent_hashes > 1)
        )
        .filter("depth = 0 OR parent_splits")
        .selectExpr(
            "depth", "prefix", "bytes", f"bytes <= {max_bytes} OR hashes = 1 AS fits"
        )
    )
