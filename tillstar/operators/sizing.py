"""Size estimates from Spark plan statistics and the file system. None triggers a Spark job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tillstar.sources import files

_MEGABYTE = 1024 * 1024
_ROW_GROUP_BYTES = 32 * _MEGABYTE
_PLANNING_BYTES = 512 * _MEGABYTE
_HASHED_BYTES_PER_TASK = 32 * _MEGABYTE


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _settings(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def shuffle_partitions(rows: DataFrame) -> int:
    return _settings(rows).numShufflePartitions()


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the DataFrame's inputs, in bytes.

    Checkpoints are measured on disk, because Spark retains its pre-checkpoint size estimate.
    """

    def get_leaf_bytes(leaf: JavaObject) -> int:
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            return files.size(rows.sparkSession, leaf.rdd().getCheckpointFile().get())
        return _estimated_bytes(leaf)

    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(get_leaf_bytes(leaves.apply(index)) for index in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame or its combined inputs fit the session's broadcast threshold.

    Assumes the plan filters or aggregates its inputs and does not multiply rows.
    """
    threshold = _settings(rows).autoBroadcastJoinThreshold()
    if input_bytes(rows) <= threshold:
        return True
    return _estimated_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether each shuffle partition fits in a join hash table, which cannot spill.

    Makes the same assumption as ``fits_broadcast``, and expects one row per key.
    """
    return input_bytes(rows) <= shuffle_partitions(rows) * _HASHED_BYTES_PER_TASK


def repartition_small_input(rows: DataFrame, *by: str, piece_bytes: int) -> DataFrame:
    """Repartition an input that is too small to use every core, before expensive per-row work.

    ``piece_bytes`` is the size of an input split that must be read by a single task. An input with
    at least as many splits as cores is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if input_bytes(rows) >= cores * piece_bytes
        else rows.repartition(cores, *by)
    )


def repartition_small_table(rows: DataFrame, by: str) -> DataFrame:
    """Repartition a small Parquet table, unless it has enough files to use most cores."""
    if (
        2 * len(rows._jdf.inputFiles())
        > rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows
    return repartition_small_input(rows, by, piece_bytes=_ROW_GROUP_BYTES)


def sample_for_planning(rows: DataFrame) -> DataFrame:
    """Return a size-bounded sample, used only for partitioning decisions and never for results.

    Inputs of unknown size, such as database tables, are returned unsampled.
    """
    size_bytes = input_bytes(rows)
    if (
        size_bytes <= _PLANNING_BYTES
        or size_bytes >= _settings(rows).defaultSizeInBytes()
    ):
        return rows
    return rows.sample(_PLANNING_BYTES / size_bytes, seed=1)
