"""Runtime helpers for shared scratch space, checkpointing, caching and concurrent execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError
from tillstar.session import is_local
from tillstar.sources import files

Result = TypeVar("Result")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillstar-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return files.join(
        _get_checkpoint_dir(spark), "tillstar", f"{label}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitioning."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory for intermediate files and remove it on exit."""
    scratch_dir = scratch_path(spark, label)
    files.make_folder(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        files.remove(spark, scratch_dir)


def materialize_to_parquet(scratch_dir: str, rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a new Parquet table in a scratch directory and read it back.

    Unlike a checkpoint, the result supports column pruning and has size statistics.
    """
    path = files.join(scratch_dir, uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in executor memory or on disk, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently and return their results in input order.

    This improves utilization, since a small step leaves most of the cluster idle. All steps
    finish before the first failure is raised.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
