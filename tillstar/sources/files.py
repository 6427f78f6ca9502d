"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield a folder's entry names. A file yields its own name; a missing path, nothing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def list_hidden_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names starting with ``.`` or ``_``, which Spark's readers silently skip."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join(escape_glob(folder), "[._]*")
    )
    return [
        entry.getPath().getName() for entry in file_system.globStatus(pattern) or ()
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def touch(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, mtime_ms, -1)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
