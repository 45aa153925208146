"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Use a custom marker because Spark's _SUCCESS file can be disabled in the cluster config.
_COMPLETE_MARKER = "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return get_qualified_path(spark, first) == get_qualified_path(spark, second)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Add the completion marker to a fully written folder."""
    write_json(spark, f"{path}/{_COMPLETE_MARKER}", True)


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_COMPLETE_MARKER}")


def list_child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the folder's ``<prefix>N`` entries in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
    suffixes = [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def get_next_numbered_path(spark: SparkSession, path: str, prefix: str) -> str:
    """Return the next ``<prefix>N`` path, where N is the highest existing number plus one."""
    return (
        f"{path}/{prefix}{max(list_child_numbers(spark, path, prefix), default=0) + 1}"
    )


def get_latest_complete_path(spark: SparkSession, path: str, prefix: str) -> str | None:
    """Return the highest-numbered ``<prefix>N`` path that is marked complete, or None."""
    entries = (
        f"{path}/{prefix}{n}" for n in reversed(list_child_numbers(spark, path, prefix))
    )
    return next((entry for entry in entries if is_complete(spark, entry)), None)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a table is appended to, rewritten or moved."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()} {get_disk_usage(spark, path)} {status.getModificationTime()}"


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a manifest.

    The write goes through a temporary file, so an existing document stays intact until it finishes.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()

    # Unlike FileSystem.rename, FileContext.rename can overwrite the destination.
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_cls.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), rename_options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def try_read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, or return None if the file is missing, truncated or corrupt."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise


class OwnedFolder:
    """A folder created by the current run, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
