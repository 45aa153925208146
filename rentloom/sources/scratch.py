"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rentloom.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"

_folder_lock = threading.Lock()
_active_scratch_space: ContextVar[ScratchSpace | None] = ContextVar(
    "open_space", default=None
)


class ScratchSpace:
    """Context manager that tracks the scratch folders created in its scope for early cleanup."""

    def __init__(self) -> None:
        self.folders: list[files.OwnedFolder] = []

    def __enter__(self) -> ScratchSpace:
        self._opening = _active_scratch_space.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_scratch_space.reset(self._opening)

    def release(self) -> None:
        """Delete the tracked folders. Call this only after all reads from them have finished."""
        while self.folders:
            self.folders.pop().remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="rentloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for this job run."""
    folder = output_dir or _new_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted on :meth:`ScratchSpace.release` or application exit."""
    folder = files.OwnedFolder(spark, _new_path(spark, "scratch"))
    folder.remove_at_exit()
    if (scratch_space := _active_scratch_space.get()) is not None:
        scratch_space.folders.append(folder)
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for narrow results read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for large results that benefit from column pruning.

    With ``free_shuffles``, Spark deletes the query's shuffle files as soon as it finishes instead
    of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    with (
        _temporarily_enable(spark, _SHUFFLE_CLEANUP) if free_shuffles else nullcontext()
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed so a join on ``key`` shuffles only the other side.

    The write does not shuffle either: each task writes one sorted file per bucket it has rows for.
    Bucketing metadata requires a catalog entry, so the table is registered temporarily.
    """
    spark = df.sparkSession
    table_name = f"rentloom_{uuid.uuid4().hex}"
    path = files.get_qualified_path(spark, f"{create_scratch_folder(spark)}/table")
    writer = df.write.bucketBy(min(n_buckets, get_max_buckets(spark)), key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(_MAX_BUCKETS))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def _new_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/rentloom/{prefix}-{uuid.uuid4().hex}"
