"""A merge-on-read Parquet table that keeps the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentloom.operators.lookup import Lookup
from rentloom.sources import files
from rentloom.sources.tables import create_small_df

_GENERATION_PREFIX = "generation-"
_LAYOUT_FILE = "layout.json"

# Compact when the changes exceed twice the base's size, or its file count plus this many files.
_MAX_CHANGE_FILES = 10_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns with nulls lowest.

    Partial aggregation runs before the shuffle, so a frequently updated key causes no skew.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*version)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


class KeyedTable:
    """A single-writer table that supports idempotent, out-of-order upserts.

    An upsert appends its rows to ``changes``, so its cost is independent of the table size, and
    reads return the latest version of each key. Writing a row twice therefore has no effect, and a
    partially failed write is safe to retry. Changes are periodically compacted into the ``base``
    of a new generation, which becomes visible only once it is fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        self._spark, self._path = spark, path
        self._schema = (
            schema if isinstance(schema, str) else schema.toNullable().toDDL()
        )
        self._keys, self._version = keys, version
        self._own_generations: list[files.OwnedFolder] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using its stored schema, key columns and version columns."""
        return cls(spark, path, **files.read_json(spark, f"{path}/{_LAYOUT_FILE}"))

    @property
    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        current_path = self._current()
        if current_path is None:
            return create_small_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema)
        base_df = reader.parquet(f"{current_path}/base")
        if not files.exists(self._spark, f"{current_path}/changes"):
            return base_df
        return self._merge(base_df, reader.parquet(f"{current_path}/changes"))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Newer stored versions take precedence."""
        current_path = self._current()
        if current_path is None:
            self.replace(rows)
            return
        rows.write.parquet(f"{current_path}/changes", mode="append")
        n_change_files, n_change_bytes = files.get_disk_usage(
            self._spark, f"{current_path}/changes"
        )
        n_base_files, n_base_bytes = files.get_disk_usage(
            self._spark, f"{current_path}/base"
        )
        if (
            n_change_bytes > 2 * n_base_bytes
            or n_change_files > n_base_files + _MAX_CHANGE_FILES
        ):
            self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Readers see the old data until the write completes."""
        if not self.exists:
            layout = {
                "schema": self._schema,
                "keys": self._keys,
                "version": self._version,
            }
            files.write_json(self._spark, f"{self._path}/{_LAYOUT_FILE}", layout)
        path = files.get_next_numbered_path(self._spark, self._path, _GENERATION_PREFIX)
        generation = files.OwnedFolder(self._spark, path)
        rows.write.parquet(f"{generation.path}/base")
        files.mark_complete(self._spark, generation.path)
        # Keep the previous generation for active readers. Never delete those from earlier runs.
        self._own_generations.append(generation)
        while len(self._own_generations) > 2:
            self._own_generations.pop(0).remove()

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the changes into the base.

        If the changed keys are small enough to broadcast, unchanged base rows are not shuffled.
        """
        key_hash = F.xxhash64(*self._keys).alias("_key_hash")
        changed_keys = Lookup.of(changes_df.select(key_hash).distinct(), ["_key_hash"])
        if not changed_keys.fits_broadcast:
            return get_latest_per_key(
                base_df.unionByName(changes_df), self._keys, self._version
            )

        hashed_df = base_df.select("*", key_hash)
        unchanged_df, matched_df = (
            hashed_df.join(F.broadcast(changed_keys.rows), "_key_hash", how).drop(
                "_key_hash"
            )
            for how in ("left_anti", "left_semi")
        )
        merged_df = get_latest_per_key(
            matched_df.unionByName(changes_df), self._keys, self._version
        )
        return unchanged_df.unionByName(merged_df)

    def _current(self) -> str | None:
        return files.get_latest_complete_path(
            self._spark, self._path, _GENERATION_PREFIX
        )
