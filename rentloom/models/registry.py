"""A file-based registry of training runs and versioned models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.models.ensemble import Ensemble
from rentloom.parallel import map_concurrently
from rentloom.sources import files
from rentloom.sources.tables import create_small_df

_VERSION_PREFIX = "version-"
_BEST_VERSION_FILE = "best_version.json"
_RUN_SCHEMA = """
    run_id string, run_name string, params map<string, string>, val_mae double, signature string,
    model_name string, model_version int, is_best boolean
"""


@dataclass(frozen=True)
class Run:
    """A trained model with its hyperparameters and validation error."""

    name: str
    params: Mapping[str, object]
    val_mae: float
    model: Ensemble
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


class ModelRegistry:
    """Stores the ``runs`` table, ``models/<name>/version-N`` and a copy of the ``best_model``.

    Versions are immutable and a pointer file identifies the best one, so an interrupted search
    leaves the previous best version active. Only one search may write to the directory at a time.
    """

    def __init__(self, spark: SparkSession, path: str, model_name: str = "rent_model"):
        self._spark = spark
        self._path = path
        self._model_name = model_name

    def record(self, runs: Sequence[Run], signature: str) -> Run:
        """Append the runs of a hyperparameter search and return the best (the first, if tied).

        ``signature`` describes the models' input columns.
        """
        best_run = min(runs, key=lambda run: run.val_mae)
        runs_by_version = dict(
            enumerate(runs, start=max(self.versions(), default=0) + 1)
        )
        runs_by_path = {
            self._version_path(version): run for version, run in runs_by_version.items()
        }
        runs_by_path[f"{self._path}/best_model"] = best_run
        map_concurrently(
            self._spark,
            lambda path: runs_by_path[path].model.save(self._spark, path),
            runs_by_path,
        )

        best_version = next(
            version for version, run in runs_by_version.items() if run is best_run
        )
        files.write_json(
            self._spark, f"{self._path}/{_BEST_VERSION_FILE}", best_version
        )

        # Write the runs last, so they never reference a model that has not been saved.
        rows = [
            (
                run.run_id,
                run.name,
                {name: str(value) for name, value in run.params.items()},
                run.val_mae,
                signature,
                self._model_name,
                version,
                run is best_run,
            )
            for version, run in runs_by_version.items()
        ]
        runs_df = create_small_df(self._spark, rows, _RUN_SCHEMA).withColumn(
            "logged_at", F.now()
        )
        runs_df.coalesce(1).write.parquet(f"{self._path}/runs", mode="append")
        return best_run

    def runs(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/runs")

    def versions(self) -> list[int]:
        model_dir = f"{self._path}/models/{self._model_name}"
        return files.list_child_numbers(self._spark, model_dir, _VERSION_PREFIX)

    def load(self, version: int | None = None) -> Ensemble:
        """Load a model version, defaulting to the best model from the latest search."""
        version = version or files.read_json(
            self._spark, f"{self._path}/{_BEST_VERSION_FILE}"
        )
        return Ensemble.load(self._spark, self._version_path(version))

    def _version_path(self, version: int) -> str:
        return f"{self._path}/models/{self._model_name}/{_VERSION_PREFIX}{version}"
