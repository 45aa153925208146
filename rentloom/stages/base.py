"""Base classes for pipeline stages: ``Params`` handling and persistence of fitted state."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession


def param(name: str, type_converter: Callable, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, MLReadable, MLWritable):
    """Base stage that takes params as keyword arguments. Subclasses persist any extra state."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**self.defaults)._set(**kwargs)

    def setParams(self, **kwargs: Any) -> Stage:
        return self._set(**kwargs)

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)

    def save_state(self, spark: SparkSession, path: str) -> None:
        """Save any state that is not stored in params."""

    def load_state(self, spark: SparkSession, path: str) -> None:
        """Load the state written by :meth:`save_state`."""


class HasIdCol(Params):
    idCol = param(
        "idCol", TypeConverters.toString, "whole number that tells the rows apart"
    )


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Save the state before the params, so a partially saved stage cannot be loaded."""
        self.instance.save_state(self.sparkSession, path)
        super().saveImpl(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_state(self.sparkSession, path)
        return stage
