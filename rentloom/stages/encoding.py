"""Generic out-of-fold target encoding stage that prevents target leakage."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.numeric import finite_or_null
from rentloom.operators.cross_fitting import CrossFitEncoder
from rentloom.operators.fitted import load_fitted, save_fitted
from rentloom.operators.sampling import sampling_hash
from rentloom.stages.base import HasIdCol, Stage, param

# Prefix every category so that none can collide with the name of the rare-category group.
_MARK, _POOL = ":", "pool"


class _EncoderBase(Stage, HasIdCol, HasInputCol, HasLabelCol, HasOutputCol):
    sizeCol = param(
        "sizeCol", TypeConverters.toString, "what a label is divided by; may be empty"
    )
    rateCol = param(
        "rateCol", TypeConverters.toString, "column for the mean label per size"
    )
    numFolds = param(
        "numFolds", TypeConverters.toInt, "folds that the rows are dealt to by id"
    )
    minCount = param(
        "minCount", TypeConverters.toInt, "training rows that keep a category apart"
    )
    seed = param("seed", TypeConverters.toInt, "decides which ids share a fold")
    defaults = {
        "sizeCol": "",
        "rateCol": "rate",
        "numFolds": 5,
        "minCount": 5,
        "seed": 0,
    }

    def fold(self) -> Column:
        """Return each row's zero-based fold. Hashing spreads patterned IDs across all folds."""
        id_hash = sampling_hash(
            self.getOrDefault(self.idCol), self.getOrDefault(self.seed)
        )
        return F.pmod(id_hash, F.lit(self.getOrDefault(self.numFolds))).cast("int")

    def _category(self) -> Column:
        return F.concat(F.lit(_MARK), F.col(self.getInputCol()).cast("string")).alias(
            "category"
        )


class OutOfFoldEncoder(_EncoderBase, Estimator):
    """Computes the mean label per category, with each fold held out in turn and over all folds.

    Unlike MLlib's ``TargetEncoder``, this does not leak a row's label into the features that the
    next pipeline stage trains on, and it supports string categories of any cardinality. Null, rare
    and unseen categories are pooled into one group.
    """

    def _fit(self, dataset: DataFrame) -> OutOfFoldEncoderModel:
        size_col = self.getOrDefault(self.sizeCol)
        df = dataset.select(
            self._category(),
            _to_finite_double(self.getLabelCol()).alias("label"),
            (_to_finite_double(size_col) if size_col else F.lit(1.0)).alias("size"),
            self.fold().alias("fold"),
        )
        n_folds = self.getOrDefault(self.numFolds)
        min_count = self.getOrDefault(self.minCount)
        state = CrossFitEncoder.fit(
            df, "category", "label", "size", F.col("fold"), n_folds, min_count, _POOL
        )
        return self._copyValues(OutOfFoldEncoderModel(state))


class OutOfFoldEncoderModel(_EncoderBase, Model):
    """Adds the mean label and, if ``sizeCol`` is set, the mean label per unit of size.

    Labelled rows may have been used in training, so they are encoded from the other folds only.
    Unlabelled rows, including all rows when the label column is absent, are encoded from all folds.
    """

    def __init__(self, state: CrossFitEncoder | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.state = state

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = {"own_mean": self.getOutputCol()}
        fold = F.lit(None).cast("int")
        if self.getOrDefault(self.sizeCol):
            outputs["own_rate"] = self.getOrDefault(self.rateCol)
        if self.getLabelCol().lower() in map(str.lower, dataset.columns):
            fold = F.when(
                _to_finite_double(self.getLabelCol()).isNotNull(), self.fold()
            )

        passthrough = F.struct("*").dropFields(*outputs.values()).alias("others")
        df = dataset.select(self._category(), fold.alias("fold"), passthrough)
        encoded = self.state.apply(
            df, F.col("fold"), "own_group", "own_mean", "own_rate"
        )
        output_cols = (F.col(column).alias(name) for column, name in outputs.items())
        return encoded.select("others.*", *output_cols)

    def save_state(self, spark: SparkSession, path: str) -> None:
        save_fitted(spark, self.state, f"{path}/state")

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.state = load_fitted(spark, f"{path}/state", CrossFitEncoder)


def _to_finite_double(column: str) -> Column:
    return finite_or_null(F.col(column).cast("double"))
