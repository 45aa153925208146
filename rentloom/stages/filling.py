"""Generic stage that imputes numeric columns for MLlib stages, which reject missing values."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.numeric import finite_or_null
from rentloom.stages.base import Stage, param


class MeanImputer(Stage, HasInputCols, HasOutputCols, Estimator):
    """Computes the mean of each input column for imputing missing values.

    Unlike MLlib's ``Imputer``, it does not truncate the mean of an integer column, and imputes 0
    for an all-null column instead of failing. The mean is clamped to the column's range so that a
    constant column stays constant; otherwise a scaler would amplify the floating-point error.
    """

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        def clamped_mean(value: Column) -> Column:
            return F.zeroifnull(
                F.greatest(F.least(F.avg(value), F.max(value)), F.min(value))
            )

        means = dataset.agg(
            *(clamped_mean(_to_finite_double(name)) for name in self.getInputCols())
        ).first()
        return self._copyValues(MeanImputerModel(means=list(means)))


class MeanImputerModel(Stage, HasInputCols, HasOutputCols, Model):
    """Casts each input column to double, imputes missing values and writes its output column."""

    means = param(
        "means", TypeConverters.toListFloat, "the value for each input column's gaps"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_means = zip(
            self.getInputCols(), self.getOrDefault(self.means), strict=True
        )
        imputed = (
            F.coalesce(_to_finite_double(name), F.lit(mean))
            for name, mean in column_means
        )
        return dataset.withColumns(
            dict(zip(self.getOutputCols(), imputed, strict=True))
        )


def _to_finite_double(column: str) -> Column:
    return finite_or_null(F.col(column).cast("double"))
