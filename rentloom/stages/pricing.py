"""Pipeline stages that train a rent model on compact features and predict listing prices."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.numeric import finite_or_null
from rentloom.models.boosting import BoostingSettings, boost
from rentloom.models.ensemble import Ensemble
from rentloom.plans.amenities import fit_amenities
from rentloom.plans.contract_types import fit_contract_types
from rentloom.plans.features import COMPACT_COLUMNS, vectorize
from rentloom.plans.pricing import PRICE_STEP, price_compact
from rentloom.plans.training import LabelledDataset, root_rent
from rentloom.sources.scratch import materialize
from rentloom.stages.base import HasIdCol, Stage, param

# Maps each param name to its BoostingSettings field.
_BOOSTING_PARAMS = {
    "maxDepth": "max_depth",
    "learningRate": "learning_rate",
    "rowShare": "row_share",
    "columnShare": "column_share",
    "columnsPerTree": "columns_per_tree",
    "l1": "l1",
    "l2": "l2",
    "roundLimit": "round_limit",
    "patience": "patience",
    "roundsPerBlock": "rounds_per_block",
    "seed": "seed",
}


class _RegressorBase(Stage, HasPredictionCol):
    rawScoreCol = param(
        "rawScoreCol", TypeConverters.toString, "column for the root of the price"
    )
    priceStep = param(
        "priceStep", TypeConverters.toFloat, "euros to round down to; 0 for exact"
    )
    defaults = {
        "rawScoreCol": "raw_score",
        "predictionCol": "y_predicted",
        "priceStep": PRICE_STEP,
    }


class RentRegressor(_RegressorBase, HasIdCol, HasLabelCol, HasSeed, Estimator):
    """Trains boosted trees on rows with a valid rent, holding out 20% for early stopping."""

    maxDepth = param(
        "maxDepth", TypeConverters.toInt, "most splits from a root to a leaf"
    )
    learningRate = param(
        "learningRate", TypeConverters.toFloat, "share of each round's best step"
    )
    rowShare = param(
        "rowShare", TypeConverters.toFloat, "share of the rows that a tree sees"
    )
    columnShare = param(
        "columnShare", TypeConverters.toFloat, "share of features tried per split"
    )
    columnsPerTree = param(
        "columnsPerTree", TypeConverters.toBoolean, "draw them once per tree"
    )
    l1 = param("l1", TypeConverters.toFloat, "penalty on the size of leaf values")
    l2 = param("l2", TypeConverters.toFloat, "penalty on the square of leaf values")
    roundLimit = param("roundLimit", TypeConverters.toInt, "most boosting rounds")
    patience = param(
        "patience", TypeConverters.toInt, "rounds to wait for a validation gain"
    )
    roundsPerBlock = param(
        "roundsPerBlock", TypeConverters.toInt, "trees that are grown together"
    )
    progressDir = param(
        "progressDir", TypeConverters.toString, "where a stopped fit resumes from"
    )
    defaults = {
        **_RegressorBase.defaults,
        **{
            name: getattr(BoostingSettings, field)
            for name, field in _BOOSTING_PARAMS.items()
        },
        "idCol": "listing_id",
        "labelCol": "y",
        "progressDir": "",
    }

    def _fit(self, dataset: DataFrame) -> RentModel:
        key = F.col(self.getOrDefault(self.idCol)).alias("listing_id")
        rent = finite_or_null(F.col(self.getLabelCol()).cast("double")).alias("y")
        features = materialize(dataset.select(key, rent, *COMPACT_COLUMNS))
        vocabularies = fit_amenities(features, min_listings=1), fit_contract_types(
            features
        )
        data = LabelledDataset.of(
            vectorize(features, ["listing_id"], ["y"], *vocabularies)
        ).training_set()

        settings = {
            field: self.getOrDefault(name) for name, field in _BOOSTING_PARAMS.items()
        }
        checkpoint_dir = self.getOrDefault(self.progressDir) or None
        result = boost(
            data, root_rent(), BoostingSettings(**settings), progress_dir=checkpoint_dir
        )
        return self._copyValues(RentModel(result.model))


class RentModel(_RegressorBase, Model):
    """Adds the ensemble's raw score and the predicted price. Features are matched by name."""

    def __init__(self, trees: Ensemble | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = self.getOrDefault(self.rawScoreCol), self.getPredictionCol()
        return price_compact(
            dataset, self.trees, self.getOrDefault(self.priceStep), output_cols
        )

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.trees.save(spark, f"{path}/model")

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.trees = Ensemble.load(spark, f"{path}/model")
