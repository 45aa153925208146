"""Train the rent model: search hyperparameters on one holdout split and save the best model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.models.boosting import (
    ROUND_LIMIT,
    ROUNDS_PER_BLOCK,
    BoostingSettings,
    boost,
)
from rentloom.models.columns import feature_names
from rentloom.models.ensemble import Ensemble
from rentloom.models.registry import ModelRegistry, Run
from rentloom.models.training_set import TrainingSet
from rentloom.models.vectors import FeatureVectors
from rentloom.operators.sampling import Holdout
from rentloom.parallel import map_concurrently
from rentloom.plans.feature_files import read_features
from rentloom.plans.preparation import prepare
from rentloom.sources.scratch import materialize, resolve_output_folder
from rentloom.sources.tables import TRAIN, Source, open_tables, create_small_df

log = logging.getLogger(__name__)

VALIDATION_FRACTION = 0.2
SEED = 42

# Hyperparameter candidates, from most conservative to most aggressive.
TRIALS = (
    BoostingSettings(
        max_depth=4, learning_rate=0.02, row_share=0.8, column_share=0.8, l2=0.5
    ),
    BoostingSettings(
        max_depth=5, learning_rate=0.03, row_share=0.8, column_share=0.9, l2=1.0
    ),
    BoostingSettings(
        max_depth=6, learning_rate=0.05, row_share=0.9, column_share=1.0, l2=1.0
    ),
)

_TRIAL_RESULTS_SCHEMA = """
    trial int, max_depth int, learning_rate double, row_share double, column_share double,
    n_fit bigint, n_validation bigint, n_rounds int, val_mae double, is_best boolean
"""


def root_rent() -> Column:
    """Return the target, sqrt(rent), which keeps high-rent outliers from dominating the loss."""
    return F.sqrt("y")


def to_euros(raw_score: Column | str) -> Column:
    return F.pow(raw_score, 2)


def filter_valid_rents(df: DataFrame) -> DataFrame:
    return df.filter(F.col("y") >= 0)


def sample_holdout(df: DataFrame) -> Holdout:
    return Holdout.draw(df, "listing_id", VALIDATION_FRACTION, SEED)


def progress_path(folder: str) -> str:
    return f"{folder}/progress"


@dataclass(frozen=True)
class LabelledDataset:
    """Materialized feature vectors of the listings with a valid rent, and their holdout split."""

    vectors: FeatureVectors
    holdout: Holdout

    @classmethod
    def of(
        cls, vectors: FeatureVectors, holdout: Holdout | None = None
    ) -> LabelledDataset:
        valid_df = materialize(filter_valid_rents(vectors.rows))
        return cls(replace(vectors, rows=valid_df), holdout or sample_holdout(valid_df))

    @property
    def validation(self) -> DataFrame:
        return self.vectors.rows.filter(self.holdout.is_validation)

    def training_set(self) -> TrainingSet:
        return TrainingSet.of(self.vectors, self.holdout)

    def price(self, model: Ensemble) -> Column:
        return to_euros(self.vectors.score(model))

    def validation_errors(self, *predictions: Column) -> list[float]:
        """Return the validation mean absolute error, in euros, of each prediction column."""
        errors = self.validation.select(
            *(
                F.abs(F.col("y") - prediction).alias(f"error_{i}")
                for i, prediction in enumerate(predictions)
            )
        )
        return list(errors.agg(*map(F.avg, errors.columns)).first())


def search_models(
    spark: SparkSession,
    features_path: str,
    registry_dir: str,
    round_limit: int = ROUND_LIMIT,
    rounds_per_block: int = ROUNDS_PER_BLOCK,
    trials: Sequence[BoostingSettings] = TRIALS,
) -> DataFrame:
    """Run every trial on the saved training features, record all runs and save the best model.

    Trials run concurrently on the same materialized data and resume from ``progress`` checkpoints
    if interrupted. The best model is saved without refitting. Returns one row per trial.
    """
    features_df = read_features(spark, features_path)
    dataset = LabelledDataset.of(FeatureVectors.of_columns(features_df))
    training_set = dataset.training_set()
    progress_dir = progress_path(registry_dir)

    def run_trial(settings: BoostingSettings) -> Run:
        settings = replace(
            settings, round_limit=round_limit, rounds_per_block=rounds_per_block
        )
        fit_result = boost(
            training_set, root_rent(), settings, progress_dir=progress_dir
        )
        (val_mae,) = dataset.validation_errors(dataset.price(fit_result.model))
        name = f"depth{settings.max_depth}_rate{settings.learning_rate}"
        params = {**asdict(settings), "n_rounds": fit_result.best_round}
        return Run(
            name,
            params,
            val_mae,
            fit_result.model.with_features(feature_names(features_df)),
        )

    runs = map_concurrently(spark, run_trial, trials)
    signature = features_df.drop("listing_id", "y").schema.json()
    best_run = ModelRegistry(spark, registry_dir).record(runs, signature)
    log.info(
        "Best run %s: validation MAE %.2f with %s",
        best_run.run_id,
        best_run.val_mae,
        best_run.params,
    )

    def summarize_trial(trial: int, run: Run) -> tuple:
        hyperparams = map(
            run.params.get, ("max_depth", "learning_rate", "row_share", "column_share")
        )
        counts = (training_set.n_fit, training_set.n_validation, run.params["n_rounds"])
        return trial, *hyperparams, *counts, run.val_mae, run is best_run

    return create_small_df(
        spark,
        [summarize_trial(*item) for item in enumerate(runs, start=1)],
        _TRIAL_RESULTS_SCHEMA,
    )


def train_rent_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    round_limit: int = ROUND_LIMIT,
    rounds_per_block: int = ROUNDS_PER_BLOCK,
) -> DataFrame:
    """Write the training features, run three hyperparameter trials and save the best model."""
    folder = resolve_output_folder(spark, output_dir, "train_rent_model")
    features_path = prepare(spark, data, [TRAIN]).write(TRAIN, folder)
    return search_models(spark, features_path, folder, round_limit, rounds_per_block)


def split_train_validation(spark: SparkSession, data: Source) -> DataFrame:
    """Assign exactly a fifth of the training listings to 'validation' and the rest to 'fit'."""
    train = open_tables(spark, data).train
    return train.select(
        "listing_id", "zone", sample_holdout(train).subset.alias("subset")
    )
