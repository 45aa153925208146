"""A ``pyspark.ml`` pipeline that prices raw listings and standardizes their features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from rentloom.models.ensemble import Ensemble
from rentloom.plans.availability import filter_by_availability_date
from rentloom.plans.features import NUMERIC_FEATURES
from rentloom.sources import files
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import Source, open_tables
from rentloom.stages.filling import MeanImputer
from rentloom.stages.preparation import ListingPreparer
from rentloom.stages.pricing import RentModel

_PIPELINE_DIR_PREFIX = "chain-"


def build_pricing_pipeline(gazetteer: DataFrame, model: Ensemble) -> Pipeline:
    """Build a pipeline that preprocesses, prices and adds ``scaled_features`` for later stages."""
    imputed_cols = [f"filled_{name}" for name in NUMERIC_FEATURES]
    return Pipeline(
        stages=[
            ListingPreparer(gazetteer),
            RentModel(model),
            MeanImputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed_cols),
            VectorAssembler(inputCols=imputed_cols, outputCol="features"),
            StandardScaler(
                inputCol="features", outputCol="scaled_features", withMean=True
            ),
        ]
    )


def save_pipeline(
    spark: SparkSession, pipeline_model: PipelineModel, folder: str
) -> None:
    """Save a fitted pipeline as a new version. Earlier versions stay in use until it completes."""
    path = files.get_next_numbered_path(spark, folder, _PIPELINE_DIR_PREFIX)
    pipeline_model.write().session(spark).save(path)
    files.mark_complete(spark, path)


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest complete pipeline in ``folder``. Its training tables are not required."""
    if (
        path := files.get_latest_complete_path(spark, folder, _PIPELINE_DIR_PREFIX)
    ) is None:
        raise FileNotFoundError(f"{folder} holds no completely saved chain")
    return PipelineModel.read().session(spark).load(path)


def chain_fitted_stages(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the pipeline, then use it to price and standardize the test listings.

    Null numeric features are imputed with the training mean before scaling, and features with zero
    training variance become 0. Predictions use the features as they were before these two steps.
    """
    folder = resolve_output_folder(spark, output_dir, "chain_fitted_stages")
    tables = open_tables(spark, data)
    pipeline = build_pricing_pipeline(
        tables["gazetteer"], Ensemble.from_table(tables["saved_model"])
    )
    train = filter_by_availability_date(tables.train)
    if train.isEmpty():
        # MLlib's scaler cannot fit an empty DataFrame, so add one listing with all-null fields.
        train = train.unionByName(
            spark.range(1).toDF("listing_id"), allowMissingColumns=True
        )
    save_pipeline(spark, pipeline.fit(train), folder)

    scaled_features = vector_to_array("scaled_features").alias("scaled_features")
    predictions = load_pipeline(spark, folder).transform(tables.test)
    return predictions.select("listing_id", "raw_score", "y_predicted", scaled_features)
