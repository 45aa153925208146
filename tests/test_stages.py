"""Tests for the library's ML stages, both standalone and in MLlib pipelines."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from rentloom.plans.preprocessor import parse_and_store
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import MissingColumnsError, Tables, create_small_df
from rentloom.stages.filling import MeanImputer
from rentloom.stages.preparation import ListingPreparer
from rentloom.stages.pricing import RentModel, RentRegressor
from tests.awkward_data import MODEL, make_learnable_tables
from tests.helpers import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    folder = tmp_path_factory.mktemp("learnable")
    return Tables(
        spark, write_tables(folder, **make_learnable_tables(seed=2), saved_model=MODEL)
    )


def test_stages_persist_params_and_support_tuning(tables, tmp_path):
    column_params = {"idCol": "key", "labelCol": "rent"}
    preparer = ListingPreparer(
        tables["gazetteer"], minAmenityListings=10_000, **column_params
    )
    regressor = RentRegressor(maxDepth=3, roundLimit=20, priceStep=100, **column_params)
    Pipeline(stages=[preparer, regressor.setParams(predictionCol="p")]).save(
        str(tmp_path / "a")
    )
    preparer, regressor = Pipeline.load(str(tmp_path / "a")).getStages()

    train_df = tables.train.filter("y > 100").withColumnsRenamed(
        {"listing_id": "key", "y": "rent"}
    )
    prepared_df = materialize(preparer.fit(train_df).transform(train_df))
    assert prepared_df.filter("size(amenities) > 0").isEmpty()
    search = TrainValidationSplit(
        estimator=regressor,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regressor.learningRate, [0.01, 0.3])
        .build(),
        evaluator=RegressionEvaluator(
            predictionCol="p", labelCol="rent", metricName="mae"
        ),
        seed=1,
    ).fit(prepared_df)
    low_lr_mae, high_lr_mae = search.validationMetrics
    assert high_lr_mae < low_lr_mae / 2

    PipelineModel([search.bestModel]).save(str(tmp_path / "b"))
    (best,) = PipelineModel.load(str(tmp_path / "b")).stages
    assert (
        isinstance(best, RentModel)
        and best.transform(prepared_df).filter("p % 100 > 0").isEmpty()
    )
    assert (
        not best.transform(prepared_df, {best.priceStep: 0})
        .filter("p % 100 > 0")
        .isEmpty()
    )


def test_preparer_reports_missing_gazetteer_or_columns(tables):
    with pytest.raises(ValueError, match="gazetteer"):
        ListingPreparer().fit(tables.train)
    with pytest.raises(MissingColumnsError, match="floor"):
        ListingPreparer(tables["gazetteer"]).fit(tables.train.drop("floor"))


def test_mean_imputer_handles_integer_constant_and_all_missing_columns(spark):
    rows = [
        (1, 0.1, None),
        (2, 0.1, math.nan),
        (None, 0.1, math.inf),
        (None, None, None),
    ]
    df = create_small_df(spark, rows, "whole int, constant double, unknown double")
    imputer_model = MeanImputer(inputCols=df.columns, outputCols=df.columns).fit(df)
    assert imputer_model.transform(df).collect() == [
        (n, 0.1, 0.0) for n in (1.0, 2.0, 1.5, 1.5)
    ]
