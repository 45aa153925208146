"""Generic stage that assembles numeric, categorical and token array columns into sparse vectors."""

from __future__ import annotations

import math
from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rentloom.limits import MAX_COLUMNS
from rentloom.models.vectors import (
    INDICES,
    VALUES,
    FeatureDictionary,
    to_mllib_vectors,
    build_mllib_vector,
    dense_to_sparse,
)
from rentloom.operators.aggregates import value_counts
from rentloom.operators.encoding import VALUE, Vocabulary
from rentloom.operators.fitted import load_fitted, save_fitted
from rentloom.operators.lookup import HotKeys, Lookup
from rentloom.operators.ordered import with_row_number
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import create_small_df
from rentloom.stages.base import Stage, param

# Separates the column name from the token in a binary feature name.
SEPARATOR = "="


class _AssemblerBase(Stage, HasOutputCol):
    numericCols = param(
        "numericCols", TypeConverters.toListString, "columns of numbers"
    )
    tokenCols = param(
        "tokenCols", TypeConverters.toListString, "categories, or arrays of them"
    )
    minCount = param(
        "minCount", TypeConverters.toInt, "training rows that a token needs"
    )
    defaults = {
        "numericCols": [],
        "tokenCols": [],
        "minCount": 1,
        "outputCol": "features",
    }

    def _flags(self, dataset: DataFrame) -> Column:
        """Return the distinct names of the binary features that are set in each row."""

        def build_feature_names(column: str) -> Column:
            tokens = _to_token_array(dataset, column)
            names = F.transform(
                tokens, lambda token: F.concat(F.lit(column + SEPARATOR), token)
            )
            return F.coalesce(names, F.array())

        arrays = map(build_feature_names, self.getOrDefault(self.tokenCols))
        return F.array_distinct(
            F.array_compact(F.concat(F.array().cast("array<string>"), *arrays))
        )


class SparseAssembler(_AssemblerBase, Estimator):
    """Assigns a vector index to each numeric column, then to each token by descending frequency.

    Replaces MLlib's ``CountVectorizer``, ``StringIndexer`` and ``VectorAssembler``. Those hold
    their vocabulary on one machine, whereas this stage keeps a large vocabulary distributed.
    """

    def _fit(self, dataset: DataFrame) -> SparseAssemblerModel:
        numeric = self.getOrDefault(self.numericCols)
        columns = [*numeric, *self.getOrDefault(self.tokenCols)]
        if len(set(columns)) < len(columns) or any(
            SEPARATOR in name for name in columns
        ):
            raise ValueError(
                f"input columns must be distinct and have no {SEPARATOR} in the name"
            )
        # Prefix tokens after exploding them to avoid a lambda, which has no Spark codegen support.
        token_df = create_small_df(dataset.sparkSession, [], "feature string")
        for column in self.getOrDefault(self.tokenCols):
            exploded = dataset.select(
                F.explode(F.array_distinct(_to_token_array(dataset, column)))
            )
            token_df = token_df.union(
                exploded.dropna().select(F.concat(F.lit(column + SEPARATOR), "col"))
            )
        vocab = Vocabulary.fit(
            token_df, F.col("feature"), self.getOrDefault(self.minCount)
        )

        numeric_rows = [(0, rank, name, None) for rank, name in enumerate(numeric)]
        features = create_small_df(
            dataset.sparkSession,
            numeric_rows,
            "kind int, rank long, feature string, n_rows long",
        ).union(vocab.counts.rows.select(F.lit(1), -F.col("n"), VALUE, "n"))
        entries = with_row_number(features, ["kind", "rank", "feature"]).select(
            (F.col("ordinal") - 1).cast("int").alias("position"), "feature", "n_rows"
        )
        dictionary = FeatureDictionary(
            Lookup.of(entries, ["feature"]), len(numeric) + vocab.size
        )
        return self._copyValues(SparseAssemblerModel(dictionary))


class SparseAssemblerModel(_AssemblerBase, Model):
    """Adds or overwrites the vector column, preserving all rows, including duplicates.

    A small dictionary is sent to the tasks, which build the vectors in one pass. A large one is
    looked up once per distinct token set, and input rows are not shuffled as long as those sets
    can be broadcast. That path reads the token columns twice, so they must be deterministic.

    Null numeric values become NaN. Null, rare and unseen tokens are ignored, and duplicates count
    once. ``dictionary`` maps indices to feature names, with each token's training row count in
    ``n_rows``.
    """

    def __init__(self, dictionary: FeatureDictionary | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.dictionary = dictionary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_cols = [
            F.col(name).cast("double") for name in self.getOrDefault(self.numericCols)
        ]
        is_small = 0 < self.dictionary.size <= MAX_COLUMNS.of(dataset.sparkSession)
        if is_small and self.dictionary.entries.fits_broadcast:
            return self._assemble_in_tasks(dataset, numeric_cols)
        return self._assemble_by_join(dataset, numeric_cols)

    def _assemble_in_tasks(
        self, dataset: DataFrame, numeric_cols: list[Column]
    ) -> DataFrame:
        positions = {column: {} for column in self.getOrDefault(self.tokenCols)}
        for entry in self.dictionary.entries.rows.collect():
            column, is_token, token = entry["feature"].partition(SEPARATOR)
            if is_token and column in positions:
                positions[column][token] = entry["position"]
        tokens = [
            (_to_token_array(dataset, column), vocab)
            for column, vocab in positions.items()
        ]
        vector = build_mllib_vector(numeric_cols, tokens, self.dictionary.size)
        passthrough = F.struct("*").dropFields(self.getOutputCol()).alias("others")
        vectors = dataset.select(passthrough, vector.alias("vector"))
        return vectors.select("others.*", F.col("vector").alias(self.getOutputCol()))

    def _assemble_by_join(
        self, dataset: DataFrame, numeric_cols: list[Column]
    ) -> DataFrame:
        dense = F.array(
            *(F.coalesce(column, F.lit(math.nan)) for column in numeric_cols)
        )
        df = dataset.select(
            F.struct("*").dropFields(self.getOutputCol()).alias("others"),
            F.sort_array(self._flags(dataset)).alias("flags"),
            dense.cast("array<double>").alias("numbers"),
        ).withColumn("digest", F.unhex(F.sha2(F.to_json("flags"), 256)))

        indices, values = dense_to_sparse(F.col("numbers"))
        positions = F.coalesce("positions", F.array())
        sparse = (
            self._positions(df)
            .attach(df.drop("flags"))
            .select(
                "others",
                F.concat(indices, positions).alias(INDICES),
                F.concat(values, F.array_repeat(F.lit(1.0), F.size(positions))).alias(
                    VALUES
                ),
            )
        )
        vectors = to_mllib_vectors(sparse, self.dictionary.size, "vector")
        return vectors.select("others.*", F.col("vector").alias(self.getOutputCol()))

    def _positions(self, df: DataFrame) -> Lookup:
        """Build a lookup of sorted ``positions`` per distinct ``flags``, keyed by ``digest``."""
        flag_sets = materialize(value_counts(df, "digest", "flags"))
        features = flag_sets.select("digest", F.explode("flags").alias("feature"))
        positions = F.sort_array(F.collect_list("position")).alias("positions")
        indexed = (
            self.dictionary.entries.attach(features).groupBy("digest").agg(positions)
        )
        return replace(
            Lookup.of(indexed, ["digest"]),
            hot_keys=HotKeys.of_counts(flag_sets, ["digest"]),
        )

    def save_state(self, spark: SparkSession, path: str) -> None:
        save_fitted(spark, self.dictionary, f"{path}/dictionary")

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.dictionary = load_fitted(spark, f"{path}/dictionary", FeatureDictionary)


def _to_token_array(dataset: DataFrame, column: str) -> Column:
    is_array = isinstance(dataset.schema[column].dataType, ArrayType)
    return (F.col(column) if is_array else F.array(column)).cast("array<string>")
