"""Features as sparse vectors, whose positions are named by a table rather than by columns.

Neither a plan nor the machine that submits it has to hold the whole dictionary, so the number of
features is limited only by the 32 bits of a position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rentloom.limits import MAX_COLUMNS
from rentloom.models.columns import column_name, feature_names
from rentloom.models.ensemble import Ensemble
from rentloom.models.trees import NO_FEATURE, iter_dense_slices, build_predictor
from rentloom.operators.lookup import Lookup
from rentloom.operators.sizing import checkpoint_and_measure
from rentloom.sources.tables import create_small_df

# A row's positions whose value is not 0, ascending, and those values. NaN stands for missing.
INDICES = "feature_indices"
VALUES = "feature_values"

_DICTIONARY_SCHEMA = "position int, feature string"


@dataclass(frozen=True)
class FeatureDictionary:
    """A stored table that gives each ``position`` from 0 the name of its ``feature``."""

    entries: Lookup
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> FeatureDictionary:
        stored = checkpoint_and_measure(
            table.select(F.col("position").cast("int"), "feature")
        )
        return cls(Lookup(stored.rows, ("feature",), stored.n_bytes), stored.n_rows)

    def positions_of(self, features: Sequence[str]) -> list[int]:
        """The positions of a model's features, with ``NO_FEATURE`` for those that are absent."""
        found = self._fetch("feature", features, "position")
        return [found.get(feature, NO_FEATURE) for feature in features]

    def names_at(self, positions: Iterable[int]) -> dict[int, str]:
        return self._fetch("position", positions, "feature")

    def _fetch(self, key: str, wanted: Iterable, value: str) -> dict:
        rows = self.entries.rows
        keys = create_small_df(
            rows.sparkSession, list(zip(wanted)), rows.select(key).schema.toDDL()
        )
        return dict(rows.join(F.broadcast(keys), key).select(key, value).collect())


@dataclass(frozen=True)
class FeatureVectors:
    """Rows with ``INDICES`` and ``VALUES`` among their columns, and what the positions mean."""

    rows: DataFrame
    dictionary: FeatureDictionary

    @classmethod
    def of_columns(cls, wide: DataFrame) -> FeatureVectors:
        """The features of a wide table, in the order of its columns."""
        names = feature_names(wide)
        entries = create_small_df(
            wide.sparkSession, list(enumerate(names)), _DICTIONARY_SCHEMA
        )
        others = wide.drop(*map(column_name, names)).columns
        numbers = [F.col(f"`{column_name(name)}`") for name in names]
        rows = _assemble_sparse_rows(wide, others, numbers, [], len(names))
        return cls(rows, FeatureDictionary.of(entries))

    @classmethod
    def assemble(
        cls,
        table: DataFrame,
        row_key: Sequence[str],
        keep: Sequence[str],
        numeric: Sequence[str],
        flags: Column,
        dictionary: FeatureDictionary,
        keys_are_unique: bool = False,
    ) -> FeatureVectors:
        """Put the ``numeric`` columns first, then a 1 for each feature that ``flags`` names.

        The names are joined with the dictionary one by one, and unknown ones are ignored. They are
        regrouped by ``row_key``, which must tell the rows apart. The rest of a row rides along with
        its first name, so the table is read and shuffled once.

        If the keys are known to be unique, a small dictionary travels with the tasks instead, and
        no row is shuffled.
        """
        is_small = dictionary.size <= MAX_COLUMNS.of(table.sparkSession)
        if keys_are_unique and is_small and dictionary.entries.fits_broadcast:
            known = dict(
                dictionary.entries.rows.select("feature", "position").collect()
            )
            parts = list(map(F.col, numeric)), [(flags, known)], dictionary.size
            return cls(
                _assemble_sparse_rows(table, [*row_key, *keep], *parts), dictionary
            )

        dense = _null_to_nan(F.array(*numeric).cast("array<double>")).alias(VALUES)
        named = table.select(
            *row_key, F.struct(*keep, dense).alias("rest"), flags.alias("flags")
        )
        named = named.select(
            *row_key, "rest", F.posexplode_outer("flags").alias("nth", "feature")
        )
        named = named.withColumn(
            "rest", F.when(F.zeroifnull("nth") == 0, F.col("rest"))
        )
        regrouped = (
            dictionary.entries.attach(named)
            .groupBy(*row_key)
            .agg(
                F.first("rest", True).alias("rest"),
                F.collect_set("position").alias("flags"),
            )
        )
        indices, values = dense_to_sparse(F.col("rest")[VALUES])
        rows = regrouped.select(
            *row_key,
            *(F.col("rest")[name].alias(name) for name in keep),
            F.concat(indices, F.sort_array("flags")).alias(INDICES),
            F.concat(values, F.array_repeat(F.lit(1.0), F.size("flags"))).alias(VALUES),
        )
        return cls(rows, dictionary)

    def cut_to(self, size: int) -> FeatureVectors:
        """Only the first ``size`` positions."""
        kept = F.filter(INDICES, lambda position: position < size)
        rows = self.rows.withColumns(
            {INDICES: kept, VALUES: F.slice(VALUES, 1, F.size(kept))}
        )
        entries = self.dictionary.entries
        entries = replace(entries, rows=entries.rows.filter(F.col("position") < size))
        return FeatureVectors(
            rows, FeatureDictionary(entries, min(size, self.dictionary.size))
        )

    def for_mllib(self, name: str = "features") -> DataFrame:
        """The rows with one column of MLlib's sparse vectors in place of the two arrays."""
        return to_mllib_vectors(self.rows, self.dictionary.size, name)

    def score(self, model: Ensemble) -> Column:
        """Each row's raw score. Features are matched by name, and an absent one is 0."""
        positions = self.dictionary.positions_of(model.features)
        predict = build_predictor(model.trees)

        @F.arrow_udf("double")
        def raw_score(indices: pa.Array, values: pa.Array) -> pa.Array:
            scores = np.zeros(len(indices))
            for rows, columns in iter_dense_slices(indices, values, positions):
                for output in predict(columns):
                    scores[rows] += output
            return pa.array(scores)

        return raw_score(INDICES, VALUES)


def dense_to_sparse(dense: Column, first_position: int = 0) -> tuple[Column, Column]:
    """An array of numbers as ``INDICES`` and ``VALUES``."""
    positions = F.transform(
        dense, lambda value, at: F.when(value != 0, at + first_position)
    )
    values = F.filter(dense, lambda value: value != 0)
    return F.array_compact(positions).alias(INDICES), values.alias(VALUES)


def to_mllib_vectors(rows: DataFrame, size: int, name: str) -> DataFrame:
    """No cast leads from a vector's fields to the vector, but in Arrow the two are the same."""
    fields = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.col(INDICES).alias("indices"),
        F.col(VALUES).alias("values"),
    )
    others = rows.drop(INDICES, VALUES)
    schema = StructType([*others.schema, StructField(name, VectorUDT())])
    return rows.select(*others.columns, fields.alias(name)).mapInArrow(
        lambda same: same, schema
    )


def build_mllib_vector(
    numbers: Sequence[Column],
    tokens: Sequence[tuple[Column, Mapping[str, int]]],
    size: int,
) -> Column:
    """A sparse vector of the numbers, with NaN for null, and a 1 for each token that is known.

    Every array of tokens comes with the positions of its known ones, which travel with the tasks.
    """
    n_numbers = len(numbers)
    lookups = [
        (list(known), np.array(list(known.values()), int)) for _, known in tokens
    ]

    @F.arrow_udf(VectorUDT())
    def assembled(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        dense = np.empty((n_rows, n_numbers))
        for at, column in enumerate(columns[:n_numbers]):
            dense[:, at] = column.to_numpy(zero_copy_only=False)
        owners, positions = np.nonzero(dense)
        cells = [owners * size + positions]
        values = [dense[owners, positions]]
        for lists, (names, positions) in zip(columns[n_numbers:], lookups):
            held = lists.flatten()
            found = (
                pc.index_in(held, pa.array(names, held.type)).fill_null(-1).to_numpy()
            )
            owners = np.repeat(np.arange(n_rows), lists.value_lengths().fill_null(0))[
                found >= 0
            ]
            cells.append(owners * size + positions[found[found >= 0]])
            values.append(np.ones(len(owners)))

        cells, first = np.unique(np.concatenate(cells), return_index=True)
        offsets = np.searchsorted(cells, np.arange(n_rows + 1) * size).astype(np.int32)
        fields = {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, size, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, (cells % size).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, np.concatenate(values)[first]),
        }
        return pa.record_batch(fields).to_struct_array()

    return assembled(*numbers, *(lists for lists, _ in tokens))


def _assemble_sparse_rows(
    table: DataFrame,
    keep: Sequence[str],
    numbers: Sequence[Column],
    tokens: Sequence[tuple[Column, Mapping[str, int]]],
    size: int,
) -> DataFrame:
    """The ``keep`` columns, then :func:`mllib_vector_of` as ``INDICES`` and ``VALUES``."""
    # A batch without any column has no length, and a 0 is not stored.
    doubles = [number.cast("double") for number in numbers] or [F.lit(0.0)]
    vector = F.unwrap_udt(build_mllib_vector(doubles, tokens, size))
    return table.select(
        *keep, vector["indices"].alias(INDICES), vector["values"].alias(VALUES)
    )


def _null_to_nan(values: Column) -> Column:
    return F.transform(values, lambda value: F.coalesce(value, F.lit(float("nan"))))
