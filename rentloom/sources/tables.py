"""Load job input tables from a data folder and write output tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, DoubleType, StructType

from rentloom import schema
from rentloom.functions.numeric import finite_or_null
from rentloom.operators.ordered import with_row_number
from rentloom.sources import files
from rentloom.sources.csv_records import FILE_ORDER, read_table
from rentloom.sources.scratch import materialize

TRAIN, TEST = "train", "test"

# Composite key that identifies a row in the union of train and test.
LISTING_KEY = ("split", "listing_id")

SCHEMAS = {
    "train_raw": schema.TRAIN_SCHEMA,
    "test_raw": schema.TEST_SCHEMA,
    "listing_feed": schema.FEED_SCHEMA,
    "delivery_lines": schema.DELIVERY_LINES_SCHEMA,
    "gazetteer": schema.GAZETTEER_SCHEMA,
    "saved_model": schema.TREES_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its schema."""


class Tables:
    """Lazily loads each table from ``<name>.parquet``, falling back to ``<name>.csv``.

    A DataFrame passed as a keyword argument overrides the stored table of the same name.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.given = {
            name: conform_to_schema(df, name) for name, df in overrides.items()
        }
        self._frames = dict(self.given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    @property
    def train(self) -> DataFrame:
        return self["train_raw"]

    @property
    def test(self) -> DataFrame:
        return self["test_raw"]

    @property
    def listings(self) -> DataFrame:
        """The union of train and test listings, tagged by ``split``. Test rows have a null rent."""
        return union_splits(self.train, self.test)

    def narrowed(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by DataFrames derived from them."""
        tables = Tables(self.spark, self.data_dir)
        tables.given, tables._frames = self.given | overrides, self._frames | overrides
        return tables

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint for detecting changes to a table.

        Changes to a DataFrame override cannot be detected, so it gets a new value on every call.
        """
        if name in self.given:
            return uuid.uuid4().hex
        return files.fingerprint(self.spark, self._path(name))

    def _read(self, name: str) -> DataFrame:
        path = self._path(name)
        if path.endswith(".csv"):
            return _read_csv_table(self.spark, path, name)
        return conform_to_schema(self.spark.read.parquet(path), name)

    def _path(self, name: str) -> str:
        parquet_path, csv_path = (
            f"{self.data_dir}/{name}.{ext}" for ext in ("parquet", "csv")
        )
        for path in (parquet_path, csv_path):
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"neither {parquet_path} nor {csv_path} exists")


# A job's input: a data folder path or an existing Tables instance.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, str(source))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    df_schema = StructType.fromDDL(ddl)
    records = [dict(zip(df_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by name with a leading ``split`` column. Missing columns become null."""
    return train_df.select(F.lit(TRAIN).alias("split"), "*").unionByName(
        test_df.select(F.lit(TEST).alias("split"), "*"), allowMissingColumns=True
    )


def is_train() -> Column:
    return F.col("split") == TRAIN


def count_per_split(df: DataFrame, *keys: str) -> DataFrame:
    """Count each group's train and test rows as ``n_train`` and ``n_test``."""
    return df.groupBy(*keys).agg(
        F.count_if(is_train()).alias("n_train"), F.count_if(~is_train()).alias("n_test")
    )


def conform_to_schema(
    df: DataFrame, name: str, target_schema: StructType | None = None
) -> DataFrame:
    """Check for required columns, cast to the schema and replace non-finite numbers with null."""
    target_schema = target_schema or SCHEMAS[name]
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [
        column for column in target_schema.names if column not in actual_types
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{name} lacks the required columns: {', '.join(missing_columns)}"
        )

    casts = {}
    for field in target_schema:
        if field.dataType == DoubleType():
            casts[field.name] = finite_or_null(F.col(field.name).cast("double"))
        elif (
            isinstance(field.dataType, AtomicType)
            and field.dataType != actual_types[field.name]
        ):
            casts[field.name] = F.col(field.name).cast(field.dataType)
    return df.withColumns(casts)


def _read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Parse a CSV table once into Parquet. Listings without ids are numbered in file order."""
    df = read_table(spark, path, SCHEMAS[name])
    columns = df.drop(*FILE_ORDER).columns
    if SCHEMAS[name][0] == schema.LISTING_ID and "listing_id" not in columns:
        df, columns = with_row_number(df, FILE_ORDER, name="listing_id"), [
            "listing_id",
            *columns,
        ]
    return materialize(
        conform_to_schema(df.select(*(f"`{column}`" for column in columns)), name)
    )
