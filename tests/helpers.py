"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rentloom.limits import Limit
from rentloom.sources.tables import SCHEMAS, create_small_df


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table as Parquet. Omitted tables are empty, and missing fields are null."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def numbered(*listings: Mapping) -> list[dict]:
    return [{"listing_id": i, **listing} for i, listing in enumerate(listings, start=1)]


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return _sorted_rows(df.toArrow(), sort_columns)


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value in a Spark task, avoiding constant folding."""
    df = create_small_df(
        spark, list(enumerate(values)), f"at int, value {data_type}"
    ).repartition(2)
    result_df = df.select("at", column_fn(df["value"]).alias("result"))
    return [row["result"] for row in collect_rows(result_df, "at")]


def read_csv_lines(output_dir: Path) -> list[list[str]]:
    """Return the lines of each Spark part file in a directory, ordered by file name."""
    return [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[Limit | str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    values = {getattr(key, "setting", key): str(value) for key, value in values.items()}
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within a float tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return _sorted_rows(table, [field.name for field in sort_fields])

    for got, wanted in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        mismatched_columns = [
            name for name in got if not _values_match(got[name], wanted[name])
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{got}\n{wanted}"


def _get_column_types(table: pa.Table) -> list[pa.DataType]:
    """Return column types, ignoring list element nullability because SQL cannot declare it."""
    return [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]


def _sorted_rows(table: pa.Table, sort_columns: Sequence[str]) -> list[dict]:
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[name]) for name in sort_columns],
    )


def _sort_key(value):
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
