"""Read CSV files without a schema, inferring each file's column types from its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.lookup import Lookup
from rentloom.operators.sizing import ensure_parallelism
from rentloom.sources.csv_files import null_if_marked
from rentloom.sources.csv_records import parse_number, split_fields, read_lines
from rentloom.sources.scratch import materialize, resolve_output_folder
from rentloom.sources.tables import Source, open_tables, write_table

DATA_TYPES = ("bigint", "double", "string")

_COLUMN_KEY = ["file_name", "ordinal"]


def infer_csv_types(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the inferred column types and statistics of each file in ``delivery_lines``."""
    lines = ensure_parallelism(open_tables(spark, data)["delivery_lines"], "line_id")
    return infer_from_lines(
        lines, resolve_output_folder(spark, output_dir, "infer_csv_types")
    )


def infer_from_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Run :func:`infer_from_lines` on a folder of CSV files with headers and arbitrary columns."""
    return infer_from_lines(read_lines(spark, csv_dir), output_dir)


def infer_from_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write each file's inferred ``columns`` and typed ``records``, and return ``columns``.

    A file's first valid line is its header, and its records are the other lines with the same field
    count. A column is 'string' if it has non-numeric text or no records, 'bigint' if every value is
    a non-null integer, and 'double' otherwise. Use :func:`read_typed_records` to read a file back.
    """
    line = F.col("line")
    parsed = materialize(
        lines.withColumn("fields", F.when(line != "", split_fields(line)))
    )
    parsed = parsed.filter(F.isnotnull("fields"))
    first_line = F.min(
        F.struct("line_no", "line_id", "line", F.size("fields").alias("width"))
    )
    header_rows = parsed.groupBy("file_name").agg(
        first_line.line.alias("header"), first_line.width.alias("width")
    )
    headers = Lookup.of(header_rows, ["file_name"])
    records = (
        headers.attach(parsed)
        .filter((F.size("fields") == F.col("width")) & (line != F.col("header")))
        .select(
            "file_name",
            "line_no",
            F.transform("fields", null_if_marked).alias("fields"),
        )
    )
    columns = write_table(
        _infer_column_types(headers.rows, records), f"{output_dir}/columns"
    )

    type_number = F.array_position(F.array(*map(F.lit, DATA_TYPES)), F.col("data_type"))
    ordered_types = F.sort_array(
        F.collect_list(F.struct("ordinal", type_number.alias("number")))
    )
    types = Lookup.of(
        columns.groupBy("file_name").agg(ordered_types.number.alias("types")),
        _COLUMN_KEY[:1],
    )
    cells = F.zip_with("fields", "types", _cast_cell).alias("cells")
    typed_records = types.attach(records).select("file_name", "line_no", cells)
    write_table(typed_records, f"{output_dir}/records")
    return columns


def read_typed_records(
    spark: SparkSession, output_dir: str, file_name: str
) -> DataFrame:
    """Read one file's records, using the column names in its header and the inferred types."""
    columns, records = (
        spark.read.parquet(f"{output_dir}/{table}").filter(
            F.col("file_name") == file_name
        )
        for table in ("columns", "records")
    )
    schema = sorted(columns.select("ordinal", "data_type", "column_name").collect())
    return records.select(
        *(F.get("cells", pos - 1)[dtype].alias(name) for pos, dtype, name in schema)
    )


def _infer_column_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    def explode_with_ordinal(df: DataFrame, values: Column, name: str) -> DataFrame:
        exploded = df.select("file_name", F.posexplode(values).alias("ordinal", name))
        return exploded.withColumn("ordinal", F.col("ordinal") + 1)

    text, number = F.col("text"), F.col("number")
    column_stats = (
        explode_with_ordinal(records, F.col("fields"), "text")
        .withColumn("number", parse_number(text))
        .groupBy(_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(text.isNull()).alias("n_missing"),
            (F.count(text) - F.count(number)).alias("n_text"),
            F.count(F.when(number.isNotNull(), text.try_cast("bigint"))).alias(
                "n_whole"
            ),
            F.min(number).alias("minimum"),
            F.max(number).alias("maximum"),
        )
    )
    is_numeric = (F.col("n_text") == 0) & (F.col("n_rows") > 0)
    numeric_type = F.when(F.col("n_whole") == F.col("n_rows"), "bigint").otherwise(
        "double"
    )
    count_cols = ["n_rows", "n_missing", "n_text"]
    return (
        explode_with_ordinal(headers, split_fields(F.col("header")), "column_name")
        .join(column_stats, _COLUMN_KEY, "left")
        .fillna(0, count_cols)
        .select(
            *_COLUMN_KEY,
            "column_name",
            F.when(is_numeric, numeric_type).otherwise("string").alias("data_type"),
            *count_cols,
            *(
                F.when(is_numeric, F.col(name)).alias(name)
                for name in ("minimum", "maximum")
            ),
        )
    )


def _cast_cell(text: Column, type_number: Column) -> Column:
    """Cast a cell to a struct with one field per type, populating only the inferred type's field."""
    fields = (
        F.when(type_number == number, text.cast(data_type)).alias(data_type)
        for number, data_type in enumerate(DATA_TYPES, start=1)
    )
    return F.struct(*fields)
