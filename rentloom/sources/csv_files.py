"""Read and write well-formed CSV: UTF-8, with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Strings that represent a missing value in delivered files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# By default Spark escapes quotes with a backslash, drops a NUL that precedes a quote, and trims
# values on write.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, header: bool = True, file_bytes: int | None = None
) -> None:
    """Write a folder of CSV files, overwriting existing output.

    ``file_bytes`` sets a target file size. An extra pass computes the average row size, which is
    used to derive ``maxRecordsPerFile``.
    """
    writer = df.write.options(**_DIALECT)
    if file_bytes is not None:
        avg_row_bytes = (
            df.agg(F.avg(F.octet_length(F.concat_ws("", "*")))).first()[0] or 0
        )
        rows_per_file = int(file_bytes / (avg_row_bytes + len(df.columns)))
        writer = writer.option("maxRecordsPerFile", max(rows_per_file, 1))
    writer.csv(path, mode="overwrite", header=header)


def write_sorted_csv(
    df: DataFrame,
    sort_column: str,
    columns: Sequence[str],
    path: str,
    header: bool = True,
) -> None:
    """Write CSV files that are globally sorted by ``sort_column`` when read in file name order.

    Sorting scans ``df`` twice, so checkpoint it first if it is expensive to compute.
    """
    write_csv(df.orderBy(sort_column).select(*columns), path, header)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV with a header row, failing on any malformed record.

    Without a schema all columns are strings, unless ``infer_types`` enables schema inference, which
    takes an extra pass. Files are not splittable in multiline mode, so disable ``multi_line`` when
    values cannot contain line breaks.
    """
    reader = spark.read.options(**_DIALECT, multiLine=multi_line, enforceSchema=False)
    return reader.csv(
        path, schema=schema, header=True, mode="FAILFAST", inferSchema=infer_types
    )


def null_if_marked(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_MARKERS), text)
