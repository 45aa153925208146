"""Read potentially malformed CSV with per-record validation.

Spark's CSV reader silently repairs bad quoting, and merges a line truncated inside a quoted field
with the lines that follow it. This module validates each record against RFC 4180 independently and
keeps its file name and line number, so a bad record can be quarantined without affecting others.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rentloom.functions.literals import array_literal
from rentloom.functions.numeric import finite_or_null
from rentloom.operators.lookup import Lookup
from rentloom.operators.ordered import (
    PRECEDING_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from rentloom.sources import files
from rentloom.sources.csv_files import null_if_marked, read_csv
from rentloom.sources.scratch import checkpoint, materialize

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Sort columns that restore source file order in the output of :func:`read_table`.
FILE_ORDER = ("_file_name", "_line_no")

_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")
_FILE_WIDTH_KEYS = ["file_name", "width"]

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_STARTS_INSIDE_QUOTES = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\z'
_QUOTED_SPAN = r'"[^"]*+"?'
_DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Lines inside a quoted field that match the header's field count are treated as separate records
# only if they have at least this many commas in total. Fewer could be a coincidence.
_MIN_RECORD_COMMAS = 4


def split_fields(line: Column, n_fields: int | None = None) -> Column:
    """Split a record into unquoted fields. Return null for bad quoting or a wrong field count."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(_is_record(line, n_fields), F.transform(raw_fields, _unquote))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces. Return null if invalid."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_NUMBER), text.cast("double")))


def parse_records(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse ``column`` into the schema's string and floating-point fields, and add a ``status``.

    The status is 'bad_shape' for bad quoting or a wrong field count, 'bad_number' if a numeric
    field is neither missing nor a finite decimal number, and otherwise 'ok'. All parsed fields are
    null unless the status is 'ok'.
    """
    line = F.col(column)
    split_df = df.withColumn(
        "_fields", F.transform(split_fields(line, len(schema)), null_if_marked)
    )

    typed_columns, parse_failures = {}, []
    for position, field in enumerate(schema):
        typed_columns[field.name] = text = F.get("_fields", position)
        if isinstance(field.dataType, NumericType):
            typed_columns[field.name] = parse_number(text).cast(field.dataType)
            parse_failures.append(text.isNotNull() & F.isnull(field.name))

    status = (
        F.when(F.isnull("_fields"), BAD_SHAPE)
        .when(reduce(operator.or_, parse_failures, F.lit(False)), BAD_NUMBER)
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    output_columns = [F.when(is_ok, F.col(name)).alias(name) for name in schema.names]
    validated_df = split_df.withColumns(typed_columns).withColumn("status", status)
    return validated_df.select(*df.columns, "status", *output_columns)


def read_lines(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder of CSV files as ``line_id``, ``file_name``, ``line_no`` and ``line``.

    File names are relative to ``folder``. A multiline record becomes one row with the number of
    its first line. A line that is valid against the schema on its own is never merged into another
    record. Without a schema, each file's header determines the expected field count. Large files
    are split across tasks.
    """
    # Spark returns the path as a URI, where a plus sign is literal and must not decode to a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    rel_path = F.regexp_extract(
        path, rf"(?s)\Q{files.get_absolute_path(spark, folder)}\E/(.*)", 1
    )
    lines_df = spark.read.text(folder, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.when(rel_path == "", path).otherwise(rel_path).alias("file_name"),
        F.col("_metadata.file_block_start"),
        _strip_carriage_return(F.col("value")).alias("line"),
        F.col("value").endswith("\r").alias("had_return"),
    )
    lines_df = lines_df.withColumn(
        "is_unbalanced", F.regexp_count("line", F.lit('"')) % 2 == 1
    )
    if schema is None:
        staged_df = materialize(lines_df.withColumn("status", F.lit(BAD_SHAPE)))
    else:
        staged_df = materialize(
            parse_records(lines_df, "line", schema).drop(*schema.names)
        )

    # Ids are consecutive within a file block, so one offset per block maps ids to line numbers.
    block_keys = ["file_name", "file_block_start"]
    running_window = Window.partitionBy("file_name").orderBy("file_block_start")
    unbalanced_id = F.when(F.col("is_unbalanced"), F.col("line_id"))
    blocks_df = staged_df.groupBy(*block_keys).agg(
        F.count("*"), F.max("line_id"), F.min(unbalanced_id), F.max(unbalanced_id)
    )
    blocks_df = blocks_df.toDF(*block_keys, "n", "last_id", "first", "last")
    blocks_df = blocks_df.withColumn(
        "offset", F.sum("n").over(running_window) - F.col("last_id")
    )
    # Multiline records can only occur from a file's first to its last line with unbalanced quotes.
    file_window = Window.partitionBy("file_name")
    offset = F.col("offset")
    first_line_no = F.min(F.col("first") + offset).over(file_window).alias("first")
    last_line_no = F.max(F.col("last") + offset).over(file_window).alias("last")
    offsets = Lookup.of(
        blocks_df.select(*block_keys, offset, first_line_no, last_line_no), block_keys
    )

    numbered_df = offsets.attach(staged_df).withColumn(
        "line_no", (F.col("line_id") + offset).cast("int")
    )
    if offsets.rows.filter(F.isnotnull("first")).isEmpty():
        return numbered_df.select(*_LINE_COLUMNS)
    is_standalone = (F.col("status") == OK) | F.isnull("first")
    is_standalone |= ~F.col("line_no").between(F.col("first"), F.col("last"))
    fragments_df = numbered_df.filter(~is_standalone).select(
        *_LINE_COLUMNS, "had_return", "is_unbalanced"
    )
    merged_df = _join_fragments(fragments_df, numbered_df, schema and len(schema))
    return (
        numbered_df.filter(is_standalone).select(*_LINE_COLUMNS).unionByName(merged_df)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with identical headers as string columns, followed by ``FILE_ORDER``.

    Large files are split across tasks, and a malformed record fails the job. Missing-value markers
    become null in the columns declared in ``schema``. Its numeric columns also help distinguish
    standalone records from lines inside a quoted field.
    """
    names = read_csv(spark, path, multi_line=False).columns
    numeric_columns = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }
    dtypes = (
        DoubleType() if name in numeric_columns else StringType() for name in names
    )
    file_schema = StructType(
        [StructField(f"_field_{i}", dtype) for i, dtype in enumerate(dtypes)]
    )

    fields = split_fields(F.col("line"), len(names))
    is_header = F.col("line_no") == 1
    error_message = F.format_string(
        "%s is malformed in line %d", "file_name", "line_no"
    )
    header_check = F.when(
        is_header, fields == array_literal(names, "string")
    ).otherwise(True)
    validated_fields = F.coalesce(
        F.when(header_check, fields), F.raise_error(error_message)
    )
    record = F.explode(F.filter(F.array(validated_fields), lambda _: ~is_header)).alias(
        "fields"
    )
    lines_df = read_lines(spark, path, file_schema).filter(F.col("line") != "")

    def get_field(index: int) -> Column:
        text = F.get("fields", index)
        return null_if_marked(text) if names[index] in schema.names else text

    records_df = lines_df.select("file_name", "line_no", record)
    return records_df.select(
        *map(get_field, range(len(names))), "file_name", "line_no"
    ).toDF(*names, *FILE_ORDER)


def _join_fragments(
    fragments_df: DataFrame, lines_df: DataFrame, n_fields: int | None
) -> DataFrame:
    """Merge consecutive lines that form a multiline record, leaving other lines unchanged."""
    line, line_no, is_unbalanced = map(F.col, ("line", "line_no", "is_unbalanced"))
    closes_quote = line.rlike(_STARTS_INSIDE_QUOTES)
    quote_state = F.struct(line_no, line.rlike(_ENDS_INSIDE_QUOTES).alias("opens"))
    previous_state = RunningAggregate.maximum(
        F.when(is_unbalanced, quote_state), PRECEDING_FRAME
    )
    is_continuation = F.col("previous.opens") & (closes_quote | ~is_unbalanced)
    spans_df = checkpoint(
        with_running_aggregates(
            fragments_df, ["file_name"], ["line_no"], previous=previous_state
        )
        .withColumn(
            "start",
            F.when(is_continuation, F.col("previous.line_no")).otherwise(line_no),
        )
        .drop("previous")
    )

    # Collect a span of lines only if it is contiguous, closed and has the expected field count.
    span_keys = ["file_name", "start"]
    is_closed = (
        F.max(F.when(closes_quote, line_no)) == F.col("start") + F.count("*") - 1
    )
    quoted_line = F.when(line_no == F.col("start"), line).otherwise(
        F.concat(F.lit('"'), line)
    )
    n_commas = F.regexp_count(
        F.regexp_replace(quoted_line, _QUOTED_SPAN, ""), F.lit(",")
    )
    closed_df = spans_df.groupBy(*span_keys).agg(
        is_closed, F.sum(n_commas) + 1, F.count("*") - 2
    )
    closed_df = closed_df.toDF(*span_keys, "is_closed", "width", "n_inner").filter(
        "is_closed AND n_inner >= 0"
    )
    if n_fields is None:
        closed_df = _filter_by_header_width(checkpoint(closed_df), spans_df, lines_df)
    else:
        closed_df = closed_df.filter(F.col("width") == n_fields)
    raw_line = F.when(F.col("had_return"), F.concat(line, F.lit("\r"))).otherwise(line)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(line_no, raw_line.alias("line")))
    )["line"]
    record_text = _strip_carriage_return(F.array_join(sorted_lines, "\n"))
    records_df = checkpoint(
        spans_df.join(closed_df, span_keys, "left_semi")
        .groupBy(*span_keys)
        .agg(F.min("line_id").alias("line_id"), record_text.alias("line"))
        .filter(_is_record(line, n_fields))
    )
    unmatched_df = spans_df.join(records_df, span_keys, "left_anti").select(
        *_LINE_COLUMNS
    )
    return unmatched_df.unionByName(records_df.withColumnRenamed("start", "line_no"))


def _filter_by_header_width(
    closed_df: DataFrame, spans_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Keep closed spans that match their file header's field count, excluding false matches.

    A truncated line and a later stray quote can produce the expected field count by coincidence.
    In that case, most of the lines between them are standalone records with that field count.
    """
    width = F.when(
        F.col("line") != "", F.array_size(split_fields(F.col("line")))
    ).alias("width")
    single_line_df = lines_df.select(
        "file_name", F.col("line_no").alias("start"), width
    ).dropna()
    multiline_df = closed_df.filter("n_inner < width").select(*single_line_df.columns)
    header_candidates = single_line_df.union(multiline_df).groupBy("file_name")
    matched_df = closed_df.join(
        header_candidates.agg(F.min_by("width", "start").alias("width")),
        _FILE_WIDTH_KEYS,
    )
    width_counts_df = spans_df.groupBy("file_name", "start", width).agg(
        F.count("*").alias("n_alike")
    )
    is_false_match = F.expr(
        f"2 * n_alike > n_inner AND n_alike * (width - 1) >= {_MIN_RECORD_COMMAS}"
    )
    return (
        matched_df.join(width_counts_df, [*_FILE_WIDTH_KEYS, "start"], "left")
        .fillna(0)
        .filter(~is_false_match)
    )


def _is_record(line: Column, n_fields: int | None) -> Column:
    quantifier = "*" if n_fields is None else f"{{{n_fields - 1}}}"
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
