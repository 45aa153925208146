"""DuckDB reference queries for :mod:`rentloom.plans.deliveries`."""

from rentloom.plans.shared_sql import ADVERT_COLUMNS, ALL_LISTINGS_CTES

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_COLUMNS = f"y, w, {ADVERT_COLUMNS}".replace(",", "").split()
_NUMERIC_COLUMNS = ("y", "w", "square_meters", "condominium_fees")

# Defines ``checked``: every delivered line with its parsed fields and validation status.
VALIDATED_LINES_CTES = rf"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{12}}') THEN [
        if(v IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, v)
        FOR v IN [if(starts_with(f, '"'), replace(regexp_extract(f, '(?s)"(.*)"', 1), '""', '"'), f)
                  FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)]] END AS fields
    FROM delivery_lines),
checked AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line = '' THEN 'skipped'
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN list_bool_and([
            v IS NULL OR (regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND coalesce(isfinite(try_cast(v AS DOUBLE)), false))
            FOR v IN list_select(fields, [1, 2, 3, 12])]) THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM split_lines)"""

_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', fields[{pos}], NULL)::{'DOUBLE' if name in _NUMERIC_COLUMNS else 'TEXT'} AS {name}"
    for pos, name in enumerate(_COLUMNS, start=1)
)
INGESTED_LINES = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, file_name, status, {_TYPED_FIELDS} FROM checked WHERE status <> 'skipped'"""

_EMPTY_TEXT_AS_NULL = ", ".join(
    name if name in _NUMERIC_COLUMNS else f"nullif({name}, '') AS {name}"
    for name in _COLUMNS
)
EXPORTED_LISTINGS = f"WITH {ALL_LISTINGS_CTES} SELECT split, listing_id, {_EMPTY_TEXT_AS_NULL} FROM listings"
