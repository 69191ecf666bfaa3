"""DuckDB reference queries for the CSV ingestion jobs."""

from demandgrid.functions.csv_text import NULL_MARKERS
from demandgrid.schema import CSV_COLUMN_NAMES, INPUT_COLUMNS, TABLE_SCHEMAS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_NUMBER_PATTERNS = {
    "bigint": r" *[+-]?[0-9]+(\.0)? *",
    "int": r" *[+-]?[0-9]+(\.0)? *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def _cast_field(column: str, dtype: str) -> str:
    if dtype == "string":
        return f"{column}_text"
    cast_expr = f"TRY_CAST(trim({column}_text) AS {dtype})"
    return f"""CASE WHEN regexp_full_match({column}_text, '{_NUMBER_PATTERNS[dtype]}')
                     AND isfinite({cast_expr}) THEN {cast_expr} END"""


def validate_csv_lines(
    lines_table: str,
    target_table: str,
    required_columns: tuple[str, ...],
    not_null_check: str,
) -> str:
    """Build a subquery that parses CSV lines into typed columns with ``header_ok`` and ``accepted`` flags."""
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in TABLE_SCHEMAS[target_table]
    }
    text_exprs = ", ".join(
        f"[f FOR f IN [fields[list_position(names, '{CSV_COLUMN_NAMES[column]}')]]"
        f" IF f NOT IN {NULL_MARKERS}][1] AS {column}_text"
        for column in dtypes
    )
    cast_exprs = ", ".join(
        f"{_cast_field(column, dtype)} AS {column}" for column, dtype in dtypes.items()
    )
    cast_check = " AND ".join(
        f"({name}_text IS NULL) = ({name} IS NULL)" for name in dtypes
    )
    return f"""(
        WITH split AS (
            SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
                CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
            ] END AS fields
            FROM {lines_table}
        ), headed AS (
            SELECT *, line_no = first_value(line_no) OVER file AS is_header,
                   coalesce(first_value(fields) OVER file, []) AS names
            FROM split WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
        )
        SELECT *, list_has_all(names, {[CSV_COLUMN_NAMES[column] for column in required_columns]}) AS header_ok,
               NOT is_header AND line_text <> '' AS is_record,
               coalesce(is_record AND header_ok AND len(fields) = len(names)
                        AND {cast_check} AND {not_null_check}, false) AS accepted
        FROM (SELECT *, {cast_exprs} FROM (SELECT *, {text_exprs} FROM headed))
    )"""


LABELLED_LINES = validate_csv_lines(
    "labelled_csv_lines",
    "observations",
    ("obs_id", *INPUT_COLUMNS, "demand"),
    "obs_id IS NOT NULL AND day_no IS NOT NULL AND demand IS NOT NULL",
)

_SCORING_LINES = validate_csv_lines(
    "scoring_csv_lines",
    "scoring_rows",
    INPUT_COLUMNS,
    "day_no IS NOT NULL AND (row_id IS NOT NULL OR NOT list_contains(names, 'Index'))",
)

INGEST_LABELLED_CSV = f"""
SELECT file_id, line_no, obs_id, {", ".join(INPUT_COLUMNS)}, demand FROM {LABELLED_LINES} WHERE accepted
"""

INGEST_SCORING_CSV = f"""
SELECT file_id, line_no,
       coalesce(row_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) AS row_id,
       {", ".join(INPUT_COLUMNS)}
FROM {_SCORING_LINES} WHERE is_record QUALIFY accepted
"""
