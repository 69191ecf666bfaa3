"""Column expressions for strict CSV parsing.

Spark's built-in CSV parser repairs stray quotes and supports only one null marker. Input files
need strict validation instead, so that malformed lines are quarantined, not silently repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from demandgrid.functions.values import is_one_of

# Values treated as null when they match an entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear in time and avoid stack growth on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.0)? *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the line is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(column: str) -> Column:
    """Replace ``NULL_MARKERS`` values in the named column with null."""
    return F.when(~is_one_of(column, NULL_MARKERS), F.col(column))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse text as a finite number of type ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, DoubleType):
        number = F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast(data_type)
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
