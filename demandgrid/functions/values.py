"""Helpers for null handling, categorical encoding and deterministic random values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null in a double column so that aggregates skip it."""
    return F.nanvl(column, F.lit(None).cast("double"))


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def encode_category(column: Column, categories: Sequence[str]) -> Column:
    """Encode each value as its index in ``categories``, or ``len(categories)`` if not found."""
    code = F.when(column == categories[0], 0)
    for index, category in enumerate(categories[1:], start=1):
        code = code.when(column == category, index)
    return code.otherwise(len(categories))


def to_sql_literal(number: int | float) -> str:
    """Format a finite number as an exact SQL literal of type bigint or double."""
    return f"{number!r}{'D' if isinstance(number, float) else 'L'}"


def is_one_of(column: str, values: Sequence[str]) -> Column:
    """Build ``isin`` for a long list of plain strings without making one JVM call per value."""
    return F.expr(f"`{column}` IN ({', '.join(map(repr, values))})")


def round_for_comparison(value: Column) -> Column:
    """Round a sum or mean to nine decimals so that summation order does not affect comparisons."""
    # Use arithmetic because the built-in round converts every value to a decimal.
    scaled = value * 1e9 + 0.5
    return (scaled - scaled % 1) / 1e9


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to the position of nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by seed and key, regardless of partitioning."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)
