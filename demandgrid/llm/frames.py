"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.sources.storage import materialize

DIGEST_BYTES = 16


def to_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(to_column(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. A 64-bit hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES))


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Hash the ID and text into a key that identifies a document even if IDs are null or reused."""
    return digest(F.concat(sanitize_text(doc_id), F.lit(":"), sanitize_text(text)))


def nest_input(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_input(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse :func:`nest_input` and add ``result_cols``, replacing columns with the same name."""
    input_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in input_names],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint and clean up its shuffle files."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def to_sortable_bytes(number: Column) -> Column:
    """Encode a 64-bit integer as eight bytes that preserve its sort order."""
    unsigned = number.cast("long").bitwiseXOR(F.lit(-(2**63)))
    return F.unhex(F.lpad(F.hex(unsigned), 16, "0"))


def search_sorted(key: Column, boundaries: Sequence[bytes]) -> Column:
    """Count the sorted, fixed-width ``boundaries`` that are <= ``key``; return 0 for a null key.

    Uses binary search over a single literal, so the plan stays small for any number of boundaries.
    """
    if not boundaries:
        return F.lit(0)
    count = len(boundaries)
    width = len(boundaries[0])
    packed = F.lit(b"".join(boundaries))

    def advance_search(acc: Column, step: Column) -> Column:
        rank = acc["rank"] + step
        can_advance = (rank <= count) & (
            F.substring(packed, (rank - 1) * width + 1, width) <= acc.key
        )
        return F.when(can_advance, acc.withField("rank", rank)).otherwise(acc)

    # Pass the key in the accumulator. Spark 4.1 can miss a column captured by a lambda
    # and then infer a filter on the wrong side of a join.
    initial_state = F.struct(F.lit(0).alias("rank"), key.alias("key"))
    steps = [1 << bit for bit in reversed(range(count.bit_length()))]
    return F.aggregate(F.lit(steps), initial_state, advance_search)["rank"]
