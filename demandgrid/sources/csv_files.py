"""CSV ingestion: each record is either parsed into typed columns or quarantined with a reason.

Each file has its own header, so columns may come in any order. Files are read as a DataFrame of
lines (``file_id``, ``line_no``, ``line_text``), so a large file can be split across many tasks.
"""

import logging
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from demandgrid.functions import csv_text
from demandgrid.operators.ranking import with_input_order_index, with_row_number
from demandgrid.operators.skew import lookup_join
from demandgrid.schema import CSV_COLUMN_NAMES, TABLE_SCHEMAS
from demandgrid.sources import storage
from demandgrid.sources.tables import read_parquet, write_table

logger = logging.getLogger(__name__)

# Possible values of a parsed line's ``outcome`` column.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
REJECTED = "rejected"


class UnusableInput(ValueError):
    """Raised when the input does not match the expected table schema."""


class CsvLayout(NamedTuple):
    """The target table and non-nullable columns for a type of CSV input."""

    table: str
    never_missing: tuple[str, ...]
    # An id column that a file may omit, in which case row numbers are used instead.
    optional_id: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema of accepted rows."""
        return TABLE_SCHEMAS[self.table]


LABELLED_LAYOUT = CsvLayout("observations", ("obs_id", "day_no", "demand"))
SCORING_LAYOUT = CsvLayout("scoring_rows", ("row_id", "day_no"), optional_id="row_id")


def read_lines(
    spark: SparkSession, path: str, files: list[str] | None = None
) -> DataFrame:
    """Read the lines of a file, of all files under a directory, or of the given ``files`` in it.

    ``file_id`` is the file's path relative to the directory, and ``line_no`` is 1-based.
    """
    storage.require_path(spark, path, "CSV input")
    base_dir_pattern = re.escape(storage.resolve_base_dir(spark, path).rstrip("/"))
    relative_url = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?{base_dir_pattern}/", ""
    )
    paths = [storage.escape_glob(file) for file in files or [path]]
    lines_df = spark.read.text(paths, recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_url, F.lit("+"), F.lit("%2B"))).alias(
            "file_id"
        ),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_input_order_index(
        lines_df, "position", keys=["file_id"], pieces=["offset"]
    )
    return numbered_df.select(
        "file_id", (F.col("position") + 1).alias("line_no"), "line_text"
    )


def _header_position(layout: CsvLayout, column: str) -> Column:
    """Return the 1-based position of ``column`` in the file's header, or 0 if it is missing."""
    return F.col("places")[layout.schema.names.index(column)]


def _parse_headers(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's header line number, field count, column positions and missing columns."""
    header_names = F.transform(
        csv_text.split_fields(F.col("line_text")), csv_text.unquote
    )
    expected = [CSV_COLUMN_NAMES[column] for column in layout.schema.names]
    required = [
        CSV_COLUMN_NAMES[column]
        for column in layout.schema.names
        if column != layout.optional_id
    ]
    header_keys_df = storage.materialize(
        lines_df.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    )
    header_lines_df = lookup_join(
        lines_df, header_keys_df, ["file_id", "line_no"], "inner"
    )
    return header_lines_df.withColumn(
        "names", F.coalesce(header_names, F.array())
    ).select(
        "file_id",
        F.col("line_no").alias("header_no"),
        F.size("names").alias("n_fields"),
        F.transform(
            F.lit(expected), lambda name: F.array_position("names", name)
        ).alias("places"),
        F.array_join(F.array_except(F.lit(required), "names"), ", ").alias("lacking"),
    )


def _with_record_positions(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add ``position``, a per-file record number, populated only for files with no id column."""
    is_record = (F.col("line_no") > F.col("header_no")) & (F.col("line_text") != "")
    needs_id = is_record & (_header_position(layout, layout.optional_id) == 0)
    numbered_df = with_row_number(
        lines_df.filter(needs_id), ["file_id"], "line_no", "position"
    )
    return numbered_df.unionByName(lines_df.filter(~needs_id), allowMissingColumns=True)


def _with_typed_values(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add ``fields``, plus each column's typed value and its source string as ``*_text``."""
    text_columns = {
        f"{name}_text": csv_text.unquote(
            F.get("fields", (_header_position(layout, name) - 1).cast("int"))
        )
        for name in layout.schema.names
    }
    if layout.optional_id:
        lines_df = _with_record_positions(lines_df, layout)
        id_text = f"{layout.optional_id}_text"
        text_columns[id_text] = F.coalesce(
            F.col("position").cast("string"), text_columns[id_text]
        )

    typed_columns = {}
    for field in layout.schema:
        text = F.col(f"{field.name}_text")
        is_string = isinstance(field.dataType, StringType)
        typed_columns[field.name] = (
            text if is_string else csv_text.parse_number(text, field.dataType)
        )
    return (
        lines_df.withColumn("fields", csv_text.split_fields(F.col("line_text")))
        .withColumns(text_columns)
        .withColumns({name: csv_text.null_if_missing(name) for name in text_columns})
        .withColumns(typed_columns)
    )


def _first_validation_error(layout: CsvLayout) -> Column:
    """Return the first validation error for a record or header, or null if there is none."""
    is_header = F.col("line_no") == F.col("header_no")
    error = (
        F.when(~is_header & (F.col("line_text") == ""), None)
        .when(F.col("lacking") != "", F.concat(F.lit("header lacks "), "lacking"))
        .when(is_header, None)
        .when(F.isnull("fields"), "malformed quotes")
        .when(
            F.size("fields") != F.col("n_fields"), "field count differs from the header"
        )
    )
    for field in layout.schema:
        is_missing = F.isnull(f"{field.name}_text")
        csv_name = CSV_COLUMN_NAMES[field.name]
        if field.name in layout.never_missing:
            error = error.when(is_missing, f"{csv_name} is missing")
        if not isinstance(field.dataType, StringType):
            error = error.when(
                ~is_missing & F.isnull(field.name), f"{csv_name} is not a valid number"
            )
    return error


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse and validate each line, and label it with an ``outcome``.

    Accepted lines have the layout's typed columns populated. Rejected lines, and headers missing
    a required column, have a ``reason`` and their original ``line_text``.
    """
    headers_df = storage.materialize(_parse_headers(lines_df, layout))
    joined_df = lookup_join(lines_df, headers_df, ["file_id"], "inner")
    outcome = (
        F.when(F.col("line_no") == F.col("header_no"), HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
    )
    validated_df = _with_typed_values(joined_df, layout).withColumn(
        "reason", _first_validation_error(layout)
    )
    is_accepted = F.col("outcome") == ACCEPTED
    return validated_df.withColumn("outcome", outcome).select(
        "file_id",
        "line_no",
        *[F.when(is_accepted, F.col(name)).alias(name) for name in layout.schema.names],
        "reason",
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
        "outcome",
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows with their typed columns, file id and line number."""
    return parsed_df.filter(F.col("outcome") == ACCEPTED).drop(
        "reason", "line_text", "outcome"
    )


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected_df = parsed_df.filter(F.col("outcome") == REJECTED)
    return rejected_df.select("file_id", "line_no", "reason", "line_text")


def ingest(lines_df: DataFrame, layout: CsvLayout, output_dir: str) -> DataFrame:
    """Parse the lines once, write them partitioned by outcome and return the accepted rows.

    Typed rows go to ``<table>/outcome=accepted``, quarantined lines to ``<table>/outcome=rejected``.
    A single write produces both partitions, so they stay consistent and a rerun replaces both.
    """
    parsed_df = parse_lines(lines_df, layout)
    written_df = write_table(
        parsed_df, output_dir, layout.table, partition_by=["outcome"]
    )
    if n_rejected := select_quarantined_lines(written_df).count():
        logger.warning(
            "Quarantined %d lines in %s/%s", n_rejected, output_dir, layout.table
        )
    return select_accepted_rows(written_df)


def read_input(
    spark: SparkSession, path: str, layout: CsvLayout, output_dir: str
) -> DataFrame:
    """Read input rows from Parquet or CSV. CSV files are first ingested into ``output_dir``."""
    storage.require_path(spark, path, "Input")
    parquet_files_df = spark.read.format("binaryFile").load(
        str(path), pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    if parquet_files_df.select("path").isEmpty():
        return ingest(read_lines(spark, path), layout, output_dir)
    actual_columns = spark.read.parquet(str(path)).columns
    if missing_columns := [
        name for name in layout.schema.names if name not in actual_columns
    ]:
        raise UnusableInput(f"The table at {path} lacks {', '.join(missing_columns)}")
    return read_parquet(spark, path, layout.table).select(*layout.schema.names)
