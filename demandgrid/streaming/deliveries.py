"""Streaming ingestion of labelled CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.skew import lookup_join
from demandgrid.sources import csv_files
from demandgrid.sources.commits import AppendTable
from demandgrid.streaming.job import StreamJob


def file_accounts(parsed_df: DataFrame) -> DataFrame:
    """Return per-file ingestion stats: header validity, line counts by outcome and total demand."""
    outcome = F.col("outcome")
    return parsed_df.groupBy("file_id").agg(
        F.bool_or((outcome == csv_files.HEADER) & F.isnull("reason")).alias(
            "header_ok"
        ),
        *[
            F.count_if(outcome == name).alias(f"n_{name}")
            for name in (csv_files.ACCEPTED, csv_files.REJECTED, csv_files.EMPTY)
        ],
        F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand_sum"),
    )


class DeliveryLoader(StreamJob):
    """Ingests each incoming file once and records its ingestion stats.

    The stream contains only file references; ``load_lines`` reads the lines for each batch of
    files. A file therefore never spans two micro-batches, but can still be read by many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        load_lines: Callable[[DataFrame], DataFrame],
        file_id_type: str,
    ):
        super().__init__(spark, job_dir)
        self._lines_of = load_lines
        self._lines = AppendTable(
            spark,
            self.path("observations"),
            f"file_id {file_id_type}, line_no bigint, {csv_files.LABELLED_LAYOUT.schema.toDDL()},"
            " reason string, line_text string, outcome string",
            partition_by="outcome",
        )
        self._accounts = AppendTable(
            spark,
            self.path("file_accounts"),
            f"file_id {file_id_type}, header_ok boolean, n_accepted bigint, n_rejected bigint,"
            " n_empty bigint, demand_sum double",
        )

    @classmethod
    def for_folder(
        cls, spark: SparkSession, job_dir: str, landing_dir: str
    ) -> "DeliveryLoader":
        """Create a loader for the ``feeds.stream_file_paths`` stream over ``landing_dir``."""

        def load_lines(files_df: DataFrame) -> DataFrame:
            # Safe to collect: the stream limits the number of files per batch.
            return csv_files.read_lines(
                spark, landing_dir, [row.path for row in files_df.collect()]
            )

        return cls(spark, job_dir, load_lines, "string")

    @classmethod
    def for_table(cls, job_dir: str, lines_df: DataFrame) -> "DeliveryLoader":
        """Create a loader for a stream of ``file_id`` values whose lines are in ``lines_df``."""

        def load_lines(files_df: DataFrame) -> DataFrame:
            min_id, max_id = files_df.agg(F.min("file_id"), F.max("file_id")).first()
            candidates_df = lines_df.filter(F.col("file_id").between(min_id, max_id))
            return lookup_join(candidates_df, files_df, ["file_id"], "inner")

        return cls(
            lines_df.sparkSession, job_dir, load_lines, dict(lines_df.dtypes)["file_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = csv_files.parse_lines(
            self._lines_of(batch_df), csv_files.LABELLED_LAYOUT
        )
        self._accounts.append(
            file_accounts(self._lines.append(parsed_df, batch_id)), batch_id
        )

    def accepted(self) -> DataFrame:
        """Return the typed rows accepted so far."""
        return csv_files.select_accepted_rows(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far."""
        return csv_files.select_quarantined_lines(self._lines.read())

    def result(self) -> DataFrame:
        return self._accounts.read()
