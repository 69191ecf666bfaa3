"""Jobs that ingest raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from demandgrid.sources import csv_files
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import read_table


def ingest_labelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load labelled files into a typed table, quarantine invalid lines and return valid rows."""
    lines = read_table(spark, data_dir, "labelled_csv_lines")
    return csv_files.ingest(
        lines, csv_files.LABELLED_LAYOUT, output_dir or new_work_dir(spark, "ingest")
    )


def ingest_scoring_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load unlabelled files into a typed table, assigning row numbers in files without IDs."""
    lines = read_table(spark, data_dir, "scoring_csv_lines")
    return csv_files.ingest(
        lines, csv_files.SCORING_LAYOUT, output_dir or new_work_dir(spark, "ingest")
    )
