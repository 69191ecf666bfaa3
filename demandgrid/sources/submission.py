"""Write and validate submissions: CSV files of forecasts with the header ``Index,demand``."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.values import nan_to_null
from demandgrid.schema import CSV_COLUMN_NAMES
from demandgrid.sources import storage

logger = logging.getLogger(__name__)

_INDEX_COLUMN = CSV_COLUMN_NAMES["row_id"]
_MAX_REPORTED_FILES = 20


def validate_submission(forecasts_df: DataFrame) -> DataFrame:
    """Return one row counting all rows (``n_rows``) and those missing id or demand (``n_missing``)."""
    is_incomplete = F.isnull("row_id") | F.isnull(nan_to_null("demand"))
    return forecasts_df.agg(
        F.count("*").alias("n_rows"), F.count_if(is_incomplete).alias("n_missing")
    )


def write_submission(
    forecasts_df: DataFrame, output_dir: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Write or replace ``submission``, validate it and return the rows read back.

    If ``files_df`` is given, each ``file_id`` in it gets a ``file_id=...`` partition. Partitions
    for files with no forecasts contain only the header.
    """
    spark = forecasts_df.sparkSession
    partition_columns = [] if files_df is None else ["file_id"]
    output_df = forecasts_df.select(
        F.col("row_id").alias(_INDEX_COLUMN), "demand", *partition_columns
    )

    def write_csv(path: str) -> None:
        output_df.write.partitionBy(*partition_columns).csv(path, header=True)
        if files_df is None:
            return
        all_files_df, scored_files_df = (
            df.select("file_id").distinct() for df in (files_df, forecasts_df)
        )
        empty_files_df = storage.materialize(
            all_files_df.join(scored_files_df, "file_id", "left_anti")
        )
        if n_empty := empty_files_df.count():
            headers_df = empty_files_df.select(
                F.lit(_INDEX_COLUMN), F.lit("demand"), "file_id"
            )
            headers_df.write.partitionBy("file_id").csv(path, mode="append")
            sample_ids = [
                row.file_id
                for row in empty_files_df.orderBy("file_id").take(_MAX_REPORTED_FILES)
            ]
            logger.warning(
                "%d files have no accepted row and get only a header: %s",
                n_empty,
                sample_ids,
            )

    path = storage.publish(spark, output_dir, "submission", write_csv)
    written_df = spark.read.csv(path, output_df.schema, header=True).withColumnRenamed(
        _INDEX_COLUMN, "row_id"
    )
    n_rows, n_missing = validate_submission(written_df).first()
    logger.info("Wrote %d forecasts to %s", n_rows, path)
    if n_missing:
        logger.warning("%d rows of %s have a missing value", n_missing, path)
    return written_df
