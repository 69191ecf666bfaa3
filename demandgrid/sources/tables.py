"""Parquet table readers and writers. Reads always use an explicit schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandgrid.schema import TABLE_SCHEMAS
from demandgrid.session import run_concurrently
from demandgrid.sources import storage


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, preferring ``<name>.parquet`` over the CSV ingestion output."""
    parquet_path = storage.join(data_dir, f"{name}.parquet")
    ingested_path = storage.join(data_dir, name, "outcome=accepted")
    return next(
        (path for path in (parquet_path, ingested_path) if storage.exists(spark, path)),
        parquet_path,
    )


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of table ``name``."""
    storage.require_path(spark, path, f"Table {name}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, resolve_table_path(spark, data_dir, name), name)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to ``folder/name``, replacing any existing output, and read them back."""
    spark = rows.sparkSession
    path = storage.publish(
        spark, folder, name, rows.write.partitionBy(*partition_by).parquet
    )
    written_df = spark.read.schema(rows.schema).parquet(path)
    return written_df.select(
        *["`" + column.replace("`", "``") + "`" for column in rows.columns]
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently using :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a large intermediate result as Parquet under the shared root."""
    return write_table(rows, storage.new_work_dir(rows.sparkSession, "stage"), name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
