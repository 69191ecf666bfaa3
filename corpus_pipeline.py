"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing
the ``documents`` and ``labels`` tables used to train the two classifiers. All stages except the
last preserve their input columns, including extra columns with any name. All columns are
nullable, text length is unrestricted, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm import queries
from demandgrid.llm.jaccard_join import drop_near_duplicates
from demandgrid.llm.line_dedup import drop_common_lines
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept; duplicate rows get the same result."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents and those with no words. Duplicate rows get the same result."""
    return queries.quality_model(spark, sf_dir).drop_poor(
        docs, queries.HOST, queries.PATH
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    Documents containing only such lines are dropped. Null and empty texts are kept as empty
    strings. Duplicate rows count once toward the threshold.
    """
    cleaned_df = drop_common_lines(docs, with_counts=False, keep_emptied=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Blank texts never match."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. A null or empty text yields only the end-of-document token."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments.

    Each stage writes a Parquet table named after the stage, which the next stage reads. Tables
    are written to ``output_dir``, or to a new work directory in shared storage by default.
    """
    output_dir = output_dir or new_work_dir(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
