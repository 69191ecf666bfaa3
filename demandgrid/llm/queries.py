"""Jobs that run the corpus operators on a directory of tables, using production settings.

Each job reports on every row of its input table. Where an operator's output is as large as the
corpus, the job returns checksums instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm import fingerprints
from demandgrid.llm.bpe import BytePairCodec
from demandgrid.llm.embedding_dedup import find_near_duplicate_vectors
from demandgrid.llm.jaccard_join import near_duplicate_groups
from demandgrid.llm.line_dedup import drop_common_lines
from demandgrid.llm.packing import pack_documents
from demandgrid.llm.quality import QualityModel, fit_quality
from demandgrid.llm.sharding import assign_shards
from demandgrid.llm.supervision import is_held_out
from demandgrid.llm.toxicity import ToxicityModel, fit_toxicity
from demandgrid.llm.url_filter import ALLOW, BLOCK, classify_urls
from demandgrid.sources import storage
from demandgrid.sources.tables import create_local_dataframe

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"

SHARDS = 40

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Documents have no URL, so their source is used as the host and their language as the path.
HOST, PATH = "source", "lang"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    path = storage.join(data_dir, f"{name}.parquet")
    storage.require_path(spark, path, f"Table {name}")
    return spark.read.parquet(path)


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    return fit_quality(
        read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its ``ids`` and CRC32."""
    tokenizer_file = resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and pick one per group to keep."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the clauses that contributed to it."""
    return _select_predictions(
        toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir)), "clauses"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, with its text score and site priors."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", HOST, PATH)
    scored = quality_model(spark, data_dir).score(docs, HOST, PATH)
    scored = scored.withColumn("kept", F.col("score") >= 0.5)
    return _select_predictions(scored, "kept", "text_score", "host_prior", "prior")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec(
        spark, resolve_vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    ids_csv = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document for occurring in at least 10 documents."""
    cleaned = drop_common_lines(
        _read_texts(spark, data_dir), min_documents=10, min_length=1
    )
    checksum = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``law`` names the balancing strategy: equal bytes per shard. Shards are recomputed when the
    shard count changes, so no ``grown_shard`` is guaranteed and the column is null.
    """
    return assign_shards(_read_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sketch and estimated number of distinct shingles."""
    sketch = fingerprints.sketch("text").alias("sketch")
    sketches = _read_texts(spark, data_dir).select("doc_id", sketch)
    return sketches.withColumn(
        "n_shingles", fingerprints.estimate_distinct_shingles("sketch")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


JOBS = (
    packed_pieces,
    embedding_duplicates,
    toxicity_scores,
    quality_scores,
    byte_pair_round_trip,
    common_line_removal,
    document_shards,
    near_duplicate_documents,
    document_fingerprints,
    url_verdicts,
)
