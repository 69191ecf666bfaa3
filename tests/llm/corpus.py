"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic cases: null or blank text, control characters, combining marks and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï çödé İ ΣΟΦΟΣ e\u0301 \u0301x 漢字かな 🙂🙂",
    "it's  we'll\u00a0they've \u2003\n\n 12,345.6 <|endoftext|>",
    "\x00\x01 \x01 a\x01b \x1c\x1f\x85",
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key hash size score prior host path lines line dropped document position digest block"
    " part component clauses chance label example partition n_lines rule verdict slot a.b"
).split()


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmprsvz", k=rng.randint(5, 11)))
        for _ in range(n_words)
    ]


def generate_sentences(n_words: int, seed: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences of up to nine words."""
    words = generate_words(n_words, seed)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **extra_columns
):
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` is provided."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column from ``CONFLICTING_COLUMNS`` with the literal value "mine"."""
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *[F.lit("mine").alias(name) for name in missing_columns])


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}
