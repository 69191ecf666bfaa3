"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.frames import (
    ascii_lower,
    nest_input,
    digest,
    document_key,
    unnest_input,
    checkpoint_and_cleanup,
    sanitize_text,
)
from demandgrid.operators.skew import is_hot, lookup_join
from demandgrid.sources.storage import OwnFolder
from demandgrid.sources.tables import write_table

_WHITE_SPACE = " \t\n\v\f\r"


def _with_dropped_positions(
    docs: DataFrame, lines: Column, min_documents: int, min_length: int
) -> DataFrame:
    """Add a ``dropped`` column with the positions of each document's common lines, or null if none."""
    normalized_line = ascii_lower(F.btrim("line", F.lit(_WHITE_SPACE)))
    hashed_df = (
        docs.select("document", F.posexplode(lines).alias("position", "line"))
        .select("document", "position", normalized_line.alias("key"))
        .select(
            "document", "position", digest(F.col("key")).alias("hash"), F.length("key")
        )
        .toDF("document", "position", "hash", "length")
    )
    staging_dir = OwnFolder.shared(docs.sparkSession, "lines")
    hashed_df = write_table(hashed_df, staging_dir.path, "lines")
    candidates_df = hashed_df.filter(F.col("length") >= max(min_length, 1))
    common_hashes_df = checkpoint_and_cleanup(
        candidates_df.groupBy("hash")
        .agg(F.count_distinct("document").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("hash")
    )
    positions_df = checkpoint_and_cleanup(
        lookup_join(candidates_df, common_hashes_df, ["hash"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    is_hot_key = is_hot(hashed_df.filter(F.col("position") == 0), ["document"])
    staging_dir.discard()
    return lookup_join(docs, positions_df, ["document"], hot=is_hot_key)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = True,
    keep_emptied: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least ``min_documents`` documents.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Blank lines and lines shorter than ``min_length`` are always kept. All rows and columns are
    returned, except that ``keep_emptied=False`` drops rows whose non-blank lines were all removed.
    ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``, replacing any existing
    columns with those names.

    Only hashes and positions are shuffled to find common lines. Counting is spread across tasks
    however frequent a line is, and texts are shuffled at most once, to join with their positions.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text
    whose lines are all removed. A document is identified by its nullable ID and its text. Duplicate
    rows are each cleaned but count once towards document frequency, as do lines repeated within a
    document.
    """
    nested_df = nest_input(docs, document=document_key(doc_id, text))
    lines = F.split(sanitize_text(F.col("row")[text]), "\n")
    nested_df = _with_dropped_positions(nested_df, lines, min_documents, min_length)
    if not keep_emptied:
        # Compare line counts, since filtering on the cleaned text would make Spark rebuild it twice.
        n_nonblank = F.regexp_count(F.col("row")[text], F.lit(r"\S[^\n]*"))
        nested_df = nested_df.filter(
            F.isnull("dropped") | (n_nonblank > F.size("dropped"))
        )

    n_lines = F.size("lines")
    dropped_positions = F.coalesce("dropped", F.array())
    kept_positions = F.array_except(
        F.sequence(F.lit(0), n_lines - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    cleaned_df = nested_df.withColumn("lines", lines)
    cleaned_df = cleaned_df.withColumn(
        "row", F.col("row").withField(text, cleaned_text)
    )
    count_cols = {
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.size(dropped_positions).cast("long"),
    }
    return unnest_input(cleaned_df, **(count_cols if with_counts else {}))
