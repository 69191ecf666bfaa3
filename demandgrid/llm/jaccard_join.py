"""Exact Jaccard similarity self-join on word shingles, and near-duplicate document clustering.

Identical texts are processed once. Texts that share a prefix signature (see ``prefixes``) are
candidates. The texts of each signature are assigned to the most representative one, the *pivot*,
so a text is shuffled once per pivot rather than once per signature or candidate pair. The texts
assigned to a pivot form its *neighbourhood*.

A document is represented by its set of distinct shingles, compared as 64-bit hashes. A text shorter
than the shingle width has one shingle; a null or blank text has none and matches nothing. The
threshold is inclusive. IDs may be null or duplicated, other columns are ignored, and empty input
produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from demandgrid.llm.frames import (
    nest_input,
    digest,
    unnest_input,
    checkpoint_and_cleanup,
    sanitize_text,
)
from demandgrid.llm.prefixes import SimilarityConfig, compute_signatures
from demandgrid.llm.tiles import intersection_sizes, split_tile, with_tiles
from demandgrid.operators.copies import deduplicate_by_key
from demandgrid.operators.skew import lookup_join
from demandgrid.session import distribute_library
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import stage

# Fixed overhead per text: in bytes when sizing blocks, and in shingles when sizing tiles.
_ROW_BYTES = 64
_ROW_SHINGLES = 256

# Target number of shingles on each side of a tile.
_TILE_SHINGLES = 1 << 18


def _build_index(
    docs: DataFrame, scheme: SimilarityConfig, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each document's text digest, and the distinct texts with their prefix signatures."""
    distribute_library(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text"))
    docs = docs.withColumn("digest", digest(F.col("text")))
    digests_df = stage(
        docs.select("doc_id", "digest", F.octet_length("text").alias("bytes")), "docs"
    )
    total_bytes = digests_df.agg(F.sum(F.col("bytes") + _ROW_BYTES)).first()[0] or 0
    return digests_df.drop("bytes"), checkpoint_and_cleanup(
        compute_signatures(docs, total_bytes, scheme)
    )


def _size_range_aggs(condition: Column) -> list[Column]:
    return [
        F.min(F.when(condition, F.col("size"))).alias("smallest"),
        F.max(F.when(condition, F.col("largest_partner"))).alias("largest"),
    ]


def _is_candidate() -> Column:
    """Check whether a text passes the size and positional bounds from :func:`_size_range_aggs`."""
    return (F.col("largest_partner") >= F.col("smallest")) & (
        F.col("size") <= F.col("largest")
    )


def _build_neighbourhoods(texts_df: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with its candidate texts. Every similar pair shares a neighbourhood."""
    entries = F.inline(F.arrays_zip("signatures", "largest_partners"))
    postings_df = texts_df.select(
        "text_no", "size", entries.alias("signature", "largest_partner")
    )
    signatures_df = checkpoint_and_cleanup(
        postings_df.groupBy("signature")
        .agg(
            F.min("text_no").alias("pivot"),
            F.count("*").alias("n"),
            *_size_range_aggs(F.lit(True)),
        )
        .filter((F.col("n") > 1) & (F.col("largest") >= F.col("smallest")))
        .drop("n")
    )
    return checkpoint_and_cleanup(
        lookup_join(postings_df, signatures_df, ["signature"], "inner")
        .filter(_is_candidate() & (F.col("text_no") != F.col("pivot")))
        .groupBy("pivot", "text_no", "size")
        .agg(F.max("largest_partner").alias("largest_partner"))
    )


def _select_shingle_sets(texts_df: DataFrame) -> DataFrame:
    return texts_df.filter(F.col("shared").isNotNull()).select(
        "text_no", "size", "shared"
    )


def _find_pivot_edges(
    members_df: DataFrame, texts_df: DataFrame, scheme: SimilarityConfig
) -> DataFrame:
    """Compare each text with its pivots and return the pairs that meet the similarity threshold."""
    shingles_df = _select_shingle_sets(texts_df)
    pivots_df = shingles_df.toDF("pivot", "pivot_size", "pivot_shared")
    overlap = (
        F.size(F.array_intersect("shared", "pivot_shared")).cast("long").alias("common")
    )
    pairs_df = checkpoint_and_cleanup(
        lookup_join(
            members_df.select("pivot", "text_no"), pivots_df, ["pivot"], "inner"
        )
        .join(shingles_df, "text_no")
        .select(
            "pivot",
            "text_no",
            overlap,
            (F.col("size") + F.col("pivot_size")).alias("sizes"),
        )
    )
    is_similar = scheme.links(F.col("common"), F.col("sizes"), 0)
    return pairs_df.filter(is_similar).toDF("one", "other", "common", "sizes")


def _build_tiles(members_df: DataFrame, texts_df: DataFrame):
    """Group members and their shingle sets into tiles covering each pivot's cross-component pairs."""
    weight = F.col("size") + _ROW_SHINGLES
    return (
        with_tiles(members_df, "pivot", "text_no", "component", weight, _TILE_SHINGLES)
        .join(_select_shingle_sets(texts_df).drop("size"), "text_no")
        .select(
            "pivot",
            "block",
            "component",
            "size",
            "shared",
            F.explode("tiles").alias("tile"),
        )
        .groupBy("pivot", "tile")
    )


def _find_tile_edges(tile: pa.Table, scheme: SimilarityConfig) -> dict[str, np.ndarray]:
    left, right, pair_mask = split_tile(tile)
    src = left["component"].to_numpy()
    dst = right["component"].to_numpy()
    overlaps = intersection_sizes(left["shared"], right["shared"])
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    match_idx = np.nonzero(
        pair_mask & (src[:, None] != dst) & scheme.links(overlaps, size_sums, 0)
    )
    endpoints = {"one": src[match_idx[0]], "other": dst[match_idx[1]]}
    return {**endpoints, "common": overlaps[match_idx], "sizes": size_sums[match_idx]}


def _find_components(texts_df: DataFrame, scheme: SimilarityConfig) -> DataFrame:
    """Find the similarity graph's connected components using far fewer comparisons than edges.

    Pivot edges already connect nearly all of a near-duplicate group. After that, two members are
    compared only if they are still in different components.
    """
    members_df = _build_neighbourhoods(texts_df)
    components_df = connected_components(
        _find_pivot_edges(members_df, texts_df, scheme)
    )

    members_df = with_component(members_df, components_df, "text_no")
    members_df = materialize(
        with_component(members_df, components_df, "pivot", "pivot_component")
    )
    is_disconnected = F.col("component") != F.col("pivot_component")
    unresolved_df = materialize(
        members_df.groupBy("pivot")
        .agg(
            (F.min("component") < F.max("component")).alias("mixed"),
            *_size_range_aggs(is_disconnected),
        )
        .filter("mixed")
    )
    members_df = lookup_join(members_df, unresolved_df, ["pivot"], "inner").filter(
        is_disconnected | _is_candidate()
    )

    def merge_components(tile: pa.Table) -> pa.Table:
        edges = _find_tile_edges(tile, scheme)
        return pa.table(
            list(local_components(edges["one"], edges["other"])), ["one", "other"]
        )

    new_edges_df = checkpoint_and_cleanup(
        _build_tiles(members_df, texts_df).applyInArrow(
            merge_components, "one long, other long"
        )
    )
    if not new_edges_df.count():
        return components_df
    return connected_components(new_edges_df.union(components_df))


def _assign_components(
    digests_df: DataFrame, texts_df: DataFrame, scheme: SimilarityConfig
) -> DataFrame:
    """Add each document's shingle count (``size``) and ``component`` (null if it has no shingles)."""
    components_df = _find_components(texts_df, scheme)
    clustered_df = with_component(
        texts_df.select("digest", "text_no", "size"), components_df, "text_no"
    )
    component = F.when(F.col("size") > 0, F.col("component")).alias("component")
    clustered_df = materialize(clustered_df.select("digest", "size", component))
    return checkpoint_and_cleanup(
        lookup_join(digests_df, clustered_df, ["digest"], "inner")
    )


def near_duplicate_groups(
    docs: DataFrame,
    scheme: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum ID)."""
    clustered_df = _assign_components(*_build_index(docs, scheme, doc_id, text), scheme)
    canonical_ids_df = materialize(
        clustered_df.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("doc_id").alias("name"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return lookup_join(clustered_df, canonical_ids_df, ["component"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("name", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate group, with its columns unchanged.

    Null IDs sort last. Each document with no words forms its own group.
    """
    clustered_df = _assign_components(*_build_index(docs, scheme, doc_id, text), scheme)
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    canonical_keys_df = (
        clustered_df.groupBy("component", F.when(F.col("size") == 0, sort_key))
        .agg(F.min(sort_key).alias("keeper"))
        .select(F.struct("keeper.doc_id", "keeper.digest").alias("key"))
    )
    join_key = F.struct(
        F.col(doc_id).alias("doc_id"), digest(sanitize_text(text)).alias("digest")
    )
    return unnest_input(
        deduplicate_by_key(nest_input(docs, key=join_key), "key").join(
            canonical_keys_df, "key", "left_semi"
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    scheme: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id`` and ``similarity``.

    Each text is identified by its minimum document ID. A group of n near-duplicates yields O(n^2)
    pairs, so use :func:`near_duplicate_groups` if only the groups are needed.
    """
    digests_df, texts_df = _build_index(docs, scheme, doc_id, text)
    members_df = _build_neighbourhoods(texts_df)
    pivot_edges_df = _find_pivot_edges(members_df, texts_df, scheme)

    def compare(tile: pa.Table) -> pa.Table:
        return pa.table(_find_tile_edges(tile, scheme))

    tiles = _build_tiles(members_df.withColumn("component", F.col("text_no")), texts_df)
    edges_df = pivot_edges_df.union(
        tiles.applyInArrow(compare, pivot_edges_df.schema.toNullable())
    )
    endpoints = [
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
    ]
    similarity = (F.col("common") / (F.col("sizes") - F.col("common"))).alias(
        "similarity"
    )
    edges_df = checkpoint_and_cleanup(
        edges_df.select(*endpoints, similarity).distinct()
    )

    canonical_ids_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("name"))
    canonical_ids_df = materialize(
        canonical_ids_df.join(texts_df, "digest").select("text_no", "name")
    )
    for endpoint in ("one", "other"):
        edges_df = lookup_join(
            edges_df, canonical_ids_df.toDF(endpoint, f"{endpoint}_id"), [endpoint]
        )
    sorted_ids = F.sort_array(F.array("one_id", "other_id"))
    return edges_df.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
    )
