import pytest
from pyspark.sql import functions as F

from demandgrid.llm import fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    shingle_set,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_physical_plan


def compute_similarity_metrics(spark, pairs, k):
    left_texts, right_texts = zip(*pairs)
    pairs_df = with_conflicting_columns(documents(spark, left_texts, other=right_texts))
    pairs_df = pairs_df.select(
        *[fingerprints.sketch(name, k).alias(name) for name in ("text", "other")]
    )
    return pairs_df.select(
        fingerprints.estimate_jaccard("text", "other", k),
        fingerprints.estimate_containment("text", "other", k),
        fingerprints.estimate_distinct_shingles("text", k),
    ).collect()


def exact_similarity_metrics(left, right):
    left = shingle_set(left)
    right = shingle_set(right)
    intersection = len(left & right)
    union = len(left | right)
    return (
        intersection / union if union else 1,
        intersection / len(left) if left else 1,
        len(left),
    )


def test_metrics_are_exact_for_short_texts(spark):
    words = generate_words(90, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words),
        "\n".join(words[30:]).upper(),
        "a b c d e " * 50,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    for pair, actual in zip(
        pairs, compute_similarity_metrics(spark, pairs, 256), strict=True
    ):
        assert tuple(actual) == pytest.approx(exact_similarity_metrics(*pair))


def test_estimates_are_within_tolerance_for_long_texts(spark):
    words = generate_words(100_000, 1)
    spans = [(0, 100_000), (50_000, 100_000), (0, 70_000), (80_000, 100_000)]
    texts = [" ".join(words[start:end]) for start, end in spans]
    pairs = [(left, right) for left in texts for right in texts]
    for pair, (*similarities, n_shingles) in zip(
        pairs, compute_similarity_metrics(spark, pairs, 1024), strict=True
    ):
        assert similarities == pytest.approx(
            exact_similarity_metrics(*pair)[:2], abs=0.06
        )
        assert n_shingles == pytest.approx(len(pair[0].split()) - 4, rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_words(3_000, 2)
    chunks = [" ".join(words[start : start + 1_004]) for start in (0, 1_000, 2_000, 0)]
    docs_df = documents(spark, [*chunks, " ".join(words), None], [1, 1, 1, 1, None, 3])
    sketches_df = docs_df.select(
        F.col("doc_id").alias("hash"), fingerprints.sketch("text").alias("sketch")
    )
    merged = dict(fingerprints.merge_sketches(sketches_df, ["hash"]).collect())
    assert merged[1] == merged[None] and len(merged[1]) == 128 and merged[3] == []

    sketch_list_df = sketches_df.filter("hash = 1").agg(
        F.collect_list("sketch").alias("all")
    )
    null_sketch = F.lit(None).cast("array<long>")
    merged_col = F.aggregate(
        "all", null_sketch, lambda acc, x: fingerprints.merge(acc, x)
    )
    assert sketch_list_df.select(merged_col).first()[0] == merged[1]


def test_sketches_round_trip_through_serialization_and_avoid_shuffle(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, " ".join(generate_words(500, 3))])
    sketches_df = docs_df.select(fingerprints.sketch("text").alias("sketch"))
    assert "Exchange" not in get_physical_plan(sketches_df)
    round_trip_col = fingerprints.deserialize_sketch(
        fingerprints.serialize_sketch("sketch")
    )
    assert all(
        before == after
        for before, after in sketches_df.select("sketch", round_trip_col).collect()
    )
    assert not docs_df.limit(0).select(fingerprints.sketch("text")).collect()
