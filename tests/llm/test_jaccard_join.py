import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from demandgrid.llm import jaccard_join
from demandgrid.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from demandgrid.llm.prefixes import SimilarityConfig, compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    shingle_set,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_physical_plan


def generate_near_duplicates():
    """Generate cumulatively edited variants near the threshold, plus texts with shared passages."""
    rng = random.Random(0)
    texts = []
    for seed, length in enumerate([6, 9, 14, 25, 40, 70, 140, 300]):
        base_words = generate_words(length, seed)
        for _ in range(25):
            variant = base_words[rng.randint(0, length // 15) :] + generate_words(
                length // 30, rng.random()
            )
            for _ in range(rng.randint(0, length // 40)):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
            texts.append(" ".join(variant))
            base_words = variant if rng.random() < 0.5 else base_words
    passages = [
        " ".join(generate_words(rng.randint(10, 60), 100 + i)) for i in range(5)
    ]
    for i in range(150):
        unique_words = generate_words(rng.randint(0, 12), 200 + i)
        texts.append(
            " ".join([*rng.sample(passages, rng.randint(1, 3)), *unique_words])
        )
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


def brute_force_similar_pairs(texts, threshold):
    sets = list(map(shingle_set, texts))
    similarities = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right]) or 1
        )
        for left, right in combinations(range(len(sets)), 2)
    }
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_similar_sets_share_a_signature_within_size_bounds(threshold):
    config = SimilarityConfig(threshold, class_limits=(2, 8))
    rng = np.random.default_rng(0)
    for _ in range(1_500):
        union_size = int(2 ** rng.uniform(0, 9))
        hashes = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        levels = rng.integers(rng.integers(1, 6), 6, union_size).astype(np.uint8)
        # Make the sets differ as much as the threshold allows, mostly in their rarest shingles.
        diff_indices = np.argsort(
            levels + rng.normal(0, rng.choice([0, 9]), union_size), stable=True
        )
        diff_indices = diff_indices[: int(union_size * (1 - config.ratio))]
        drop_from_left = rng.random(len(diff_indices)) < rng.choice([0, 0.5])
        sets = [
            np.setdiff1d(np.arange(union_size), diff_indices[mask])
            for mask in (drop_from_left, ~drop_from_left)
        ]
        left, right = (
            dict(zip(*config.sign(hashes[s], levels[s], len(s)))) for s in sets
        )
        assert any(
            left[s] >= len(sets[1]) and right[s] >= len(sets[0])
            for s in left.keys() & right
        )


def test_frequent_shingles_are_indexed_only_in_combinations():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 200, np.uint64))
    rare, frequent = (
        SimilarityConfig().sign(hashes, np.full(200, level), 200)[0]
        for level in (1, 10)
    )
    assert sorted(rare.view(np.uint64)) == list(hashes[:41])
    assert len(frequent) > 41 and not set(frequent.view(np.uint64)) & set(hashes)


@pytest.mark.parametrize(
    "scheme",
    [
        SimilarityConfig(),
        SimilarityConfig(0.9, class_limits=(2, 16), block_bytes=9_000),
    ],
)
def test_groups_and_pairs_match_brute_force(spark, request, monkeypatch, scheme):
    if scheme != SimilarityConfig():
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(jaccard_join, "_TILE_SHINGLES", 2_000)
    texts = generate_near_duplicates()
    docs_df = with_conflicting_columns(documents(spark, texts))
    similar_pairs = brute_force_similar_pairs(texts, scheme.threshold)
    component_ids = reference_connected_components(range(len(texts)), similar_pairs)
    expected = [
        (i, len(shingle_set(text)), component_ids[i]) for i, text in enumerate(texts)
    ]
    assert sorted(near_duplicate_groups(docs_df, scheme).collect()) == expected

    canonical_ids = {texts.index(text) for text in texts}
    expected = [
        (*pair, float(score))
        for pair, score in similar_pairs.items()
        if set(pair) <= canonical_ids
    ]
    assert sorted(find_similar_pairs(docs_df, scheme).collect()) == expected


def test_handles_large_groups_long_texts_and_threshold_boundary(spark):
    base_doc = generate_words(200, 0)
    long_doc = generate_words(100_000, 1)
    boundary_doc = generate_words(104, 2)
    variants = [
        [*base_doc[: no % 200], f"own{no}", *base_doc[no % 200 :]]
        for no in range(3_000)
    ]
    texts = [
        long_doc,
        long_doc[:85_000],
        long_doc[:50_000] + generate_words(50_000, 3),
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
    ]
    docs_df = documents(
        spark, map(" ".join, [*texts, *variants, *[generate_words(30, 4)] * 3_000])
    )
    component_ids = [
        row.component_id for row in sorted(near_duplicate_groups(docs_df).collect())
    ]
    assert component_ids == [0, 0, 2, 3, 3, 5, *[6] * 3_000, *[3_006] * 3_000]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (9, "a b"),
        (5, "other"),
        (None, "nameless"),
    ]
    rows += [(1, None), (2, None), (3, " ")]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [rows[1], *rows[4:]], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicate_groups(documents(spark, [])).collect()


def test_large_corpus_uses_fewer_bucket_partitions_than_block_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4_000)
    texts_df = session.range(1).selectExpr(
        "BINARY(STRING(id)) AS digest", "STRING(id) AS text"
    )
    plan = get_physical_plan(
        compute_signatures(
            texts_df, 4_000 * SimilarityConfig().block_bytes - 1, SimilarityConfig()
        )
    )
    partition_counts = set(
        re.findall(r"Exchange \D*?\((block|bucket)#\d+\)?, (\d+)", plan)
    )
    assert partition_counts == {("block", "4000"), ("bucket", "1000")}
