import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandgrid.llm.embedding_dedup import (
    SpillForestConfig,
    find_near_duplicate_vectors,
)
from demandgrid.sources.tables import create_local_dataframe
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector so it has the given cosine similarity to the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def search_with_ground_truth(spark, vectors, labels, config):
    """Return the near-duplicate search result and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    table = pa.table(
        {"vec_id": range(len(labels)), "embedding": list(vectors), "label": labels}
    )
    result = find_near_duplicate_vectors(
        spark.createDataFrame(table), forest=config
    ).toPandas()
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return result.sort_values("vec_id", ignore_index=True), adjacency


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((3_000, 64)))
    above = rotate_to_cosine(base[:2_000], 0.9301, rng)
    below = rotate_to_cosine(base[2_000:], 0.9299, rng)
    vectors = np.vstack([base, above, below])
    # Use a small leaf size to simulate the tree depth of a dataset ten times larger.
    result, adjacency = search_with_ground_truth(
        spark, vectors, np.zeros(6_000, int), SpillForestConfig(leaf_size=48)
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.99 * adjacency.sum() == 0.99 * 4_000


@pytest.mark.parametrize(
    "cosine, spill", [(0.93, 0.1), (0.7, 0.3), (0.8, 0.0), (1.0, 0.1)]
)
def test_separation_probability_matches_random_hyperplane_simulation(cosine, spill):
    left, orthogonal = np.random.default_rng(3).standard_normal((2, 1_000_000))
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    is_separated = (np.minimum(left, right) < -spill) & (
        np.maximum(left, right) > spill
    )
    assert SpillForestConfig(spill=spill).parting_chance(cosine) == pytest.approx(
        is_separated.mean(), abs=1e-3
    )


def test_tree_count_increases_for_larger_label_groups_and_lower_thresholds(spark):
    cases = [(1, 0.93), (10**6, 0.93), (10**10, 1.0), (10**10, 0.93), (10**6, 0.8)]
    tree_counts = [
        SpillForestConfig().trees_for(F.lit(count), threshold)
        for count, threshold in cases
    ]
    *baseline_trees, large_group_trees, low_threshold_trees = (
        spark.range(1).select(*tree_counts).first()
    )
    assert (
        baseline_trees == [12, 12, 12] and 12 < large_group_trees < low_threshold_trees
    )


def test_maintains_recall_when_configured_tree_count_is_too_low(spark):
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.standard_normal((1_500, 64)))
    vectors = np.vstack([base, rotate_to_cosine(base, 0.9301, rng)])
    config = SpillForestConfig(trees=1, leaf_size=48, copies_per_pass=100)
    result, adjacency = search_with_ground_truth(
        spark, vectors, np.zeros(3_000, int), config
    )
    assert result.n_links.sum() >= 0.985 * adjacency.sum()


def test_maintains_recall_for_anisotropic_embeddings(spark):
    rng = np.random.default_rng(5)
    # Mean cosine similarity is 0.85, but high dimensionality means only the injected pairs match.
    base = rotate_to_cosine(
        np.tile(l2_normalize(rng.standard_normal(256)), (1_000, 1)),
        math.sqrt(0.85),
        rng,
    )
    vectors = np.vstack([base, rotate_to_cosine(base, 0.9301, rng)])
    config = SpillForestConfig(trees=1, leaf_size=24, copies_per_pass=1_000)
    result, adjacency = search_with_ground_truth(
        spark, vectors, np.zeros(2_000, int), config
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.99 * adjacency.sum()


def test_skewed_clusters_and_chains_match_brute_force(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.standard_normal((4, 32)))
    chain = [centroids[3:]]
    for _ in range(6):
        chain.append(rotate_to_cosine(chain[-1], 0.95, rng))
    clusters = [(0, 700, 0.995), (0, 60, 0.95), (1, 300, 1.0), (2, 150, 0.968)]
    vectors = np.vstack(
        [
            *[
                rotate_to_cosine(np.tile(centroids[i], (n, 1)), cosine, rng)
                for i, n, cosine in clusters
            ],
            *chain,
            rng.standard_normal((700, 32)),
        ]
    )
    vectors = rng.permutation(vectors) * rng.uniform(0.1, 10, (len(vectors), 1))
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    result, adjacency = search_with_ground_truth(
        spark, vectors, labels, SpillForestConfig(leaf_size=40)
    )
    component_ids = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.tolist() == list(component_ids.values())
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_result_is_independent_of_pass_count(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((300, 16)))
    vectors = np.vstack(
        [base, rotate_to_cosine(base, 0.94, rng), rotate_to_cosine(base, 0.97, rng)]
    )
    # Label 1 fits in a single leaf. Label 0 has too few trees to find every matching pair.
    labels = np.tile(np.arange(300) < 10, 3).astype(int)
    single_pass, adjacency = search_with_ground_truth(
        spark, vectors, labels, SpillForestConfig(2, 32, copies_per_pass=100, recall=0)
    )
    multi_pass, _ = search_with_ground_truth(
        spark, vectors, labels, SpillForestConfig(2, 32, copies_per_pass=0.7, recall=0)
    )
    assert multi_pass.equals(single_pass)
    assert 0.8 * adjacency.sum() < single_pass.n_links.sum() < adjacency.sum()
    assert (single_pass.n_links == adjacency.sum(axis=1))[labels == 1].all()


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
    ]
    unmatched_rows += [(15, [1.0, 0.0, 0.0], 1)]
    matched_rows = [
        (20, [1e200, 0.0], 1),
        (21, [1e-200, 0.0], 1),
        (21, [1e-200, 0.0], 1),
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [*unmatched_rows, *matched_rows, (None, [1.0, 0.1], 1)], SCHEMA
        )
    )
    assert find_near_duplicate_vectors(vectors_df).orderBy("vec_id").collect() == [
        (None, 3, 20, False),
        *[(i, 0, i, True) for i in range(16)],
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
    ]
    assert not find_near_duplicate_vectors(vectors_df.limit(0)).collect()
