import math

import numpy as np
import pytest

from demandgrid.llm.quality import SiteStatistics, fit_quality
from demandgrid.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentences,
    with_conflicting_columns,
    generate_words,
)

SCORED_URL_SCHEMA = "host string, path string, chance double"


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_words(60 + seed % 90, seed)
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 20)),
    ]
    return variants[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        junk(i) if i % 5 == 0 else generate_sentences(20 + i, i) for i in range(300)
    ]
    labels = [(i, int(i % 5 > 0)) for i in range(300)] * 2 + [
        (None, 0),
        (300, None),
        (301, 1),
    ]
    labels = create_local_dataframe(spark, labels, "doc_id long, quality int")
    return fit_quality(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS])),
        labels,
        250,
    )


def test_recovers_host_and_path_prior_strengths(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_rate in enumerate(rng.beta(0.7 * 5, 0.3 * 5, 200)):
        for path, rate in enumerate(rng.beta(host_rate * 20, (1 - host_rate) * 20, 12)):
            rows += [
                (str(host), str(path), float(is_good))
                for is_good in rng.random(25) < rate
            ]
    site_stats = SiteStatistics.of(
        create_local_dataframe(spark, rows, SCORED_URL_SCHEMA)
    )
    assert site_stats.corpus_rate == pytest.approx(0.7, abs=0.04)
    assert (site_stats.host_strength, site_stats.path_strength) == pytest.approx(
        (5, 20), rel=0.25
    )


def test_leave_one_out_priors_shrink_sparse_sites_to_corpus_rate(spark):
    rows = (
        [("good", "a", 0.9)] * 700
        + [("poor", "a", 0.1)] * 200
        + [("poor", "b", 0.5)] * 100
    )
    scored_df = create_local_dataframe(
        spark, [*rows, ("poor", "new", 0.9), ("new", "a", 0.0)], SCORED_URL_SCHEMA
    )
    site_stats = SiteStatistics.of(scored_df)
    priors = {
        (row.host, row.path): row.prior
        for row in site_stats.with_priors(scored_df).collect()
    }
    assert priors["new", "a"] == pytest.approx(site_stats.corpus_rate)
    assert priors["poor", "new"] == pytest.approx(70 / 300, abs=0.01)
    host_prior = (20.9 + site_stats.host_strength * site_stats.corpus_rate) / (
        201 + site_stats.host_strength
    )
    expected = (49.5 + site_stats.path_strength * host_prior) / (
        99 + site_stats.path_strength
    )
    assert priors["poor", "b"] == pytest.approx(expected)


def test_score_combines_text_score_and_site_prior(spark, model):
    borderline_text = generate_sentences(60, 0) + " | ".join(generate_words(25, 1))
    texts = [
        *(generate_sentences(99, 1_000 + i) for i in range(50)),
        *map(junk, range(1_000, 1_050)),
    ]
    hosts = ["good"] * 50 + ["poor"] * 50 + ["good", "new", "poor"]
    docs_df = documents(
        spark, [*texts, *[borderline_text] * 3], source=hosts, lang=["en"] * 103
    )
    rows = model.score(docs_df, "source", "lang").orderBy("doc_id").collect()
    assert [row.text_score >= 0.5 for row in rows[:100]] == [True] * 50 + [False] * 50
    assert rows[100].score > rows[101].score > rows[102].score
    for row in rows[100:]:
        odds = math.prod(p / (1 - p) for p in (row.text_score, row.prior))
        assert row.score / (1 - row.score) == pytest.approx(
            odds / math.exp(model.base_log_odds)
        )


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, model, without_broadcasts
):
    good_texts = [
        generate_sentences(50_000, 2),
        generate_sentences(80, 3),
        generate_sentences(80, 3),
    ]
    texts = [*good_texts, *EDGE_CASE_TEXTS[:3], junk(7)]
    nulls = [None] * len(texts)
    docs_df = with_conflicting_columns(
        documents(spark, texts, nulls, source=nulls, lang=nulls)
    )
    filtered_df = model.drop_poor(docs_df, "source", "lang")
    assert filtered_df.columns == docs_df.columns
    assert sorted((row.text, row.score) for row in filtered_df.collect()) == [
        (text, "mine") for text in sorted(good_texts)
    ]
    scores = {
        row.text: row.score for row in model.score(docs_df, "source", "lang").collect()
    }
    assert [scores[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0]
    assert not model.score(docs_df.limit(0), "source", "lang").collect()


def test_single_class_model_keeps_all_texts_with_words(spark):
    docs_df = documents(
        spark, [junk(0), "word", None], source=["a", "a", "b"], lang=["en"] * 3
    )
    fallback_model = fit_quality(
        docs_df, create_local_dataframe(spark, [(0, 0)], "doc_id long, quality int")
    )
    assert sorted(
        row.doc_id
        for row in fallback_model.drop_poor(docs_df, "source", "lang").collect()
    ) == [0, 1]
