import random

import pytest

from demandgrid.llm.toxicity import ToxicityModel, fit_toxicity
from demandgrid.llm.toxicity_grammar import find_attack_clauses
from demandgrid.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentences,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_physical_plan

# All insults and threats in this file are synthetic test data.
CLAUSE_WEIGHTS = {
    "what an idiot": [1],
    "you are an idiot": [2],
    "an idiot is what you are": [2],
    "you total idiot, stupid loser!": [3, 2],
    "you are not an idiot": [0.2],
    "you aren’t an idiot": [0.2],
    "you are never not an idiot": [2],
    "it is not late. you idiot": [2],
    "she said you are an idiot. moron": [0.4, 1],
    'the post said: "go away. you idiot" and so on, you moron': [0.4, 2],
    "i will kill you": [4],
    "i'll really hurt them": [4],
    "i will never hurt you": [0.4],
    "ich werde töten dich": [4],
    "ich werde dich morgen umbringen": [4],
    "ich werde dich nicht töten": [0.4],
    "je vais te tuer": [4],
    "je ne vais pas vous frapper": [0.4],
    "te voy a matar": [4],
    "no te voy a matar": [0.4],
    "dijo: «te voy a matar»": [0.8],
    "je vais te voir. tuer le temps": [],
    "will you kill the job": [],
    "you will kill the job": [],
    "this will kill the old process for you": [],
    "an idiotic idiom": [],
    "i'm going to find you and kill you": [4],
    "wir werden dich finden und töten": [4],
    "we will kill all of you": [4],
    "i will kill it for you": [],
    "this will hurt your budget": [],
    "i think it will hurt you": [],
    "kill yourself": [4],
    "well, you should kill yourself": [4],
    "please don't hurt yourself": [0.4],
    "you will hurt yourself": [],
    "i do not think that you are an idiot": [0.2],
    "i can't call you an idiot": [0.2],
    "you are not only an idiot": [2],
    "she told me you are an idiot": [0.4],
    "i said you are an idiot": [2],
    '"you are an idiot," he said. you moron': [1, 2],
}


@pytest.mark.parametrize("text, weights", CLAUSE_WEIGHTS.items())
def test_attack_weights_depend_on_clause_context(text, weights):
    clauses = find_attack_clauses(text, ToxicityModel().insults)
    assert [weight for _, _, weight in clauses] == pytest.approx(weights)


def test_scores_long_and_edge_case_texts_with_clause_spans(spark):
    toxic_texts = [f"İ {generate_sentences(100_000, 0)} YOU IDIOT", "I will kill you."]
    texts = [
        *toxic_texts,
        *EDGE_CASE_TEXTS,
        "You are not an idiot.",
        "He said you are a moron.",
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    scored_df = ToxicityModel().score(docs_df)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )
    rows = scored_df.collect()
    assert [row.score >= 0.5 for row in rows] == [text in toxic_texts for text in texts]
    assert all(0 < row.score < 1 for row in rows)
    spans = [
        row.text[start:end].strip() for row in rows[:2] for start, end, _ in row.clauses
    ]
    assert spans == ["YOU IDIOT", "I will kill you"]

    filtered_df = ToxicityModel().drop_toxic(docs_df)
    assert filtered_df.collect() == [
        row for row in docs_df.collect() if row.text not in toxic_texts
    ]
    assert not ToxicityModel().score(docs_df.limit(0)).collect()


def test_learns_insult_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    vocabulary = [*generate_words(400, 1), "loser"]
    incidental_words = generate_words(40, 2)

    def generate_text(is_toxic):
        insults = [
            "quon" + "".join(rng.choices("aeiou", k=4)) for _ in range(3 * is_toxic)
        ]
        return " ".join(
            rng.sample(rng.choices(vocabulary, k=80) + insults, 80 + len(insults))
        )

    ground_truth = [i % 8 == 0 for i in range(600)] + [True] * 30
    texts = [
        *map(generate_text, ground_truth[:600]),
        *[" ".join([generate_text(True), *incidental_words])] * 30,
    ]
    labels = [(i, int(label)) for i, label in enumerate(ground_truth) if i >= 200] * 2
    labels = create_local_dataframe(
        spark, [*labels, (None, 1), (1, None)], "doc_id long, toxic int"
    )
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(labels),
        300,
    )

    held_out_texts = [*texts[:200], " ".join(incidental_words), "you loser"]
    predictions = [
        row.score >= 0.5
        for row in model.score(documents(spark, held_out_texts)).collect()
    ]
    assert predictions == [*ground_truth[:200], False, False]


def make_non_toxic_text(length, sentence="The bus is on time. "):
    return sentence * (length // len(sentence))


def fit_model(spark, toxic_texts, clean_texts):
    labels = [
        (i, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts))
    ]
    labels = create_local_dataframe(spark, labels, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, [*toxic_texts, *clean_texts]), labels)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(documents(spark, texts)).select("score").collect()
    ]


def test_fitted_model_scores_long_texts_by_most_toxic_passage(spark):
    # An isolated insult in long clean examples trains the model to discount insults in longer text.
    toxic_texts = [
        (make_non_toxic_text(500) + "You idiot. ") * n for n in (1, 2, 8)
    ] * 30
    clean_texts = [
        make_non_toxic_text(500),
        make_non_toxic_text(3_000),
        make_non_toxic_text(9_000) + "Stupid rain.",
    ] * 60
    model = fit_model(spark, toxic_texts, clean_texts)
    toxic_passage = "You idiot. " * 6
    for length in (50_000, 200_000, 1_000_000):
        toxic_texts = [
            toxic_passage * (length // len(toxic_passage)),
            (make_non_toxic_text(500) + "You idiot. ") * (length // 500),
        ]
        clean_texts = [
            make_non_toxic_text(length),
            (make_non_toxic_text(9_000) + "Stupid rain. ") * (length // 9_000),
        ]
        single_clause_text = (
            make_non_toxic_text(9_000, "the bus is on time ") + "stupid rain "
        ) * (length // 9_000)
        scores = score_texts(
            spark, model, [*toxic_texts, *clean_texts, single_clause_text]
        )
        assert [score >= 0.5 for score in scores] == [True, True, False, False, False]

    paddings = [
        (0, 4_000),
        (0, 1_000_000),
        (3_960, 50_000),
        (99_980, 100_000),
        (1_000_000, 0),
    ]
    scores = score_texts(
        spark,
        model,
        [
            make_non_toxic_text(before) + toxic_passage + make_non_toxic_text(after)
            for before, after in paddings
        ],
    )
    assert min(scores) == max(scores) >= 0.5


def test_insults_raise_long_text_scores_when_all_long_examples_are_clean(spark):
    toxic_texts = [make_non_toxic_text(500) + "You idiot. " * 3] * 200
    clean_texts = [make_non_toxic_text(500)] * 200 + [
        make_non_toxic_text(5_000) + "I will kill you. " * 3
    ] * 30
    texts = [make_non_toxic_text(50_000) + "You idiot. " * n for n in (0, 1, 5, 300)]
    scores = score_texts(spark, fit_model(spark, toxic_texts, clean_texts), texts)
    assert scores == sorted(set(scores)) and scores[0] < 0.5 < scores[-1]


@pytest.mark.parametrize("labels", [[], [(0, 0), (3, 0)], [(3, 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    labels = create_local_dataframe(spark, labels, "doc_id long, toxic int")
    assert fit_toxicity(documents(spark, EDGE_CASE_TEXTS), labels) == ToxicityModel()
