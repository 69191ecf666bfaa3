"""Helpers for supervised training on a bounded sample of labelled documents."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.frames import to_column, sanitize_text
from demandgrid.sources.storage import OwnFolder, materialize
from demandgrid.sources.tables import write_table

MAX_EXAMPLES = 20_000

_FOLDS = 5
_NEWTON_STEPS = 100


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether the id is in the deterministic 20% holdout set reserved for evaluation."""
    return F.coalesce(
        F.crc32(to_column(doc_id).cast("string")) % _FOLDS == 0, F.lit(False)
    )


@contextmanager
def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    doc_id: str,
    text: str,
) -> Iterator[DataFrame]:
    """Yield a temporary table with the columns ``example`` (the id), ``label`` and ``text``.

    At most ``max_examples`` rows are sampled by id hash. Null ids and labels are dropped. If an id
    has conflicting rows, the maximum label and maximum text are used.
    """
    docs = docs.select(
        F.col(doc_id).alias("example"), sanitize_text(text).alias("text")
    )
    sampled_labels = materialize(
        labels.select(
            F.col(doc_id).alias("example"),
            (F.col(label).cast("int") > 0).alias("label"),
        )
        .dropna()
        .groupBy("example")
        .agg(F.max("label").alias("label"))
        .join(docs.select("example").distinct(), "example")
        .orderBy(F.xxhash64("example"), "example")
        .limit(max_examples)
    )
    examples = docs.join(F.broadcast(sampled_labels), "example").groupBy(
        "example", "label"
    )
    temp_dir = OwnFolder.shared(docs.sparkSession, "examples")
    try:
        yield write_table(
            examples.agg(F.max("text").alias("text")), temp_dir.path, "examples"
        )
    finally:
        temp_dir.discard()


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], ridge: float
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, L2-regularized towards ``prior``."""
    prior = np.array(prior, float)

    def loss(weights: np.ndarray) -> float:
        margin = features @ weights
        penalty = ridge / 2 * np.square(weights - prior).sum()
        return (np.logaddexp(0, margin) - labels * margin).sum() + penalty

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + ridge * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log odds."""
    return F.log(probability) - F.log1p(-probability)
