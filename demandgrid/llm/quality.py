"""Document quality scoring with hierarchical empirical Bayes.

A classifier estimates the likelihood ratio of a text under high- versus low-quality documents. That
evidence updates a prior based on the document's source: the rate of high-quality documents under
its path, shrunk towards the host rate, which is in turn shrunk towards the corpus rate. Shrinkage
at each level is estimated from the between-group variance, so small sites fall back to the global
prior and uninformative levels are ignored.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.frames import (
    nest_input,
    unnest_input,
    checkpoint_and_cleanup,
    sanitize_text,
)
from demandgrid.llm.ragged import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    iter_chunks,
)
from demandgrid.llm.shingles import CHUNK_BYTES, distinct, shingle_hashes, word_hashes
from demandgrid.llm.supervision import (
    MAX_EXAMPLES,
    fit_logistic,
    labelled_examples,
    logit,
    sigmoid,
)
from demandgrid.operators.skew import lookup_join
from demandgrid.session import distribute_library
from demandgrid.sources.storage import materialize

_SENTENCE_PUNCTUATION = ".,;:'\"()-?"

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION.encode(),
    bytes(
        ord(char) for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)

# Byte class ratios and three repetition ratios, each with its square root, plus length and entropy.
_N_FEATURES = 2 * (len(_BYTE_CLASSES) + 3) + 2

# Bounds on a level's prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9

# Priors are clipped away from 0 and 1 so that text evidence can always override them.
_MIN_PRIOR = 0.01


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    offsets, data = from_binary_array(texts, np.uint8)
    counts = [
        np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets.tolist())
    ]
    byte_freqs = np.array(counts) / np.maximum(np.diff(offsets), 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)

    words = starts, hashes = word_hashes(texts)
    n_words = np.diff(starts)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[starts] = False
    repetition = [
        np.diff(lengths_to_offsets(is_repeat)[starts]) / np.maximum(n_words, 1)
    ]
    for ngrams in (words, shingle_hashes(words, 3)):
        repetition.append(
            1 - np.diff(distinct(ngrams)[0]) / np.maximum(np.diff(ngrams[0]), 1)
        )

    ratios = np.column_stack([byte_freqs @ _BYTE_CLASS_MATRIX, *repetition])
    return np.column_stack([np.log1p(n_words), entropy, ratios, np.sqrt(ratios)])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract length, byte entropy, byte class and repetition features.

    The first feature is 0 only for texts with no words.
    """
    features = [
        _extract_chunk_features(texts[chunk])
        for chunk in iter_chunks(texts, CHUNK_BYTES)
    ]
    return np.concatenate([np.empty((0, _N_FEATURES)), *features])


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the pseudo-count given to the parent's positive rate, by the method of moments.

    ``groups`` has columns ``n``, ``good``, ``parent_n`` and ``parent_good``. The variance of group
    rates around the parent rate, in excess of sampling variance, estimates the intraclass
    correlation, which determines the strength of the beta prior.
    """
    n = F.col("n")
    rate = F.col("parent_good") / F.col("parent_n")
    sampling_var = rate * (1 - rate) * (1 - n / F.col("parent_n"))
    excess_var, scale = groups.agg(
        F.sum(n * (F.col("good") / n - rate) ** 2 - sampling_var),
        F.sum((n - 1) * sampling_var),
    ).first()
    if not scale or excess_var <= 0:
        return _STRONGEST_PRIOR
    return min(max(scale / excess_var - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


@dataclass(frozen=True)
class SiteStatistics:
    """Total and expected high-quality counts by ``host`` and ``path``, with prior strengths."""

    paths: DataFrame
    corpus_rate: float
    host_strength: float
    path_strength: float

    @classmethod
    def of(cls, scored: DataFrame) -> "SiteStatistics":
        """Sum ``chance`` by host and path, with partial aggregation before the shuffle."""
        paths = checkpoint_and_cleanup(
            scored.groupBy("host", "path")
            .agg(F.count("chance").alias("n"), F.sum("chance").alias("good"))
            .filter(F.col("n") > 0)
        )
        totals = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        hosts = materialize(paths.groupBy("host").agg(*totals))
        n, n_good = hosts.agg(*totals).first()
        paths = materialize(
            lookup_join(paths, hosts.toDF("host", "parent_n", "parent_good"), ["host"])
        )
        hosts = hosts.withColumns({"parent_n": F.lit(n), "parent_good": F.lit(n_good)})
        corpus_rate = (n_good + 1) / (n + 2) if n else 0.5
        return cls(
            paths,
            corpus_rate,
            _estimate_prior_strength(hosts),
            _estimate_prior_strength(paths),
        )

    def with_priors(self, scored: DataFrame) -> DataFrame:
        """Add ``host_prior`` from the host's other paths, and ``prior`` from the path's other rows.

        These leave-one-out estimates keep a document from being evidence for itself or being
        counted at both levels.
        """

        def shrink_rate(
            n_good: Column, n: Column, prior_mean: Column, strength: float
        ) -> Column:
            return (F.zeroifnull(n_good) + strength * prior_mean) / (
                F.zeroifnull(n) + strength
            )

        n, n_good = F.col("n"), F.col("good")
        other_path_counts = F.col("parent_good") - n_good, F.col("parent_n") - n
        host_prior = shrink_rate(
            *other_path_counts, F.lit(self.corpus_rate), self.host_strength
        )
        prior = shrink_rate(
            n_good - F.col("chance"), n - 1, host_prior, self.path_strength
        )
        prior = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
        joined = lookup_join(scored, self.paths, ["host", "path"])
        return joined.withColumns({"host_prior": host_prior, "prior": prior})


@dataclass(frozen=True)
class QualityModel:
    """A logistic classifier over text features, with the base log odds of its training labels.

    ``host_col`` and ``path_col`` identify a document's source; for URLs, see
    ``url_filter.extract_host``. Nulls in either are treated as empty strings. Null or blank text
    scores 0 and is excluded from site statistics. Duplicate rows are each counted and get the same
    score, ids are ignored, and empty input produces empty output. Texts are scanned twice, and
    shuffled only if the path table is too large to broadcast.
    """

    weights: Sequence[float]
    intercept: float
    base_log_odds: float

    def _log_odds(self, text_col: str) -> Column:
        weights = np.array(self.weights)
        intercept = self.intercept

        @F.arrow_udf("double")
        def classify(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            return pa.array(features @ weights + intercept, mask=features[:, 0] == 0)

        return classify(sanitize_text(text_col))

    def _scored(
        self,
        docs: DataFrame,
        host_col: Column | str,
        path_col: Column | str,
        text_col: str,
    ):
        distribute_library(docs.sparkSession)
        scored = nest_input(
            docs,
            host=sanitize_text(host_col),
            path=sanitize_text(path_col),
            log_odds=self._log_odds(text_col),
        )
        scored = scored.withColumn("chance", sigmoid(F.col("log_odds")))
        log_likelihood_ratio = F.col("log_odds") - self.base_log_odds
        score = F.coalesce(
            sigmoid(log_likelihood_ratio + logit(F.col("prior"))), F.lit(0.0)
        )
        return SiteStatistics.of(scored).with_priors(scored).withColumn("score", score)

    def score(
        self,
        docs: DataFrame,
        host_col: Column | str,
        path_col: Column | str,
        text_col: str = "text",
    ) -> DataFrame:
        """Add ``text_score``, ``host_prior``, the path-level ``prior`` and the final ``score``.

        Each is a probability of high quality and overwrites any existing column of the same name.
        """
        return unnest_input(
            self._scored(docs, host_col, path_col, text_col),
            text_score=F.coalesce("chance", F.lit(0.0)),
            **{name: F.col(name) for name in ("host_prior", "prior", "score")},
        )

    def drop_poor(
        self,
        docs: DataFrame,
        host_col: Column | str,
        path_col: Column | str,
        threshold: float = 0.5,
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return unnest_input(
            self._scored(docs, host_col, path_col, text_col).filter(
                F.col("score") >= threshold
            )
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the text classifier on at most ``max_examples`` labelled documents.

    One feature row per document is collected to the driver. If either class is missing, no
    classifier can be trained, and the model accepts every text that contains words.
    """
    distribute_library(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * _N_FEATURES,
            extract_text_features(texts).ravel(),
        )

    with labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    ) as examples:
        table = examples.select(
            "example", "label", featurize("text").alias("features")
        ).toArrow()
    table = table.sort_by("example")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    has_words = features[:, 0] > 0
    features = features[has_words]
    is_positive = table["label"].to_numpy()[has_words]
    if is_positive.all() or not is_positive.any():
        return QualityModel((0.0,) * _N_FEATURES, 1.0, 0.0)

    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(is_positive)), (features - mean) / std])
    base_log_odds = math.log(is_positive.sum() / (~is_positive).sum())
    coefs = fit_logistic(
        design, is_positive, [base_log_odds, *np.zeros(_N_FEATURES)], ridge=1.0
    )
    weights = coefs[1:] / std
    return QualityModel(
        tuple(weights.tolist()), float(coefs[0] - weights @ mean), base_log_odds
    )
