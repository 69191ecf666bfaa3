"""Score document toxicity based on abusive clauses.

Labelled examples are used to learn the grammar's insult lexicon (see ``toxicity_grammar``) in the
languages of the corpus, and to calibrate matched clause weights into a score. A document's score
is that of its most toxic window.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.fingerprints import sketch
from demandgrid.llm.frames import (
    nest_input,
    unnest_input,
    checkpoint_and_cleanup,
    sanitize_text,
)
from demandgrid.llm.ragged import iter_chunks
from demandgrid.llm.supervision import (
    MAX_EXAMPLES,
    fit_logistic,
    labelled_examples,
    sigmoid,
)
from demandgrid.llm.toxicity_grammar import (
    HARM,
    INSULT,
    STEM_LENGTHS,
    LEXICON,
    Attack,
    find_attacks,
    group_by_clause,
)
from demandgrid.operators.ranking import top_n_per_group
from demandgrid.operators.skew import lookup_join
from demandgrid.session import distribute_library
from demandgrid.sources.storage import materialize

# Minimum toxic-to-clean frequency ratio and log-likelihood gain for a learned insult. The gain
# threshold is high enough that words in a corpus rarely reach it by chance.
_MIN_RATIO = 20
_MIN_GAIN = 10.0

# Maximum number of candidate lexicon entries per toxic example.
_MAX_CANDIDATES = 32

# Discount an entry's gain once per higher-ranked entry that covers this fraction of its examples.
_OVERLAP_THRESHOLD = 0.8
_DISCOUNT = 0.2

# Drop a seed insult if it occurs in at least this many clean examples and fails the ratio test.
_VETO_USES = 5

_SEED_INSULTS = {f"{word} ": 1.0 for word in LEXICON[INSULT].split()}

# The untrained model scores a targeted insult as toxic, but not a single untargeted one.
_INITIAL_WEIGHTS = (-3.0, 3.2, 0.0)

# Size in characters of the sliding window over which attack weights are summed.
_WINDOW_SIZE = 4000

# The length penalty grows from this length to the window size, capped at this fraction of evidence.
_LENGTH_PENALTY_START = 1000
_MAX_LENGTH_PENALTY = 0.5

_CHUNK_BYTES = 4 << 20
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)
_MATCHES_TYPE = pa.struct({"clauses": _CLAUSES_TYPE, "peak": pa.float64()})


def _max_window_weight(attacks: Sequence[Attack]) -> float:
    """Return the maximum total attack weight in any sliding window, regardless of clause length."""
    peak, total, start_idx = 0.0, 0.0, 0
    for attack in attacks:
        total += attack.weight
        while attacks[start_idx].place <= attack.place - _WINDOW_SIZE:
            total -= attacks[start_idx].weight
            start_idx += 1
        peak = max(peak, total)
    return peak


def _features(peak: Column, text: Column) -> list[Column]:
    """Return the intercept, peak-window evidence and length penalty features."""
    evidence = F.log1p(peak)
    length = F.least(F.length(text), F.lit(_WINDOW_SIZE))
    return [
        F.lit(1.0),
        evidence,
        evidence * F.log(F.greatest(length / _LENGTH_PENALTY_START, F.lit(1))),
    ]


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the score weights, constraining the length penalty to ``_MAX_LENGTH_PENALTY``."""
    weights = fit_logistic(features, labels, _INITIAL_WEIGHTS, ridge=1.0)
    min_slope = -_MAX_LENGTH_PENALTY / math.log(_WINDOW_SIZE / _LENGTH_PENALTY_START)
    if weights[2] >= min_slope * weights[1]:
        return weights
    # The loss is convex, so the constrained optimum lies on the boundary.
    basis = np.array([[1, 0], [0, 1], [0, min_slope]])
    return basis @ fit_logistic(
        features @ basis, labels, _INITIAL_WEIGHTS[:2], ridge=1.0
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer defined by a weighted insult lexicon and logistic regression weights.

    Lexicon entries are stems, or whole words followed by a space.

    Each row is scored from its full text alone, without a shuffle, so ids, duplicate rows and other
    columns have no effect. The score is that of the text's most toxic 4,000-character window. Null
    or empty text has no clauses and gets the minimum score.
    """

    insults: Mapping[str, float] = field(default_factory=_SEED_INSULTS.copy)
    weights: Sequence[float] = _INITIAL_WEIGHTS

    def clauses(self, text: Column | str) -> Column:
        """Return abusive clauses: ``start`` and ``end`` (zero-based code points) and ``weight``."""
        return self._matches(text)["clauses"]

    def _matches(self, text: Column | str) -> Column:
        insults = dict(self.insults)
        keywords = [*insults, *(f"{word} " for word in LEXICON[HARM].split())]
        pattern = "|".join(
            re.escape(word).replace(r"\ ", "(?:[^a-z]|$)") for word in keywords
        )

        def iter_matches(texts: pa.Array) -> Iterator[tuple[list, float]]:
            # Every attack requires a keyword, so prefilter by regex before running the transducer.
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                lowered = pc.utf8_lower(texts[chunk])
                keyword_mask = pc.match_substring_regex(
                    lowered, f"(?:^|[^a-z])(?:{pattern})"
                )
                for text, has_keyword in zip(lowered, keyword_mask.to_pylist()):
                    attacks = (
                        list(find_attacks(text.as_py(), insults)) if has_keyword else []
                    )
                    yield list(group_by_clause(attacks)), _max_window_weight(attacks)

        @F.arrow_udf(
            "clauses array<struct<start: int, end: int, weight: double>>, peak double"
        )
        def match_clauses(texts: pa.Array) -> pa.Array:
            return pa.array(iter_matches(texts), _MATCHES_TYPE)

        return match_clauses(sanitize_text(text))

    def _scored(self, docs: DataFrame, text: str) -> DataFrame:
        distribute_library(docs.sparkSession)
        features = _features(F.col("matches.peak"), F.col("text"))
        log_odds = sum(
            weight * feature for weight, feature in zip(self.weights, features)
        )
        matched_df = nest_input(
            docs, text=sanitize_text(text), matches=self._matches(text)
        )
        return matched_df.withColumn("score", sigmoid(log_odds))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``clauses`` and a ``score`` from 0 to 1, overwriting columns of the same name."""
        scored_df = self._scored(docs, text)
        return unnest_input(
            scored_df, clauses=F.col("matches.clauses"), score=F.col("score")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return unnest_input(self._scored(docs, text).filter(F.col("score") < threshold))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash, as near-duplicates add no evidence."""
    minhash = sketch("text", k=1, width=3).alias("family")
    unique_ids = examples.select("example", "label", minhash).groupBy("label", "family")
    unique_ids = materialize(
        unique_ids.agg(F.min("example").alias("example")).select("example")
    )
    return examples.join(F.broadcast(unique_ids), "example", "left_semi")


def _match_lexicon_entries(examples: DataFrame) -> DataFrame:
    """Explode each distinct word of an example into one row per ``entry`` (whole word or stem)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    whole_word = F.concat("word", F.lit(" "))
    stems = [
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS
    ]
    return (
        examples.select(
            "example", "label", F.explode(F.array_distinct(words)).alias("word")
        )
        .select(
            "example", "label", F.explode(F.array(whole_word, *stems)).alias("entry")
        )
        .filter(F.col("entry").isNotNull())
    )


def _select_lexicon_entries(candidates: list) -> dict[str, float]:
    """Greedily select lexicon entries, weighted by the toxic fraction of their occurrences.

    Candidates are visited in descending order of gain, and each is discounted for every selected
    entry that covers nearly all of its examples. This avoids learning incidental words from many
    variants of the same toxic text.
    """
    ids_by_entry = defaultdict(set)
    for row in candidates:
        ids_by_entry[row.entry].add(row.example)
    selected = {}
    entries = {row.entry: row for row in candidates}.values()
    for row in sorted(entries, key=lambda row: (-row.gain, -len(row.entry), row.entry)):
        if any(
            row.entry.startswith(other) or other.startswith(row.entry)
            for other in selected
        ):
            continue
        ids = ids_by_entry[row.entry]
        n_overlaps = sum(
            len(ids & ids_by_entry[other]) >= _OVERLAP_THRESHOLD * len(ids)
            for other in selected
        )
        if len(ids) > 1 and row.gain * _DISCOUNT**n_overlaps >= _MIN_GAIN:
            selected[row.entry] = row.toxic / (row.toxic + row.clean)
    return selected


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    toxic_length = F.sum(F.when(F.col("label"), F.length("text")))
    base_rate = examples.agg(
        F.try_divide(toxic_length, F.sum(F.length("text")))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return dict(_SEED_INSULTS)

    occurrences = _match_lexicon_entries(examples)
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    clean_term = F.when(
        n_clean > 0, n_clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    meets_ratio = n_toxic * (1 - base_rate) >= _MIN_RATIO * n_clean * base_rate
    is_predictive = meets_ratio & (F.col("gain") >= _MIN_GAIN)
    is_rejected = (
        F.col("entry").isin(*_SEED_INSULTS) & ~meets_ratio & (n_clean >= _VETO_USES)
    )
    counts = checkpoint_and_cleanup(
        occurrences.groupBy("entry")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
        .withColumn("gain", n_toxic * F.log(toxic_rate / base_rate) + clean_term)
        .filter(is_predictive | is_rejected)
    )
    candidates = lookup_join(
        occurrences.filter("label"), counts.filter(is_predictive), ["entry"], "inner"
    ).distinct()
    sort_order = [F.desc("gain"), F.desc(F.length("entry")), "entry"]
    candidates = top_n_per_group(
        candidates, ["example"], sort_order, _MAX_CANDIDATES
    ).collect()
    rejected_seeds = {row.entry for row in counts.filter(is_rejected).collect()}
    retained_seeds = {
        entry: 1.0 for entry in _SEED_INSULTS if entry not in rejected_seeds
    }
    return retained_seeds | _select_lexicon_entries(candidates)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the insult lexicon and score weights on at most ``max_examples`` labelled documents.

    Words and stems are counted in Spark over the full texts. Only a few dozen candidate entries
    and three features per example are collected to the driver. Returns the default model unless
    both classes are present.
    """
    distribute_library(docs.sparkSession)
    with labelled_examples(docs, labels, label, max_examples, doc_id, text) as examples:
        model = ToxicityModel(_learn_insults(_deduplicate_examples(examples)))
        matched_df = examples.withColumn("peak", model._matches("text")["peak"])
        rows = matched_df.select(
            "label", *_features(F.col("peak"), F.col("text"))
        ).collect()
    if len({row.label for row in rows}) < 2:
        return model
    training_data = np.array(sorted(rows), float)
    weights = _fit_weights(training_data[:, 1:], training_data[:, 0])
    return replace(model, weights=tuple(weights.tolist()))
