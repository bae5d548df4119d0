"""Grade document quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each document, and ordered thresholds convert the score to a
distribution over the grades: ``P(grade <= k) = sigmoid(thresholds[k] - score)``. See McCullagh, "Regression models
for ordinal data" (1980).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from demandcast.llm import fitting
from demandcast.llm.fitting import SampleLimits, sigmoid
from demandcast.llm.text import CharacterBuffer, RollingHash, SparseRows, mix_hashes
from demandcast.llm.workers import make_text_udf
from demandcast.sources.scratch import materialize

FEATURE_BITS = 20
STEM_CHARACTERS = 5
USUAL_GAP_CHARACTERS = 2
SHARE_WEIGHT = 6
SAMPLE_LIMITS = SampleLimits(documents=8_000, text_bytes=24 * 2**20)


def text_features(texts: list[str]) -> SparseRows:
    """Extract hashed features for words, word prefixes, separators, consecutive repeats and long separators.

    Each value combines a log-scaled count, so that a single insult still matters in a long text, with a relative
    frequency, so that heavy repetition stands out. The frequency term is scaled up with the number of features;
    otherwise the many ordinary words in a long text would dominate it.
    """
    characters = CharacterBuffer([text.lower() for text in texts])
    starts, stops = characters.words()
    text_indices = characters.owners(starts)
    hasher = RollingHash(characters.codes)
    words = hasher(starts, stops)
    stems = hasher(starts, np.minimum(stops, starts + STEM_CHARACTERS))
    gap_stops = np.minimum(
        np.r_[starts[1:], len(characters.codes)], characters.bounds[1:][text_indices]
    )
    is_repeat = (words == np.roll(words, 1)) & (
        np.diff(text_indices.astype(np.int64), prepend=-1) == 0
    )
    flags = mix_hashes(
        (1 + is_repeat + 2 * (gap_stops - stops > USUAL_GAP_CHARACTERS)).astype(
            np.uint64
        )
    )
    counts = SparseRows.count(
        len(texts),
        text_indices,
        [words, mix_hashes(stems), hasher(stops, gap_stops), flags],
        FEATURE_BITS,
    )
    length_norm = np.repeat(counts.lengths.astype(np.float32) ** 0.25, counts.lengths)
    frequencies = counts.values / np.repeat(
        counts.row_sums(counts.values), counts.lengths
    )
    return counts._replace(
        values=(1 + np.log(counts.values)) / length_norm
        + SHARE_WEIGHT * length_norm * frequencies
    )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model.

    Attributes:
        grades: Distinct grades seen in training, in ascending order.
        thresholds: One threshold between each pair of adjacent grades.
        weights: Feature weights shared by all grades.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        scores = text_features(texts).times(self.weights)
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), axis=1, prepend=0, append=1
        )

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct column of ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``."""
        model_bc = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: list[str]) -> pa.Array:
            grades = model_bc.value.grades
            probs = model_bc.value.probabilities(texts)
            predictions = [
                probs @ grades,
                probs[:, grades >= min_grade].sum(axis=1).clip(0, 1),
            ]
            return pa.StructArray.from_arrays(
                predictions, ["expected_grade", "tail_probability"]
            )

        return make_text_udf(
            predict_batch, "expected_grade double, tail_probability double"
        )(text)


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Compute thresholds from the first threshold and the log gaps. This parameterization keeps them ordered."""
    return np.cumsum(np.r_[threshold_params[:1], np.exp(threshold_params[1:])])


def ordinal_loss(
    scores: np.ndarray, levels: np.ndarray, threshold_params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``levels`` and its gradients w.r.t. ``scores`` and ``threshold_params``."""
    edges = np.r_[-np.inf, _compute_thresholds(threshold_params), np.inf]
    low = edges[levels] - scores
    high = edges[levels + 1] - scores
    # Factor sigmoid(high) - sigmoid(low) into a product for numerical stability in both tails.
    width = -np.expm1(low - high)
    loss = np.sum(np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(width))
    grad_high = 1 - 1 / width - sigmoid(-high)
    grad_low = sigmoid(low) + 1 / width - 1
    grad_edges = np.bincount(levels + 1, grad_high, len(edges)) + np.bincount(
        levels, grad_low, len(edges)
    )
    grad_threshold_params = np.cumsum(grad_edges[1:-1][::-1])[::-1]
    grad_threshold_params[1:] *= np.exp(threshold_params[1:])
    return loss, -(grad_high + grad_low), grad_threshold_params


def _compute_feature_relevance(
    features: SparseRows, levels: np.ndarray, width: int
) -> np.ndarray:
    """Return each feature's largest absolute smoothed log ratio of mean values below and above a threshold.

    Scaling by this reduces regularization on informative features (Wang and Manning, "Baselines and bigrams", 2012).
    """
    relevance = np.zeros(width)
    for level in range(1, levels.max() + 1):
        means = [
            features.transposed_times(mask / mask.sum(), width)
            for mask in (levels < level, levels >= level)
        ]
        log_below, log_above = (
            np.log(mean + 0.002 + 4 / len(levels)) for mean in means
        )
        relevance = np.maximum(relevance, np.abs(log_below - log_above))
    return relevance


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, penalty: float = 0.5, steps: int = 120
) -> OrdinalModel:
    """Fit an ordinal model by maximum likelihood with an L2 ``penalty`` on the weights."""
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) == 1:
        return OrdinalModel(grades, np.empty(0), weights)
    columns, features = fitting.select_frequent_columns(features, min_rows=2)
    width = len(columns)
    relevance = _compute_feature_relevance(features, levels, width)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[:width]
        loss, grad_scores, grad_threshold_params = ordinal_loss(
            features.times(coefs * relevance), levels, params[width:]
        )
        grad_coefs = (
            features.transposed_times(grad_scores, width) * relevance + penalty * coefs
        )
        return (
            loss + penalty / 2 * coefs @ coefs,
            np.r_[grad_coefs, grad_threshold_params],
        )

    params = fitting.minimize(objective, np.zeros(width + len(grades) - 1), steps)
    weights[columns] = params[:width] * relevance
    return OrdinalModel(grades, _compute_thresholds(params[width:]), weights)


def fit_grader(
    docs: DataFrame, ratings: DataFrame, limits: SampleLimits = SAMPLE_LIMITS
) -> OrdinalModel | None:
    """Fit a model on a sample, bounded by ``limits``, of the documents with a numeric ``grade`` in ``ratings``.

    Each distinct rating of a text is one training example. Null ids, null or NaN grades and null or empty texts are
    ignored. Returns None if no examples remain.
    """
    labels = (
        ratings.select("doc_id", col("grade").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    # Limit the labels so they can be broadcast, which avoids shuffling the corpus.
    sampled_labels = materialize(
        labels.orderBy(fitting.hash_to_unit_interval("doc_id", "label")).limit(
            limits.documents
        )
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    sample = fitting.take_bounded_sample(
        examples, limits, fitting.hash_to_unit_interval("text", "label")
    )
    features, grades = fitting.collect_examples(sample, text_features)
    return fit_ordinal(features, grades) if len(grades) else None


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

    ``keep`` is true if the probability of reaching ``min_grade`` is at least ``min_probability``. A text that is null
    or has no words scores zero, so its grade depends only on the thresholds. Null or blank texts are never kept. If
    ``model`` is None, both prediction columns are null and all non-blank documents are kept.
    """
    null_prediction = lit(None).cast(
        "struct<expected_grade: double, tail_probability: double>"
    )
    prediction = model.assess("text", min_grade) if model else null_prediction
    graded_df = docs.withColumns(
        {name: prediction[name] for name in ("expected_grade", "tail_probability")}
    )
    meets_threshold = coalesce(col("tail_probability") >= min_probability, lit(True))
    return graded_df.withColumn(
        "keep", meets_threshold & coalesce(col("text").rlike(r"\S"), lit(False))
    )
