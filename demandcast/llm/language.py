"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one logistic classifier over hashed character n-grams predicts each bit. A text is
assigned the language whose codeword has the lowest loss, with each bit weighted by how reliably it is predicted for
that language. See Escalera et al., "Loss-weighted decoding for error-correcting output coding" (2008).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from demandcast.llm import fitting
from demandcast.llm.fitting import SampleLimits, sigmoid
from demandcast.llm.text import LETTER, MARK, CharacterBuffer, SparseRows
from demandcast.llm.workers import make_text_udf
from demandcast.sources.scratch import materialize

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
SAMPLE_LIMITS = SampleLimits(documents=4_000, text_bytes=8 * 2**20)

# A prediction is ambiguous if the top two language probabilities differ by less than this margin.
MIN_SCORE_MARGIN = 0.1

PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def _extract_ngram_features(characters: CharacterBuffer) -> SparseRows:
    """Return normalised square-root counts of character n-grams, with each word padded by one space on both sides."""
    in_word = characters.classes >= MARK
    positions = np.flatnonzero(in_word | np.r_[False, in_word[:-1]])
    in_word = in_word[positions]
    space = np.uint32(ord(" "))
    multiplier = np.uint32(0x9E3779B1)
    codes = np.where(in_word, characters.codes[positions], space)
    ngrams = [codes * multiplier]
    while len(ngrams) < MAX_NGRAM_LENGTH:
        prefix_hashes = np.roll(
            np.where(in_word, ngrams[-1] ^ ngrams[-1] >> 15, space), 1
        )
        ngrams.append((prefix_hashes * multiplier + codes) * multiplier)
    counts = SparseRows.count(
        len(characters.bounds) - 1, characters.owners(positions), ngrams, FEATURE_BITS
    )
    return counts.unit_rows(np.sqrt(counts.values))


def text_features(texts: list[str]) -> SparseRows:
    return _extract_ngram_features(CharacterBuffer([text.lower() for text in texts]))


def generate_codewords(num_classes: int) -> np.ndarray:
    """Generate a +1/-1 codeword per language: an exhaustive code for few languages, else the best random code drawn."""
    code_length = math.ceil(10 * math.log2(max(num_classes, 1)))
    if 2 ** max(num_classes - 1, 0) - 1 <= code_length:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.tile(np.arange(num_classes)[:, None] % 2 * 2 - 1, code_length)
    pairs = np.triu_indices(num_classes, 1)
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(100)),
        key=lambda code: (code @ code.T)[pairs].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``code`` and ``reliability`` have one row per language and one column per bit; ``weights`` has one row per bit.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins to language probabilities using the weighted logistic loss."""
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (1, -1)
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def classify(
        self, texts: list[str], min_margin: float = MIN_SCORE_MARGIN
    ) -> pa.StructArray:
        characters = CharacterBuffer([text.lower() for text in texts])
        features = _extract_ngram_features(characters)
        margins = np.reshape(
            [features.times(weights) for weights in self.weights],
            (len(self.weights), len(texts)),
        )
        has_letter = (
            np.maximum.reduceat(characters.classes, characters.bounds[:-1]) >= LETTER
        )
        # Prepend two zero columns for "undetermined", which argmax selects when no language has positive probability.
        probabilities = np.pad(
            self.decode(margins.T.astype(float)) * has_letter[:, None], [(0, 0), (2, 0)]
        )
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        second, best = np.sort(probabilities, axis=1)[:, -2:].T
        return pa.StructArray.from_arrays(
            [labels, best, best - second < min_margin],
            ["lang_pred", "score", "ambiguous"],
        )

    def predict(
        self, text: Column | str, min_margin: float = MIN_SCORE_MARGIN
    ) -> Column:
        """Return a struct column of ``lang_pred``, its ``score`` between 0 and 1, and an ``ambiguous`` flag."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast_model.value.classify(texts, min_margin),
            PREDICTION_SCHEMA,
        )(text)


def _fit_bit_classifier(
    features: SparseRows,
    width: int,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2: float,
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = targets * features.times(weights)
        loss = sample_weights @ np.logaddexp(0, -margins) + l2 / 2 * weights @ weights
        return (
            loss,
            features.transposed_times(
                -targets * sample_weights * sigmoid(-margins), width
            )
            + l2 * weights,
        )

    return fitting.minimize(objective, np.zeros(width), steps=20)


def fit_ecoc_model(
    features: SparseRows, labels: np.ndarray, l2: float = 1e-4
) -> LanguageModel:
    """Fit one classifier per bit, weighting all languages equally, and estimate each bit's reliability."""
    languages, label_ids, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    code = generate_codewords(len(languages))
    columns, features = fitting.select_frequent_columns(features, min_rows=1)
    weights = np.zeros((code.shape[1], 2**FEATURE_BITS), np.float32)
    accuracy = np.ones(code.shape)
    for bit, targets in enumerate(code[label_ids].T):
        bit_weights = _fit_bit_classifier(
            features, len(columns), targets, 1 / (counts[label_ids] * len(counts)), l2
        )
        weights[bit, columns] = bit_weights
        accuracy[:, bit] = (
            np.bincount(label_ids, targets * features.times(bit_weights) > 0) + 1
        ) / (counts + 2)
    reliability = accuracy * code.shape[1] / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), code, reliability, weights)


def fit_language_model(
    labelled_docs: DataFrame, limits: SampleLimits = SAMPLE_LIMITS
) -> LanguageModel:
    """Fit a model on a sample of ``text`` and ``lang`` rows, capped by ``limits`` and roughly balanced by language.

    Rows with a null language or a null or empty text are excluded from training. A model trained on no languages
    classifies every text as undetermined.
    """
    examples = labelled_docs.select("text", col("lang").alias("label")).filter(
        isnotnull("label")
    )
    examples = examples.join(materialize(examples.groupBy("label").count()), "label")
    priority = fitting.hash_to_unit_interval("text", "label") * col("count")
    return fit_ecoc_model(
        *fitting.collect_examples(
            fitting.take_bounded_sample(examples, limits, priority), text_features
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_SCORE_MARGIN
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``ambiguous`` columns, based only on each row's full text.

    A text that is null or has no letters is labelled ``und`` and flagged ambiguous, with score 0. Ties, such as for
    an unseen script, are flagged ambiguous and resolve to the language that sorts first.
    """
    prediction = model.predict("text", min_margin)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_SCORE_MARGIN
) -> DataFrame:
    """Drop rows whose language prediction is ambiguous, leaving other rows unchanged."""
    return docs.filter(~model.predict("text", min_margin)["ambiguous"])
