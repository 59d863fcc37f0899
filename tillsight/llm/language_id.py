"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword, and each bit has a logistic classifier over the hashed
byte n-grams of a text's words (Dietterich and Bakiri, 1995). Decoding weights each bit's loss by
its classifier's reliability for the candidate language and picks the codeword with the lowest loss
(Escalera et al., "Loss-Weighted Decoding for Error-Correcting Output Coding", 2008). Codewords are
well separated, so a misclassified bit can be corrected, and their length grows only logarithmically
with the number of languages. Predictions depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillsight.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    segmented_reduce,
    to_struct_array,
)
from tillsight.llm.batches import make_blockwise_udf
from tillsight.llm.frames import select_id_and_text
from tillsight.llm.learning import collect_stratified_sample, minimize, sigmoid
from tillsight.llm.texts import TextBuffer, WordSpans

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_FEATURE_BITS = 17

# Train on snippets with these word counts so the classifiers also work on short texts. Margins of
# longer texts are scaled down to the longest snippet, so mixed-language texts stay low-confidence.
_SNIPPET_WORDS = (1, 2, 3, 4, 6, 8, 16)
_REGULARISATION_STRENGTH = 10.0

_PREDICTION_TYPE = (
    "language string, runner_up string, score double, corrected_bits bigint"
)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with one -1/+1 codeword per language and one classifier per bit.

    Attributes:
        languages: Sorted language labels seen in training.
        codewords: Code matrix, indexed by language and bit.
        weights: Classifier weights, indexed by n-gram feature and bit.
        reliability: Loss weights, indexed by language and bit. Each row has a mean of 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language by decoding the margins of the bit classifiers."""
        words = WordSpans.of(TextBuffer.of(texts))
        bags = _NgramBags.of(words, words.offsets)
        margins = np.column_stack([bags.margins(weights) for weights in self.weights.T])
        length_scale = np.maximum(np.diff(words.offsets) / _SNIPPET_WORDS[-1], 1)
        return self.decode(margins / length_scale[:, None])

    def decode(self, margins: np.ndarray) -> pa.StructArray:
        """Return each row's top two languages, top probability and number of corrected bits."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        )
        negative_loss = (
            np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        )
        losses = positive_loss + negative_loss
        ranking = np.argsort(losses, axis=1, kind="stable")
        labels = pa.array([*self.languages, None], pa.string())
        runner_up_idx = ranking[:, 1] if len(self.languages) > 1 else ranking[:, 0] + 1
        return to_struct_array(
            language=labels.take(ranking[:, 0]),
            runner_up=labels.take(runner_up_idx),
            score=1 / np.exp(losses.min(axis=1, keepdims=True) - losses).sum(axis=1),
            corrected_bits=(margins * self.codewords[ranking[:, 0]] < 0).sum(axis=1),
        )


def fit_languages(
    docs: DataFrame, max_documents: int = 50_000, max_bytes: int = 4 << 20
) -> LanguageModel:
    """Fit the model on a bounded sample of documents, using one Spark task per bit classifier.

    Rows with a null id, text or language are skipped, rows and texts are deduplicated, and other
    columns are ignored. With no training examples, the model predicts ``und`` with a score of 0.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``lang``.
        max_documents: Maximum number of training documents.
        max_bytes: Maximum bytes of training text, split evenly across languages.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = collect_stratified_sample(docs, labels, max_documents, max_bytes)
    languages, text_labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(languages) < 2:
        trivial_params = (
            np.ones((1, 1)),
            np.zeros((1 << _FEATURE_BITS, 1)),
            np.ones((1, 1)),
        )
        return LanguageModel(tuple(languages) or (UNDETERMINED,), *trivial_params)

    words = WordSpans.of(TextBuffer.of(sample["text"].combine_chunks()))
    boundaries = lengths_to_offsets(np.resize(_SNIPPET_WORDS, len(words)))
    snippets = _NgramBags.of(
        words, np.union1d(boundaries[boundaries < len(words)], words.offsets)
    )
    snippet_labels = text_labels[words.owners(snippets.offsets[:-1])]
    code_matrix = codewords(len(languages))
    weights = _fit_bit_classifiers(
        docs.sparkSession, snippets, code_matrix[snippet_labels]
    )

    correct_counts = [
        np.bincount(
            snippet_labels,
            snippets.margins(bit_weights) * signs[snippet_labels] > 0,
            len(languages),
        )
        for bit_weights, signs in zip(weights.T, code_matrix.T)
    ]
    reliability = np.column_stack(correct_counts) + 1
    reliability = reliability / reliability.mean(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), code_matrix, weights, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    Every row gets a prediction, including duplicates and rows with a null id. Null texts and texts
    with no letters get ``und`` with a score of 0. Ties are broken by language sort order. Other
    columns are dropped.

    Returns:
        ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, ``ambiguous`` (the score is below
        ``min_score``), ``runner_up``, and ``corrected_bits`` (the number of predicted bits that
        disagree with the chosen codeword).
    """
    can_predict = col("text").rlike(r"\p{L}") & lit(model.languages != (UNDETERMINED,))
    prediction = when(
        can_predict, make_blockwise_udf(model.predict, _PREDICTION_TYPE)("text")
    )
    predictions = select_id_and_text(docs).select(
        "doc_id", prediction.alias("prediction")
    )
    score = coalesce("prediction.score", lit(0.0))
    return predictions.select(
        "doc_id",
        coalesce("prediction.language", lit(UNDETERMINED)).alias("lang_pred"),
        score.alias("score"),
        (score < min_score).alias("ambiguous"),
        "prediction.runner_up",
        "prediction.corrected_bits",
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build the -1/+1 code matrix for two or more languages.

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use the
    best-separated of several random codes with balanced bits.
    """
    if num_languages <= 6:
        splits = np.arange(1, 1 << num_languages - 1)
        return (splits >> np.arange(num_languages)[:, None] & 1).astype(np.int8) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, 8 * num_languages.bit_length()
    )
    candidates = [rng.permuted(balanced_code, axis=0) for _ in range(64)]
    off_diagonal = ~np.eye(num_languages, dtype=bool)
    return min(candidates, key=lambda code: (code @ code.T)[off_diagonal].max()).astype(
        np.int8
    )


@dataclass(frozen=True)
class _NgramBags:
    """Bag-of-n-grams features stored in two levels: words per bag and n-grams per distinct word."""

    offsets: np.ndarray
    codes: np.ndarray
    ngram_offsets: np.ndarray
    ngrams: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, offsets: np.ndarray) -> Self:
        vocab = words.vocabulary.wrapped(b" ", b" ")
        num_bytes = len(vocab.data)
        remaining_bytes = vocab.offsets[1:][
            offsets_to_parent_indices(vocab.offsets)
        ] - np.arange(num_bytes)
        padded = np.append(vocab.data, np.zeros(_LONGEST_NGRAM, np.uint8))
        packed = np.zeros(num_bytes, np.uint32)
        features = []
        for position in range(_LONGEST_NGRAM):
            packed = packed << 8 | padded[position : position + num_bytes]
            features.append(packed * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS)
        within_word = remaining_bytes[:, None] > np.arange(_LONGEST_NGRAM)
        ngram_offsets = lengths_to_offsets(np.minimum(remaining_bytes, _LONGEST_NGRAM))[
            vocab.offsets
        ]
        ngrams = np.column_stack(features)[within_word].astype(np.intp)
        return cls(offsets, words.codes.astype(np.intp), ngram_offsets, ngrams)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum one classifier's weights over the n-grams in each bag."""
        vocab_margins = segmented_reduce(
            np.add, weights.take(self.ngrams), self.ngram_offsets
        )
        return segmented_reduce(np.add, vocab_margins.take(self.codes), self.offsets)

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient from each bag's margin to the weights."""
        word_grads = np.repeat(margin_grads, np.diff(self.offsets))
        vocab_grads = np.bincount(self.codes, word_grads, len(self.ngram_offsets) - 1)
        ngram_grads = np.repeat(vocab_grads, np.diff(self.ngram_offsets))
        return np.bincount(self.ngrams, ngram_grads, 1 << _FEATURE_BITS)


def _fit_bit_classifiers(
    spark: SparkSession, snippets: _NgramBags, targets: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression per target column and return weights indexed by feature and bit."""

    def fit(labels: np.ndarray) -> np.ndarray:
        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            signed_margins = labels * snippets.margins(weights)
            loss = (
                np.logaddexp(0, -signed_margins).sum()
                + _REGULARISATION_STRENGTH / 2 * np.square(weights).sum()
            )
            return (
                loss,
                snippets.gradient(-labels * sigmoid(-signed_margins))
                + _REGULARISATION_STRENGTH * weights,
            )

        return minimize(loss_and_gradient, np.zeros(1 << _FEATURE_BITS), steps=30)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bit in batch["id"].to_pylist():
                yield pa.record_batch({"bit": [bit], "weights": [fit(targets[:, bit])]})

    bits = spark.range(targets.shape[1], numPartitions=targets.shape[1])
    classifiers = bits.mapInArrow(
        fit_partition, "bit bigint, weights array<double>"
    ).toArrow()
    return np.stack(classifiers.sort_by("bit")["weights"].to_numpy()).T
