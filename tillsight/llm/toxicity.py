"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on token labels. These come from annotated spans when available, and otherwise
from weak supervision on document labels: a word in a toxic document is tagged toxic if it, or its
stem, occurs almost exclusively in toxic documents. Forward-backward computes each word's marginal
probability of being toxic. Consecutive likely toxic words form spans, and a logistic calibration
curve maps the sum and density of the marginals to a document score. Scores depend only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillsight.llm.arrays import (
    group_by_parent_index,
    merge_ranges,
    offsets_to_parent_indices,
    segmented_reduce,
    to_struct_array,
)
from tillsight.llm.batches import make_blockwise_udf
from tillsight.llm.crf import UNKNOWN, LinearChainCRF, TokenSequences
from tillsight.llm.frames import select_id_and_text
from tillsight.llm.hashing import HashSet, PrefixHashes, mix64
from tillsight.llm.learning import collect_stratified_sample, minimize, sigmoid
from tillsight.llm.texts import TextBuffer, WordSpans

THRESHOLD = 0.7

# Each word's features are the full word and its prefixes (stems) of these byte lengths.
_STEM_BYTES = (4, 5, 6, 7, 8)

# A feature indicates toxicity if it meets both thresholds: the ratio of its frequency in toxic
# documents to that in clean ones, and its log-likelihood ratio against the base rate.
_MIN_RATE_RATIO = 20
_MIN_EVIDENCE = 10

# Probabilities below this are ignored as noise, which would otherwise accumulate in long texts.
_NEGLIGIBLE_PROBABILITY = 0.05

_PREDICTION_TYPE = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF with its feature vocabulary and score calibration coefficients."""

    features: HashSet
    chain: LinearChainCRF
    curve: np.ndarray

    def judge(self, column: pa.Array) -> pa.StructArray:
        """Predict the toxicity score and toxic spans of each text."""
        texts = TextBuffer.of(column)
        words = WordSpans.of(texts)
        marginals = self.chain.marginals(_build_tokens(words, self.features))
        toxic_indices = np.flatnonzero(marginals > 0.5)
        span_offsets = merge_ranges(
            toxic_indices, toxic_indices + 1, words.owners(toxic_indices)
        )
        first = toxic_indices[span_offsets[:-1]]
        last = toxic_indices[span_offsets[1:] - 1]
        doc_indices = words.owners(first)
        spans = to_struct_array(
            start=texts.in_characters(words.starts[first], doc_indices),
            end=texts.in_characters(words.ends[last], doc_indices),
            probability=segmented_reduce(np.add, marginals[toxic_indices], span_offsets)
            / np.diff(span_offsets),
        )
        score = sigmoid(
            _build_calibration_features(marginals, words.offsets) @ self.curve
        )
        return to_struct_array(
            score=score, spans=group_by_parent_index(spans, doc_indices, len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_documents: int = 20_000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit the model on a bounded sample of the labelled documents.

    Rows with a null id, text or label are skipped, rows and texts are deduplicated, and other
    columns are ignored. If either class has no examples, the model predicts every text as clean.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic``, which is 0 or 1.
        spans: A column of ``labels`` that lists the toxic spans as structs of ``start`` and ``end``
            in code points. If omitted, token labels are inferred from the document labels.
        max_documents: Maximum number of training documents.
        max_bytes: Maximum size of the training text in bytes.
    """
    columns = ["doc_id", (col("toxic").cast("int") == 1).alias("label")]
    labels = labels.select(*columns, *([col(spans).alias("spans")] if spans else []))
    sample = collect_stratified_sample(docs, labels, max_documents, max_bytes)
    sample = sample.take(
        _deduplicate_by_minhash(
            WordSpans.of(TextBuffer.of(sample["text"].combine_chunks()))
        )
    )
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        fallback_crf = LinearChainCRF(np.zeros(0), np.tile([0.0, -30.0], (3, 1)))
        return ToxicityModel(
            HashSet(np.zeros(0, np.uint64)), fallback_crf, np.array([-30.0, 0, 0])
        )

    texts = TextBuffer.of(sample["text"].combine_chunks())
    words = WordSpans.of(texts)
    if spans:
        tags = _tag_from_annotations(texts, words, sample["spans"].combine_chunks())
    else:
        tags = _infer_tags_from_labels(words, is_toxic)
    features = HashSet(
        _hash_features(words.vocabulary)[:, words.codes[tags == 1]].ravel()
    )
    tokens = _build_tokens(words, features)
    train_mask = _select_informative_tokens(tokens)
    crf = LinearChainCRF.fit(
        tokens.only(train_mask), tags[train_mask], len(features), penalty=0.1, steps=60
    )
    curve = _fit_calibration_curve(
        _build_calibration_features(crf.marginals(tokens), words.offsets), is_toxic
    )
    return ToxicityModel(features, crf, curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the full text of each document, without a shuffle.

    Every input row is scored, including duplicates and rows with a null id. A null or empty text
    gets the same score as a text without toxic words, and no spans. Other columns are dropped.

    Returns:
        ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 if ``score >= threshold``, else 0), and
        ``spans``: ``start`` and ``end`` in code points and the words' mean ``probability``.
    """
    scored_df = select_id_and_text(docs).select(
        "doc_id", _predict_toxicity(model).alias("verdict")
    )
    predicted = (col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "verdict.score", predicted, "verdict.spans")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts as toxic, preserving all columns."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    return make_blockwise_udf(model.judge, _PREDICTION_TYPE)(col("text").cast("string"))


def _hash_features(vocabulary: TextBuffer) -> np.ndarray:
    """Return feature hashes, with one row for full words and one per stem length."""
    hashes = PrefixHashes(vocabulary.data)
    starts = vocabulary.offsets[:-1]
    ends = vocabulary.offsets[1:]
    stem_ends = [np.minimum(starts + size, ends) for size in _STEM_BYTES]
    feature_types = np.arange(len(stem_ends) + 1, dtype=np.uint64)[:, None]
    return mix64(hashes.of(starts, np.stack([ends, *stem_ends])) + feature_types)


def _build_tokens(words: WordSpans, features: HashSet) -> TokenSequences:
    hashes = _hash_features(words.vocabulary)
    feature_ids = np.full(hashes.shape, -1)
    feature_ids.put(*features.find(hashes.ravel()))
    token_indices = np.flatnonzero((feature_ids >= 0).any(axis=0)[words.codes])
    feature_ids = feature_ids[:, words.codes[token_indices]]
    is_first = np.zeros(len(words) + 1, bool)
    is_first[words.offsets] = True
    return TokenSequences(
        is_first[:-1],
        token_indices[np.nonzero(feature_ids >= 0)[1]],
        feature_ids[feature_ids >= 0],
    )


def _deduplicate_by_minhash(words: WordSpans) -> np.ndarray:
    """Return the index of one text per MinHash signature of five-word shingles.

    Near-duplicates of a toxic text would otherwise make all its rare words appear toxic.
    """
    padded = np.append(words.hashes(), np.zeros(4, np.uint64))
    signatures = segmented_reduce(
        np.minimum, PrefixHashes(padded).of_windows(5), words.offsets
    )
    return np.sort(np.unique(signatures, return_index=True)[1])


def _tag_from_annotations(
    texts: TextBuffer, words: WordSpans, spans: pa.ListArray
) -> np.ndarray:
    """Tag the words that overlap an annotated span."""
    doc_indices = offsets_to_parent_indices(words.offsets)
    doc_starts = texts.offsets[doc_indices]
    starts = doc_starts + texts.in_characters(words.starts, doc_indices)
    ends = doc_starts + texts.in_characters(words.ends, doc_indices)
    tags = np.zeros(len(words), np.int8)
    for doc_index, span in zip(
        pc.list_parent_indices(spans).to_pylist(), spans.flatten().to_pylist()
    ):
        doc_start, doc_end = texts.offsets[doc_index : doc_index + 2]
        start, end = np.clip(
            [doc_start + span["start"], doc_start + span["end"]], doc_start, doc_end
        )
        tags[ends.searchsorted(start, "right") : starts.searchsorted(end)] = 1
    return tags


def _infer_tags_from_labels(words: WordSpans, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token tags from document labels.

    A word in a toxic document is tagged toxic if any of its features indicates toxicity. Otherwise
    it is tagged clean if it also occurs in clean documents, or ``UNKNOWN`` for the CRF to infer.
    """
    doc_indices = offsets_to_parent_indices(words.offsets)
    vocab_size = len(words.vocabulary)
    term_docs, term_ids = np.divmod(
        np.unique(doc_indices * vocab_size + words.codes), vocab_size
    )
    toxic_doc_freq = np.bincount(term_ids, is_toxic[term_docs], vocab_size)
    clean_doc_freq = np.bincount(term_ids, ~is_toxic[term_docs], vocab_size)
    base_rate = (toxic_doc_freq.sum() + 1) / (len(term_ids) + 2)

    has_toxic_feature = np.zeros(vocab_size, bool)
    seen_in_clean = np.ones(vocab_size, bool)
    for hashes in _hash_features(words.vocabulary):
        feature_ids = np.unique(hashes, return_inverse=True)[1]
        n_toxic = np.bincount(feature_ids, toxic_doc_freq)
        n_clean = np.bincount(feature_ids, clean_doc_freq)
        toxic_rate = np.clip(n_toxic / (n_toxic + n_clean), 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        meets_rate_ratio = (
            n_toxic * (1 - base_rate) >= _MIN_RATE_RATIO * n_clean * base_rate
        )
        has_toxic_feature |= (meets_rate_ratio & (llr >= _MIN_EVIDENCE))[feature_ids]
        seen_in_clean &= (n_clean > 0)[feature_ids]
    toxic_doc_tags = np.select(
        [has_toxic_feature, seen_in_clean], [1, 0], UNKNOWN
    ).astype(np.int8)
    return toxic_doc_tags[words.codes] * is_toxic[doc_indices]


def _select_informative_tokens(tokens: TokenSequences) -> np.ndarray:
    """Return a mask of tokens with features, their neighbours, and periodic samples of the rest.

    Featureless tokens are identical to the CRF, so a sample of them is enough for training.
    """
    has_feature = np.bincount(tokens.holders, minlength=len(tokens.is_first)) > 0
    is_sampled = np.arange(len(has_feature)) % 512 < 16
    return has_feature | np.roll(has_feature, 1) | np.roll(has_feature, -1) | is_sampled


def _build_calibration_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return an intercept and log1p of the expected toxic words, per text and per 100 words."""
    expected_counts = segmented_reduce(
        np.add, marginals * (marginals >= _NEGLIGIBLE_PROBABILITY), offsets
    )
    density = 100 * expected_counts / np.maximum(np.diff(offsets), 100)
    return np.column_stack(
        [np.ones(len(expected_counts)), np.log1p(expected_counts), np.log1p(density)]
    )


def _fit_calibration_curve(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a monotonic logistic regression, squaring the slope parameters to keep them non-negative.

    The toxic class's total weight is capped at that of the clean class, so the class prior alone
    cannot push a score above 0.5.
    """
    weights = np.where(is_toxic, min(1 / is_toxic.mean() - 1, 1), 1)

    def to_coefficients(params: np.ndarray) -> np.ndarray:
        return np.append(params[0], np.square(params[1:]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = to_coefficients(params)
        log_odds = features @ coefs
        loss = (
            weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
            + 0.05 * coefs @ coefs
        )
        gradient = weights * (sigmoid(log_odds) - is_toxic) @ features + 0.1 * coefs
        return loss, gradient * np.append(1, 2 * params[1:])

    return to_coefficients(
        minimize(loss_and_gradient, np.array([-2.0, 1, 1]), steps=100)
    )
