"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from tillsight.llm.frames import select_id_and_text
from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def collect_stratified_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a bounded sample of distinct, untruncated texts with roughly equal bytes per label.

    Sampling is based on text hashes, so it is independent of ids, row order and partitioning.
    Selecting the sample shuffles only hashes and sizes, not the texts.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Null and empty texts are never sampled.
        labels: ``doc_id``, ``label`` and any passthrough columns. Null labels are ignored.
        max_documents: Maximum number of texts to return.
        max_bytes: Maximum total bytes of text. Texts larger than a quarter of this are excluded.

    Returns:
        An Arrow table with ``text``, ``label`` and the passthrough columns.
    """
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    candidates = materialize(
        texts.select("doc_id", "digest", octet_length("text").alias("size"))
        .filter(col("size").between(1, max_bytes // 4))
        .join(labels.filter(col("label").isNotNull()).distinct(), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    label_sizes = materialize(
        candidates.groupBy("label").agg(F.sum("size").alias("label_size"))
    )
    # Estimate how many bytes with the same label precede each text in hash order.
    preceding_bytes = pmod("digest", lit(2**32)) / 2**32 * col("label_size")
    sample = lookup_join(candidates, label_sizes, "label").filter(
        preceding_bytes <= 4 * max_bytes
    )
    sample = sample.orderBy(preceding_bytes, *candidates.columns).limit(max_documents)
    sample = sample.drop("label_size").toArrow()
    sample = sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_bytes)

    sample_digests = docs.sparkSession.createDataFrame(sample.select(["digest"]))
    sample_texts = texts.join(broadcast(sample_digests), "digest", "left_semi").select(
        "digest", "text"
    )
    sample_texts = sample_texts.distinct().toArrow().sort_by("digest")
    indices = np.searchsorted(
        sample_texts["digest"].to_numpy(), sample["digest"].to_numpy()
    )
    return sample.drop_columns(["digest", "size"]).append_column(
        "text", sample_texts["text"].take(indices)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(objective: Objective, x0: np.ndarray, steps: int) -> np.ndarray:
    """Minimise a smooth objective with L-BFGS. The objective must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=8)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(20):
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value < value + 1e-4 * step_size * _dot(gradient, direction):
                break
        else:
            break
        step = step_size * direction
        grad_delta = next_gradient - gradient
        if _dot(step, grad_delta) > 0:
            history.append((step, grad_delta))
        x = x + step
        improvement = value - next_value
        value = next_value
        gradient = next_gradient
        if improvement < 1e-6 * max(abs(value), 1):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion using the most recent steps and gradient differences."""
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - _dot(grad_delta, result) / _dot(step, grad_delta)) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose rounding does not depend on the number of threads."""
    return float(np.einsum("i,i", left, right))
