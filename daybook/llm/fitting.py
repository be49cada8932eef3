"""Shared training utilities: bounded sampling of labelled rows and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLING_HASH_RANGE = 1 << 53


def lot(key: Column | str) -> Column:
    """Hash the key to a value in [0, 1) for deterministic sampling."""
    return F.pmod(F.xxhash64(key), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` for up to ``size`` hash-sampled documents.

    Labels other than 0 and 1 (including null) and documents with conflicting labels are excluded.
    """
    valid_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where(F.col("quality") == F.col("highest"))
        .drop("highest")
    )
    candidates = valid_labels.where(lot("doc_id") * valid_labels.count() < size)
    sampled_labels = candidates.orderBy(lot("doc_id")).limit(size)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to fixed-size Arrow lists."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Minimise a loss with Adam, given a function that maps parameters to their gradients."""
    params = [np.array(param, float) for param in initial_params]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grad_fn(*params)
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return params
