"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Each word has a fixed, sparse index vector with a few +1/-1 entries derived from its hash. A word's
context vector is the sum of its neighbours' index vectors over the whole corpus. Words are hashed
into the rows of a fixed-size table (the hashing trick), so model size is independent of the
corpus. Rare words have little context, so the vector is extended with the sum of the index
vectors of their characters.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf, iter_block_slices, map_batches
from daybook.llm.fitting import to_vectors
from daybook.llm.ragged import Ragged, changes
from daybook.llm.words import Words

ROWS = 1 << 15
DIMENSIONS = 48
SPELLING_DIMENSIONS = 16
SIGNS_PER_INDEX = 4

# A text's mean word and spelling vectors, plus four statistics: word vector variance, neighbour
# similarity, distinct word ratio and log length.
POOLED_SIZE = DIMENSIONS + SPELLING_DIMENSIONS + 4

_AXIS_COLUMNS = [f"axis_{dim}" for dim in range(DIMENSIONS)]
_WORDS_PER_BATCH = 1 << 14


def _build_byte_index_vectors() -> np.ndarray:
    """Build an index vector per byte. Lowercase, uppercase and digit bytes each share one."""
    vectors = np.random.default_rng(0).choice(
        [-1.0, 0, 0, 1], (256, SPELLING_DIMENSIONS)
    )
    for char_class in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        vectors[list(char_class.encode())] = vectors[ord(char_class[0])]
    vectors[0x80:], vectors[list(string.whitespace.encode())] = vectors[ord("a")], 0
    return vectors


_BYTE_INDEX_VECTORS = _build_byte_index_vectors()


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of ``ROWS`` unit vectors; a row is zero if its words lack neighbours."""

    table: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "WordVectors":
        """Fit on all adjacent word pairs in the corpus; each task builds one partial table."""
        schema = ", ".join(f"{name} bigint" for name in ["row", *_AXIS_COLUMNS])
        totals = (
            map_batches(documents.select("text"), _sum_context_vectors, schema)
            .groupBy("row")
            .agg(*[F.sum(axis).alias(axis) for axis in _AXIS_COLUMNS])
            .toArrow()
        )
        table = np.zeros((ROWS, DIMENSIONS))
        table[totals["row"].to_numpy()] = np.column_stack(
            [totals[axis] for axis in _AXIS_COLUMNS]
        )
        norms = np.linalg.norm(table, axis=1, keepdims=True)
        return cls((table / np.maximum(norms, 1)).astype(np.float32))

    def pooled(self, text: Column | str) -> Column:
        """Return a vector of ``POOLED_SIZE`` features per text, all zero if it has no words."""
        return block_udf(self._pooled_vectors, "vector array<float>")(text)["vector"]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the pooled feature vectors for a block of texts as a matrix."""
        word_hashes = Words.of(texts).hashes()
        table_indices = Ragged(
            _hashes_to_row_indices(word_hashes.values), word_hashes.bounds
        )
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        for vector, indices, data in zip(pooled, table_indices, Ragged.of_bytes(texts)):
            if len(indices):
                mean, similarity = self._mean_and_likeness(indices)
                spelling = (
                    np.bincount(data, minlength=256) @ _BYTE_INDEX_VECTORS / len(data)
                )
                distinct_ratio = changes(np.sort(indices)).sum() / len(indices)
                stats = [
                    1 - mean @ mean,
                    similarity,
                    distinct_ratio,
                    np.log1p(len(indices)),
                ]
                vector[:] = np.concatenate([mean, spelling, stats])
        return pooled

    def _mean_and_likeness(self, indices: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the mean vector and the mean fourth power of adjacent words' cosine similarity."""
        total, similarity = 0, 0
        for start in range(0, len(indices), _WORDS_PER_BATCH):
            vectors = self.table.take(
                indices[start : start + _WORDS_PER_BATCH + 1], axis=0
            )
            total += vectors[:_WORDS_PER_BATCH].sum(axis=0)
            squared_cosines = np.square(
                np.einsum("ij,ij->i", vectors[:-1], vectors[1:])
            )
            similarity += squared_cosines @ squared_cosines
        return total / len(indices), similarity / len(indices)

    def _pooled_vectors(self, texts: pa.Array) -> Columns:
        return {"vector": to_vectors(self.pool(texts))}


def _hashes_to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (ROWS - 1)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros((ROWS, DIMENSIONS), np.int64)
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"]):
            _accumulate_contexts(
                table.reshape(-1), Words.of(batch["text"][block_slice])
            )
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *table[nonzero_rows].T.copy()], ["row", *_AXIS_COLUMNS]
    )


def _accumulate_contexts(flat_table: np.ndarray, words: Words) -> None:
    hashes, seeds = words.digests()
    row_offsets = _hashes_to_row_indices(hashes) * DIMENSIONS
    bigram_starts = words.codes.windows(2)
    left = words.codes.values[bigram_starts]
    right = words.codes.values[bigram_starts + 1]
    targets = row_offsets[np.concatenate([left, right])]
    neighbours = np.concatenate([right, left])
    for i in range(SIGNS_PER_INDEX):
        random_bits = seeds >> (16 * i) & 0xFFFF
        axes = (random_bits >> 1) % DIMENSIONS
        signs = 1 - 2 * (random_bits & 1)
        np.add.at(flat_table, targets + axes[neighbours], signs[neighbours])
