"""Word shingles and their MinHash signatures, as Spark columns."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf
from daybook.llm.hashing import digests, ngram_hashes
from daybook.llm.ragged import Ragged, lengths_to_bounds, changes
from daybook.llm.words import Words

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest_1 bigint, digest_2 bigint, signature array<smallint>"
)

# Small enough for a block's shingles to stay in the CPU cache across all hash functions.
_SKETCH_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signatures for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text yields one shingle, and a text without words yields none. Two sets
    match if their Jaccard similarity is at least ``similarity``. Signatures have enough bands of
    ``band_rows`` rows to keep the false negative rate at that threshold at or below ``miss``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 5
    miss: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingles and bands cannot be empty")
        if not (0 < self.similarity <= 1 and 0 < self.miss < 1):
            raise ValueError("similarity and miss must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - self.similarity**self.band_rows
        return (
            math.ceil(math.log(self.miss / 2, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def hashes(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle set as an array of 64-bit hashes."""
        return block_udf(self._listed_sets, "shingles array<bigint>")(text)["shingles"]

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's size, 128-bit digest and MinHash signature."""
        return block_udf(self._sketches, _SKETCH_SCHEMA, _SKETCH_BLOCK_BYTES)(text)

    def buckets(self, signature: Column | str) -> Column:
        """Return an array with one LSH bucket hash per band."""
        starts = range(1, self.hashes + 1, self.band_rows)
        return F.array(
            *[
                F.xxhash64(F.lit(pos), F.slice(signature, pos, self.band_rows))
                for pos in starts
            ]
        )

    def may_link(self, signature: Column | str, other: Column | str) -> Column:
        """Return whether two signatures agree enough to be a candidate pair (Hoeffding's bound)."""
        tolerance = math.sqrt(math.log(2 / self.miss) / (2 * self.hashes))
        n_equal = F.size(
            F.array_remove(F.zip_with(signature, other, lambda a, b: a == b), False)
        )
        return n_equal >= (self.similarity - tolerance) * self.hashes

    def links(self, overlap, size, other_size):
        """Check the Jaccard threshold using integer arithmetic, on columns or NumPy arrays."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    def _sets(self, texts: pa.Array) -> Ragged:
        words = Words.of(pc.ascii_lower(texts)).hashes()
        padding = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = Ragged(
            np.insert(words.values, np.repeat(words.stops, padding), 0),
            lengths_to_bounds(words.lengths + padding),
        )
        shingles = Ragged(
            ngram_hashes(padded.values, self.shingle_words)[
                padded.windows(self.shingle_words)
            ],
            lengths_to_bounds(np.maximum(padded.lengths - self.shingle_words + 1, 0)),
        )
        for row in shingles:
            row.sort()
        is_first_occurrence = changes(shingles.values)
        is_first_occurrence[shingles.starts[shingles.lengths > 0]] = True
        return shingles.where(is_first_occurrence)

    def _listed_sets(self, texts: pa.Array) -> Columns:
        shingles = self._sets(texts)
        return {
            "shingles": Ragged(
                shingles.values.view(np.int64), shingles.bounds
            ).to_lists()
        }

    def _sketches(self, texts: pa.Array) -> Columns:
        shingles = self._sets(texts)
        nonempty_rows = np.flatnonzero(shingles.lengths)
        starts = shingles.starts[nonempty_rows]
        hashed = np.empty_like(shingles.values)
        minima = np.zeros((len(shingles), self.hashes), np.uint64)
        for hash_idx, (multiplier, offset) in enumerate(self._hash_functions()):
            np.multiply(shingles.values, multiplier, out=hashed)
            hashed += offset
            minima[nonempty_rows, hash_idx] = np.minimum.reduceat(hashed, starts)
        # Keep only 16 middle bits of each minimum, which is enough for equality checks.
        signatures = (minima >> np.uint64(16)).astype(np.uint16).view(np.int16)
        digest_1, digest_2 = digests(shingles.values, shingles.starts, shingles.stops)
        return {
            "n_shingles": shingles.lengths,
            "digest_1": digest_1,
            "digest_2": digest_2,
            "signature": pa.FixedSizeListArray.from_arrays(
                signatures.ravel(), self.hashes
            ),
        }

    def _hash_functions(self) -> np.ndarray:
        """Return odd coefficients of the universal hash ``(multiplier * x + offset) mod 2^64``."""
        seeds = np.arange(self.hashes)
        return digests(seeds, seeds, seeds + 1).view(np.uint64).T | np.uint64(1)
