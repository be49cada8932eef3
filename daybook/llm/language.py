"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 values. Each bit splits the languages into two groups and
has a binary classifier over hashed character n-grams. The predicted language is the one whose
codeword minimises the loss against the classifier margins, with each bit weighted by its
reliability for that language. A prediction is ambiguous if another codeword has a similar loss
or if the minimum loss is too high.

See Dietterich and Bakiri, "Solving multiclass learning problems via error-correcting output
codes" (1995), and Escalera et al., "Loss-weighted decoding for error-correcting output coding"
(2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf, map_blocks
from daybook.llm.corpus import to_valid_utf8
from daybook.llm.fitting import minimise_with_adam, lot, sigmoid, to_matrix, to_vectors
from daybook.llm.hashing import ngram_hashes
from daybook.llm.ragged import Ragged, lengths_to_bounds, row_sums
from daybook.llm.words import Words, code_points
from daybook.sources.folders import Scratch

UNDETERMINED = "und"

NGRAM_SIZES = (1, 2, 3)
FEATURE_BITS = 16

# A column with higher cardinality cannot hold language labels, and would not fit the model.
MAX_LANGUAGES = 512

# Smoothing probability for unseen n-grams. It is equal across languages, so it favours none.
UNSEEN_PROBABILITY = 1e-6

# Pseudo-count added to each text's length when averaging, which shrinks scores of short texts.
NEUTRAL_CHARACTERS = 10

_PREDICTION_SCHEMA = "language string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted ECOC model: language ``codewords``, bit reliabilities (``trust``) and per-bit
    classifiers. A prediction is ambiguous if its score is below ``min_score`` or its mean loss
    per bit exceeds ``max_loss``; uninformative classifiers have a loss of 0.69."""

    languages: Sequence[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    min_score: float = 0.6
    max_loss: float = 0.65

    @classmethod
    def fit(cls, documents: DataFrame, sample_size: int = 8000) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang`` from about ``sample_size`` hash-sampled documents.

        The sample is stratified equally by language. Documents with a null ``lang`` or no letters
        are ignored; if none remain, the model always predicts ``und``.
        """
        labelled = documents.where(F.col("lang").isNotNull()).select(
            "doc_id", "lang", "text"
        )
        with Scratch(documents.sparkSession) as scratch:
            sample = scratch.stage(_sample_balanced(labelled, sample_size))
            languages = sorted(
                row.lang for row in sample.select("lang").distinct().collect()
            )
            codebook = codewords(len(languages))
            weights = _log_likelihood_ratios(
                _collect_ngram_counts(sample, languages), codebook
            )
            bit_scores = block_udf(
                partial(_compute_bit_score_columns, weights), "bits array<double>"
            )("text")
            scored_sample = (
                sample.select("lot", "lang", bit_scores["bits"].alias("bits"))
                .orderBy("lot", "lang", "bits")
                .limit(sample_size)
                .toArrow()
            )
        class_ids = pc.index_in(
            scored_sample["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        bit_scores = to_matrix(
            scored_sample["bits"].combine_chunks(), codebook.shape[1]
        )
        slopes, biases = _fit_calibration(bit_scores, codebook[class_ids] > 0)
        correct = (bit_scores * slopes + biases) * codebook[class_ids] > 0
        return cls(
            languages,
            codebook,
            _compute_bit_reliability(correct, class_ids, len(codebook)),
            weights * slopes,
            biases,
        )

    def guess(self, text: Column | str) -> Column:
        """Return the prediction as a struct of ``language``, ``score`` (0 to 1) and ``ambiguous``.

        Text that is null or has no letters yields an ambiguous ``und`` with score 0. Ties between
        languages are broken alphabetically.
        """
        return block_udf(self._guesses, _PREDICTION_SCHEMA)(to_valid_utf8(text))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``guess`` fields per row, including duplicate and null ids."""
        predictions = documents.select("doc_id", self.guess("text").alias("guess"))
        return predictions.select("doc_id", "guess.*")

    def drop_unidentified(self, documents: DataFrame) -> DataFrame:
        """Filter out rows whose language is ambiguous, preserving all columns."""
        return documents.where(~self.guess("text")["ambiguous"])

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return each codeword's reliability-weighted logistic loss for each row of margins."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_set = self.codewords > 0
        return (
            positive_loss @ (self.trust * is_set).T
            + negative_loss @ (self.trust * ~is_set).T
        )

    def _guesses(self, texts: pa.Array) -> Columns:
        losses = self.losses(_compute_bit_scores(self.weights, texts) + self.biases)
        min_loss = losses.min(axis=1)
        scores = 1 / np.exp(len(self.biases) * (min_loss[:, None] - losses)).sum(axis=1)
        classifiable = _has_letter(texts) & bool(self.languages)
        labels = np.array([UNDETERMINED, *self.languages], object)
        return {
            "language": labels[np.where(classifiable, losses.argmin(axis=1) + 1, 0)],
            "score": scores * classifiable,
            "ambiguous": ~classifiable
            | (scores < self.min_score)
            | (min_loss > self.max_loss),
        }


def codewords(n_classes: int) -> np.ndarray:
    """Build +1/-1 codewords with a pairwise Hamming distance of at least half their length.

    Uses an exhaustive code for up to six classes, and Hadamard matrix rows otherwise.
    """
    if n_classes <= 1:
        return np.ones((1, 1))
    rows = np.arange(n_classes)[:, None]
    if n_classes <= 6:
        bits = np.arange(1, 1 << (n_classes - 1)) >> rows & 1
    else:
        common_bits = rows & np.arange(1, 1 << (n_classes - 1).bit_length())
        bits = np.vectorize(lambda x: int(x).bit_count() & 1)(common_bits)
    return 1.0 - 2.0 * bits


def _sample_balanced(labelled: DataFrame, size: int) -> DataFrame:
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    count_map = F.create_map(
        *[F.lit(value) for pair in counts.items() for value in pair]
    )
    stratum_scale = count_map.cast("map<string, bigint>")[F.col("lang")] * len(counts)
    return (
        labelled.withColumn("lot", lot(F.struct("doc_id", "text")) * stratum_scale)
        .where(F.col("lot") < size)
        .select("lot", "lang", to_valid_utf8("text").alias("text"))
        .where(F.col("text").rlike(r"\p{L}"))
        .distinct()
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _extract_ngram_features(vocabulary: pa.Array) -> Ragged:
    """Return hashed n-gram features for each word, with one row per starting character.

    Words are lowercased, reduced to letters and padded with spaces. Feature 0 means no n-gram.
    """
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    letters = pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}]+", "")
    padded = pc.if_else(
        pc.equal(letters, ""), "", pc.binary_join_element_wise(" ", " ", letters)
    )
    words = Ragged(
        code_points(Ragged.of_bytes(padded).values),
        lengths_to_bounds(pc.utf8_length(padded).to_numpy()),
    )
    remaining = np.repeat(words.stops, words.lengths) - np.arange(len(words.values))
    features = [
        (ngram_hashes(words.values, size) >> np.uint64(64 - FEATURE_BITS))
        * (remaining >= size)
        for size in NGRAM_SIZES
    ]
    return Ragged(np.stack(features).astype(np.int64).T, words.bounds)


def _collect_ngram_counts(sample: DataFrame, languages: Sequence[str]) -> np.ndarray:
    sorted_sample = sample.sortWithinPartitions("lang")
    totals = (
        map_blocks(
            sorted_sample, _count_block_ngrams, "lang string, gram int, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((max(len(languages), 1), 1 << FEATURE_BITS))
    class_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[class_ids, totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_block_ngrams(block: pa.RecordBatch) -> Columns:
    columns = {"lang": [], "gram": [], "n": []}
    for language in block["lang"].unique().to_pylist():
        words = Words.of(block["text"].filter(pc.equal(block["lang"], language)))
        ngrams = _extract_ngram_features(words.vocabulary)
        frequencies = np.repeat(
            np.bincount(words.codes.values), ngrams.lengths * len(NGRAM_SIZES)
        )
        counts = np.bincount(ngrams.values.ravel(), frequencies).astype(np.int64)
        feature_ids = np.flatnonzero(counts[1:]) + 1
        columns["lang"] += [language] * len(feature_ids)
        columns["gram"] += feature_ids.tolist()
        columns["n"] += counts[feature_ids].tolist()
    return columns


def _log_likelihood_ratios(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of positive to negative languages per n-gram and bit."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    positive_log_probs, negative_log_probs = (
        np.log(probs.T @ (mask / np.maximum(mask.sum(axis=0), 1)) + UNSEEN_PROBABILITY)
        for mask in (codebook > 0, codebook < 0)
    )
    return (positive_log_probs - negative_log_probs).astype(np.float32)


def _compute_bit_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the mean weight per character for each text and bit, scoring distinct words once."""
    words = Words.of(texts)
    ngrams = _extract_ngram_features(words.vocabulary)
    codes = words.codes
    word_scores = row_sums(
        sum(weights.take(column, axis=0) for column in ngrams.values.T), ngrams.bounds
    )
    char_counts = (
        row_sums(ngrams.lengths[codes.values], codes.bounds) + NEUTRAL_CHARACTERS
    )
    return (
        row_sums(word_scores.take(codes.values, axis=0), codes.bounds)
        / char_counts[:, None]
    )


def _compute_bit_score_columns(weights: np.ndarray, texts: pa.Array) -> Columns:
    return {"bits": to_vectors(_compute_bit_scores(weights, texts))}


def _fit_calibration(
    scores: np.ndarray, is_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a slope and bias per bit to calibrate its scores to log odds (Platt scaling)."""

    def grad_fn(slopes: np.ndarray, biases: np.ndarray) -> list[np.ndarray]:
        errors = sigmoid(scores * slopes + biases) - is_set
        return [
            (errors * scores).sum(axis=0) + 0.1 * (slopes - 1),
            errors.sum(axis=0) + biases,
        ]

    n_bits = scores.shape[1]
    slopes, biases = minimise_with_adam(
        grad_fn, [np.ones(n_bits), np.zeros(n_bits)], steps=100, rate=0.3
    )
    return slopes.astype(np.float32), biases


def _compute_bit_reliability(
    correct: np.ndarray, class_ids: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return each bit's smoothed accuracy per language, normalised to sum to 1 per language."""
    correct_counts = np.ones((n_classes, correct.shape[1]))
    np.add.at(correct_counts, class_ids, correct)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
