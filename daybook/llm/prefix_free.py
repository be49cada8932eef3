"""Suffix array construction using prefix-free parsing.

A *trigger* is a content-defined window of bytes. A *phrase* runs from the start of one trigger
to the end of the next. No phrase suffix longer than a trigger is a proper prefix of another, so
suffixes of the text can be ordered by the remainder of their phrases, with ties broken by the
rest of the parse.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019). The triggers are the
closed syncmers of Edgar (2021), whose spacing is bounded: any substring of ``depth`` bytes
contains the entire remainder of the phrase in which it starts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.hashing import ngram_hashes, sliding_minima
from daybook.llm.ragged import Ragged, changes, factorize, concat_ranges

MIN_DEPTH, MAX_DEPTH = 3, 1000


@dataclass(frozen=True)
class Parse:
    """The phrases of a block. Phrase ``i`` is in text ``rows[i]`` and begins at byte ``starts[i]``.

    Its closing trigger begins ``leads[i]`` bytes later. Of the suffixes that start before that
    trigger, the first ``sizes[i]`` are at least ``depth`` bytes long.
    """

    rows: np.ndarray
    starts: np.ndarray
    leads: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in ascending order, each stored as a phrase index and an offset into that phrase.

    ``ties`` marks suffixes whose first ``depth`` bytes equal those of the previous suffix.
    """

    phrases: np.ndarray
    offsets: np.ndarray
    ties: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParsing:
    """A prefix-free parser for sorting suffixes by their first ``depth`` bytes."""

    depth: int

    def __post_init__(self):
        if not MIN_DEPTH <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"the length must be {MIN_DEPTH} to {MAX_DEPTH}, not {self.depth}"
            )

    @property
    def gram(self) -> int:
        """The rolling hash window size in bytes."""
        return min(8, max(1, self.depth // 4))

    @property
    def gap(self) -> int:
        """The maximum distance to the next trigger in bytes."""
        return (self.depth - self.gram) // 2

    @property
    def trigger(self) -> int:
        """The trigger length in bytes."""
        return self.gap + self.gram

    def parse(self, texts: Ragged) -> Parse:
        """Split texts at triggers: windows whose first or last n-gram has the minimum hash."""
        hashes = (ngram_hashes(texts.values, self.gram) >> np.uint64(32)).astype(
            np.uint32
        )
        minima = sliding_minima(hashes, self.gap + 1)[: -self.gap]
        triggers = np.flatnonzero(
            (minima == hashes[: -self.gap]) | (minima == hashes[self.gap :])
        )
        boundaries = np.sort(
            np.concatenate([texts.starts[texts.lengths > 0], triggers])
        )
        rows = np.searchsorted(texts.bounds, boundaries, "right") - 1
        n_remaining = texts.stops[rows] - self.depth + 1 - boundaries
        is_valid = changes(boundaries) & (n_remaining > 0)
        starts = boundaries[is_valid]
        trigger_offsets = triggers[np.searchsorted(triggers, starts, "right")] - starts
        return Parse(
            rows[is_valid],
            starts,
            trigger_offsets,
            np.minimum(trigger_offsets, n_remaining[is_valid]),
        )

    def suffix_array(
        self, phrases: pa.Array, lookaheads: pa.Array, sizes: np.ndarray
    ) -> SuffixArray:
        """Sort the first ``sizes[i]`` suffixes of each phrase, extended by its lookahead.

        A lookahead holds the bytes after the phrase, up to the comparison depth. Because phrases
        are prefix-free, sorting by these bytes is equivalent to sorting suffixes of the parse.
        """
        codes, dictionary = factorize(phrases)
        dictionary_ranks = self._dictionary_ranks(Ragged.of_bytes(dictionary))
        lookahead_bytes = _to_padded_matrix(
            Ragged.of_bytes(lookaheads), self.depth - self.trigger
        )
        parse_ranks = _ranks(lookahead_bytes)

        phrase_ids = np.repeat(np.arange(len(sizes)), sizes)
        offsets = concat_ranges(np.zeros_like(sizes), sizes)
        ranks = dictionary_ranks.values[
            dictionary_ranks.starts[codes[phrase_ids]] + offsets
        ]
        order = np.argsort(ranks * len(sizes) + parse_ranks[phrase_ids])
        phrase_ids = phrase_ids[order]
        offsets = offsets[order]

        is_tie = ~changes(ranks[order])
        tie_indices = np.flatnonzero(is_tie)
        phrase_lcp = (
            dictionary_ranks.lengths[codes[phrase_ids[tie_indices]]]
            - offsets[tie_indices]
            + self.trigger
        )
        lookahead_lcp = _common_prefix_lengths(
            lookahead_bytes[phrase_ids[tie_indices - 1]],
            lookahead_bytes[phrase_ids[tie_indices]],
        )
        is_tie[tie_indices] = phrase_lcp + lookahead_lcp >= self.depth
        return SuffixArray(phrase_ids, offsets, is_tie)

    def _dictionary_ranks(self, dictionary: Ragged) -> Ragged:
        """Rank all phrase suffixes longer than a trigger, returning one row of ranks per phrase."""
        max_length = self.gap + self.trigger
        suffixes = sliding_window_view(
            _to_padded_matrix(dictionary, self.gap + max_length), max_length, axis=1
        )
        trigger_offsets = dictionary.lengths - self.trigger
        ranks = _ranks(suffixes[np.arange(self.gap + 1) < trigger_offsets[:, None]])
        return Ragged(
            ranks, dictionary.bounds - self.trigger * np.arange(len(dictionary) + 1)
        )


def _to_padded_matrix(strings: Ragged, width: int) -> np.ndarray:
    matrix = np.zeros((len(strings), width), np.uint8)
    matrix[np.arange(width) < strings.lengths[:, None]] = strings.values
    return matrix


def _ranks(matrix: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of bytes; equal rows share a rank."""
    return np.unique(matrix.view(f"S{matrix.shape[1]}").ravel(), return_inverse=True)[1]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
