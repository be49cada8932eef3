"""Line-level statistics and features for a block of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.hashing import ngram_hashes
from daybook.llm.ragged import Ragged, coverage_mask, factorize, repeats, row_sums
from daybook.llm.words import Words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'"

FEATURES = (
    "constant",
    "length",
    "word_length",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "repeated_share",
    "ends_sentence",
    "is_duplicate",
    "is_outermost",
)

_CHAR_CLASSES = _OTHER, _UPPER, _DIGIT, _SYMBOL, _PUNCTUATION, _NO_CHARACTER = range(6)


def _build_byte_classes() -> np.ndarray:
    """Map bytes to character classes. Whitespace and UTF-8 continuation bytes are not counted."""
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[0x80:0xC0] = _NO_CHARACTER
    for characters, char_class in [
        (string.whitespace, _NO_CHARACTER),
        (string.ascii_uppercase, _UPPER),
        (string.digits, _DIGIT),
        (string.punctuation, _PUNCTUATION),
        (SYMBOLS, _SYMBOL),
    ]:
        byte_classes[list(characters.encode())] = char_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Lines:
    """Per-line statistics for texts split on line feeds; ``bounds`` groups the lines by text."""

    bounds: np.ndarray
    words: np.ndarray
    characters: np.ndarray
    repeated_words: np.ndarray
    duplicate: np.ndarray
    ends_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Compute line statistics. The texts must not be null."""
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        bounds = split.offsets.to_numpy().astype(np.int64)
        words = Words.of(lines)
        has_words = words.codes.lengths > 0
        word_bytes = Ragged.of_bytes(words.vocabulary)
        is_terminal = np.isin(
            word_bytes.values[word_bytes.stops - 1], list(SENTENCE_ENDS.encode())
        )
        ends_sentence = np.zeros_like(has_words)
        ends_sentence[has_words] = is_terminal[
            words.codes.values[words.codes.stops[has_words] - 1]
        ]
        return cls(
            bounds,
            words.codes.lengths,
            _count_character_classes(Ragged.of_bytes(lines)),
            row_sums(
                _repeated_trigram_mask(words.codes.joined(bounds)), words.codes.bounds
            ),
            has_words & _is_duplicate(Ragged(factorize(lines)[0], bounds)),
            ends_sentence,
        )

    @property
    def word_chars(self) -> np.ndarray:
        """The number of code points in each line's words."""
        return self.characters[:, :_NO_CHARACTER].sum(axis=1)

    @property
    def symbols(self) -> np.ndarray:
        """The number of ``SYMBOLS`` characters in each line."""
        return self.characters[:, _SYMBOL]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return row_sums(values, self.bounds)

    def features(self) -> Ragged:
        """Return a row of ``FEATURES`` for each non-blank line, grouped by text."""
        nonblank = Ragged(np.arange(len(self.words)), self.bounds).where(self.words > 0)
        line_idx = nonblank.values
        text_idx = nonblank.owners()
        n_words = self.words[line_idx]
        n_chars = self.word_chars[line_idx]
        class_shares = (
            self.characters[line_idx, _UPPER:_NO_CHARACTER] / n_chars[:, None]
        )
        positions = np.arange(len(line_idx))
        columns = [
            np.ones(len(line_idx)),
            np.log(n_words) / 3 - 1,
            np.log(n_chars / n_words) / 2 - 1,
            np.minimum(4 * class_shares, 1),
            self.repeated_words[line_idx] / n_words,
            self.ends_sentence[line_idx],
            self.duplicate[line_idx],
            (positions == nonblank.starts[text_idx])
            | (positions == nonblank.stops[text_idx] - 1),
        ]
        return Ragged(np.column_stack(columns), nonblank.bounds)


def _count_character_classes(lines: Ragged) -> np.ndarray:
    bins = lines.owners() * len(_CHAR_CLASSES) + _BYTE_CLASSES[lines.values]
    return np.bincount(bins, minlength=len(lines) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct pair of small integers, in order of first appearance."""
    return factorize(first << 32 | second)[0]


def _is_duplicate(texts: Ragged) -> np.ndarray:
    codes = _factorize_pairs(texts.owners(), texts.values)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _repeated_trigram_mask(texts: Ragged) -> np.ndarray:
    starts = texts.windows(3)
    # Prefilter by hash so only the few trigrams with a repeated hash need an exact comparison.
    text_idx = texts.owners()
    hashes = ngram_hashes(texts.values, 3).view(np.int64) + text_idx
    starts = starts[repeats(hashes[starts])[0]]
    trigram_codes = text_idx[starts]
    for offset in range(3):
        trigram_codes = _factorize_pairs(trigram_codes, texts.values[starts + offset])
    repeated_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    return coverage_mask(len(texts.values), repeated_starts, repeated_starts + 3)
