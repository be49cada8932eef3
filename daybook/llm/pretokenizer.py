r"""Pre-tokenization for byte-level BPE: split texts into words that merges cannot cross.

Splitting is vectorised over a block using character classes, and matches the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A special token is a single word, and the text on each side of it is split independently.
"""

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from daybook.llm.ragged import Ragged, coverage_mask, factorize
from daybook.llm.words import Words, code_points

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@dataclass(frozen=True)
class Pretokenizer:
    """A pre-tokenizer backed by a character class lookup table and a special token regex."""

    classes: np.ndarray
    specials: re.Pattern | None

    @classmethod
    def of(cls, special_tokens: Iterable[bytes]) -> "Pretokenizer":
        """Build a pre-tokenizer that uses leftmost-longest matching for the special tokens."""
        pattern = b"|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        return cls(_character_classes(), re.compile(pattern) if pattern else None)

    def split(self, texts: pa.Array) -> Words:
        """Split each text losslessly into words; a null text yields no words."""
        data = Ragged.of_bytes(texts)
        offsets = np.append(
            np.flatnonzero(data.values & 0xC0 != 0x80), len(data.values)
        )
        special_spans = np.searchsorted(offsets, self._special_spans(data))
        forced_splits = np.zeros(len(offsets), bool)
        forced_splits[np.searchsorted(offsets, data.bounds)] = forced_splits[
            special_spans.ravel()
        ] = True

        splits = self._cuts(code_points(data.values), forced_splits)
        if len(special_spans):
            splits &= ~coverage_mask(
                len(splits), special_spans[:, 0] + 1, special_spans[:, 1]
            )
        bounds = offsets[splits]
        codes, vocabulary = factorize(Ragged(data.values, bounds).to_binaries())
        return Words(Ragged(codes, np.searchsorted(bounds, data.bounds)), vocabulary)

    def _special_spans(self, texts: Ragged) -> np.ndarray:
        data = texts.values.tobytes()
        ranges = pairwise(texts.bounds.tolist()) if self.specials else ()
        spans = [
            match.span()
            for bounds in ranges
            for match in self.specials.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(self, chars: np.ndarray, forced_splits: np.ndarray) -> np.ndarray:
        """Return a mask of splits before each character and after the last, forced or not."""
        classes = self.classes.take(chars)
        splits = forced_splits.copy()
        splits[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; attach it to the word if a space.
        is_whitespace = classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~forced_splits[1:-1]
        )
        splits[last_whitespace] = True
        splits[last_whitespace[chars[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((chars == ord("'")) & splits[:-1])
        for contraction in CONTRACTIONS:
            starts = apostrophes[apostrophes + len(contraction) <= len(chars)]
            for offset, letter in enumerate(contraction[1:], 1):
                starts = starts[
                    (chars[starts + offset] == ord(letter))
                    & ~forced_splits[starts + offset]
                ]
            splits[starts + 1], splits[starts + len(contraction)] = False, True
        return splits


@cache
def _character_classes() -> np.ndarray:
    """Classify code points with the tokenizers library, since classes vary by Unicode version."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in [
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ]:
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        classes[list(map(ord, members))] = char_class
    return classes
