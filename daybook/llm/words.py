"""Tokenise a block of texts by splitting on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybook.llm.hashing import digests
from daybook.llm.ragged import Ragged, lengths_to_bounds, factorize, find_runs


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """Tokenised texts, encoded as indices into ``vocabulary``, the block's distinct words."""

    codes: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split strings into words. A null string has no words."""
        text_bytes = Ragged.of_bytes(texts)
        word_mask = is_word_byte(text_bytes.values)
        starts, stops = find_runs(word_mask, text_bytes.bounds)
        word_bytes = Ragged(
            text_bytes.values[word_mask], lengths_to_bounds(stops - starts)
        )
        codes, vocabulary = factorize(word_bytes.to_binaries())
        return cls(
            Ragged(codes, np.searchsorted(starts, text_bytes.bounds)), vocabulary
        )

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes, which are consistent across blocks."""
        return Ragged(
            self.digests()[0].view(np.uint64)[self.codes.values], self.codes.bounds
        )

    def digests(self) -> np.ndarray:
        """Return the digests of the words in the vocabulary."""
        word_bytes = Ragged.of_bytes(self.vocabulary)
        return digests(word_bytes.values, word_bytes.starts, word_bytes.stops)
