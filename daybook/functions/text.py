"""Case- and accent-insensitive text comparison."""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combining diacritical marks and kana voicing marks.
ACCENT_PATTERN = "[\u0300-\u036f\u3099\u309a]"


def is_one_of(text: Column, *values: str) -> Column:
    """Check whether the text equals any value, ignoring case but not whitespace or accents."""
    return text.isin(*values) | text.rlike(
        rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z"
    )


def is_not_one_of(text: Column, values: Sequence[str]) -> Column:
    """Check whether the text matches no allowed value, ignoring case. Returns false for null."""
    return text.isNotNull() & ~is_one_of(text, *values)


def to_canonical_value(text: Column, values: Sequence[str]) -> Column:
    """Return the allowed value that matches the text case-insensitively, or null if none does."""
    canonical = F.when(text.isin(*values), text)
    for value in values:
        canonical = canonical.when(is_one_of(text, value), value)
    return canonical


def fold_case_and_accents(text: Column) -> Column:
    """Normalise the text to a case- and accent-insensitive key.

    Case folding maps final sigma to sigma, and strokes are treated as accents. Unlike a collated
    string, the key supports hash aggregation, which is several times faster.
    """
    lower = F.lower(text)
    folded = F.replace(
        F.translate(lower, *_build_accent_translation()), F.lit("ß"), F.lit("ss")
    )
    stripped = F.regexp_replace(folded, ACCENT_PATTERN, "")
    return F.when(F.octet_length(text) == F.length(text), lower).otherwise(stripped)


@cache
def _build_accent_translation() -> tuple[str, str]:
    translation = {}
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x3100))):
        folded = re.sub(
            ACCENT_PATTERN, "", unicodedata.normalize("NFD", letter)
        ).casefold()
        if len(folded) == 1 and _remove_stroke(folded) != letter:
            translation[letter] = _remove_stroke(folded)
    return "".join(translation), "".join(translation.values())


def _remove_stroke(letter: str) -> str:
    """Get the base letter from its Unicode name, as letters like ø and ł do not decompose."""
    match = re.fullmatch(
        r"LATIN SMALL LETTER (\w) WITH .*STROKE", unicodedata.name(letter, "")
    )
    return match[1].lower() if match else letter
