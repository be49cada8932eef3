"""Detect benchmark text in training documents by winnowing, using only built-in Spark functions.

The minimum k-gram hash in each window of words is its fingerprint. A window shared by a document
and a benchmark item has the same fingerprint in both, so joining on fingerprints has no false
negatives, even though a document has only about two fingerprints per seven words. Each candidate
match (seed) is then extended to the surrounding windows, which are verified word for word.

Full texts are read once and never shuffled: a bitmap filter discards nearly all fingerprints
absent from the benchmark, and the rest enter the join with only a few words of context.

See Schleimer et al., "Winnowing: local algorithms for document fingerprinting" (2003).
See ``daybook.llm.corpus`` for how null and duplicate ids are handled.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import bind, indices, join_slice
from daybook.llm.corpus import (
    ROW_KEY_COLUMNS,
    to_keyed_documents,
    to_keyed_texts,
    decode_null_key,
)
from daybook.operators.joins import look_up
from daybook.sources.folders import Scratch, stage

# After ASCII lowercasing, a word is a sequence of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The bitmap filter has one 8-byte cell per benchmark window, up to this limit. A larger benchmark
# only increases the number of false positives that reach the join.
MAX_SIEVE_CELLS = 1 << 20


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinting scheme that detects every shared sequence of ``guarantee`` words."""

    guarantee: int

    @property
    def gram(self) -> int:
        """Number of words per k-gram."""
        return (self.guarantee + 1) // 2

    @property
    def width(self) -> int:
        """Number of k-grams per window, and thus the maximum number of windows per fingerprint."""
        return self.guarantee - self.gram + 1

    def fingerprints(self, words: Column) -> Column:
        """Return an array pairing each ``fingerprint`` with ``at``, its first window's index."""

        def hash_gram(pos: Column) -> Column:
            return F.xxhash64(*[words[pos + n] for n in range(self.gram)])

        return bind(
            F.transform(indices(F.size(words) - self.gram + 1), hash_gram), self._winnow
        )

    def _winnow(self, gram_hashes: Column) -> Column:
        window_starts = indices(F.size(gram_hashes) - self.width + 1)

        def get_min_hash(pos: Column) -> Column:
            hashes = [gram_hashes[pos + n] for n in range(self.width)]
            return F.least(*hashes) if self.width > 1 else hashes[0]

        def select_fingerprints(minima: Column) -> Column:
            def is_new(pos: Column) -> Column:
                prev_min = F.get(minima, pos - 1)
                return (
                    (pos == 0)
                    | (minima[pos] != prev_min)
                    | (F.get(gram_hashes, pos - 1) == prev_min)
                )

            return F.transform(
                F.filter(window_starts, is_new),
                lambda pos: F.struct(pos.alias("at"), minima[pos].alias("fingerprint")),
            )

        return bind(F.transform(window_starts, get_min_hash), select_fingerprints)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated ``spans`` and matched ``item_ids``.

    A word is contaminated if it is part of a match with ``window`` consecutive words of a
    benchmark item, or with an entire shorter item. Spans are merged, half-open ranges of
    zero-based word offsets. Null text has no words, and items without words never match. Items
    with a null id can match but are omitted from ``item_ids``; duplicate item ids are listed once.
    Other columns are ignored. An empty benchmark produces no matches, and empty ``documents``
    produces no rows.
    """
    return _compute_contamination(documents, benchmark, window).select(
        decode_null_key(F.col("id")).alias("doc_id"), "n_words", "spans", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated_df = _compute_contamination(documents, benchmark, window).where(
        F.size("spans") > 0
    )
    # Staging gives the keys a known size, so Spark can broadcast them when small instead of
    # shuffling the texts.
    keys_df = stage(contaminated_df.select(*ROW_KEY_COLUMNS).distinct())
    return (
        to_keyed_documents(documents)
        .join(keys_df, ROW_KEY_COLUMNS, "left_anti")
        .select("document.*")
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    # Short items need denser fingerprints. Documents are fingerprinted only with the schemes
    # that at least one item uses.
    schemes = [Winnowing(window >> shift) for shift in range(window.bit_length())]
    texts = to_keyed_texts(documents)
    with Scratch(documents.sparkSession) as scratch:
        windows_df = scratch.stage(_build_benchmark_windows(benchmark, window, schemes))
        counts = dict(windows_df.groupBy("guarantee").count().collect())
        bitmap_filter = _build_bitmap_filter(
            windows_df, min(sum(counts.values()) + 1, MAX_SIEVE_CELLS)
        )
        used_schemes = [
            scheme for scheme in schemes if scheme.guarantee in counts
        ] or schemes[:1]
        seeds_df = scratch.stage(
            _find_seeds(texts, used_schemes, bitmap_filter, window)
        )
        matches_df = scratch.stage(_extend_seeds(seeds_df, windows_df))
        item_ids_df = (
            matches_df.select(*ROW_KEY_COLUMNS, "phrase")
            .distinct()
            .join(windows_df, "phrase")
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        contaminated_df = _merge_spans(matches_df).join(item_ids_df, ROW_KEY_COLUMNS)
        array_cols = {
            name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
        }
        return stage(
            look_up(
                seeds_df.drop("seeds"), contaminated_df, *ROW_KEY_COLUMNS
            ).withColumns(array_cols)
        )


def _extract_words(text: str) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(WORD_PATTERN), 0
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, schemes: Sequence[Winnowing]
) -> DataFrame:
    """Return each window's ``phrase`` and first fingerprint from the sparsest applicable scheme."""

    def build_phrases(words: Column) -> Column:
        size = F.least(F.size(words), F.lit(window))
        starts = indices(F.when(size > 0, F.size(words) - size + 1).otherwise(0))
        return F.transform(starts, lambda pos: join_slice(words, pos, pos + size))

    def build_fingerprint(scheme: Winnowing) -> Column:
        return F.struct(
            F.lit(scheme.guarantee).alias("guarantee"),
            F.lit(scheme.width).alias("width"),
            scheme.fingerprints(F.col("words"))[0]["fingerprint"].alias("fingerprint"),
        )

    size = F.size("words")
    sparsest = F.coalesce(
        *[
            F.when(size >= scheme.guarantee, build_fingerprint(scheme))
            for scheme in schemes
        ]
    )
    return (
        benchmark.select(
            "item_id",
            F.explode(bind(_extract_words("text"), build_phrases)).alias("phrase"),
        )
        .distinct()
        .withColumn("words", F.split("phrase", " "))
        .select("item_id", "phrase", size.alias("size"), sparsest.alias("choice"))
        .select("item_id", "phrase", "size", "choice.*")
    )


def _build_bitmap_filter(
    windows_df: DataFrame, n_cells: int
) -> Callable[[Column], Column]:
    """Build a fingerprint membership test from a bitmap of 64-bit cells (no false negatives)."""

    def locate_bit(fingerprint: Column) -> tuple[Column, Column]:
        cell = F.pmod(F.shiftright(fingerprint, 6), F.lit(n_cells))
        return cell.cast("int"), fingerprint.bitwiseAND(63).cast("int")

    cell, bit = locate_bit(F.col("fingerprint"))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    cell_masks = dict(windows_df.groupBy(cell).agg(F.bit_or(mask)).collect())
    bitmap = F.from_json(
        F.lit(str([cell_masks.get(n, 0) for n in range(n_cells)])), "array<bigint>"
    )

    def might_contain(fingerprint: Column) -> Column:
        cell, bit = locate_bit(fingerprint)
        return F.getbit(bitmap[cell], bit) == 1

    return might_contain


def _find_seeds(
    texts: DataFrame,
    schemes: Sequence[Winnowing],
    bitmap_filter: Callable[[Column], Column],
    window: int,
) -> DataFrame:
    """Return each row's fingerprints that pass the bitmap filter, with their context words."""
    context_size = Winnowing(window).width + window - 1

    def build_seeds(words: Column) -> Column:
        def with_context(seed: Column) -> Column:
            stop = F.least(seed["at"] + context_size, F.size(words))
            return seed.withField("context", join_slice(words, seed["at"], stop))

        fingerprints = F.concat(*[scheme.fingerprints(words) for scheme in schemes])
        seeds = F.filter(fingerprints, lambda x: bitmap_filter(x["fingerprint"]))
        n_words = F.size(words).cast("bigint")
        return F.struct(
            n_words.alias("n_words"), F.transform(seeds, with_context).alias("seeds")
        )

    return texts.select(
        *ROW_KEY_COLUMNS,
        F.inline(F.transform(F.array(_extract_words("text")), build_seeds)),
    )


def _extend_seeds(seeds_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return exact benchmark window matches around the seeds, with ``start`` and ``stop``."""
    words = F.split("context", " ")
    offset = F.col("offset")
    size = F.col("size")
    return (
        seeds_df.select(*ROW_KEY_COLUMNS, F.inline("seeds"))
        .join(
            windows_df.select("fingerprint", "size", "width").distinct(), "fingerprint"
        )
        .withColumn(
            "offset", F.explode(indices(F.least("width", F.size(words) - size + 1)))
        )
        .select(
            *ROW_KEY_COLUMNS,
            (F.col("at") + offset).alias("start"),
            (F.col("at") + offset + size).alias("stop"),
            F.array_join(F.slice(words, offset + 1, size), " ").alias("phrase"),
        )
        .join(windows_df, "phrase", "left_semi")
        .distinct()
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("number", F.count_if("after_gap").over(window_spec))
        .groupBy(*ROW_KEY_COLUMNS, "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
