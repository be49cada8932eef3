"""Document quality filtering based on line-level boilerplate detection.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, using
the line's features and its neighbours' labels. Training labels come from document quality labels:
all lines of a low-quality document are boilerplate, as are the lines of a high-quality document
that recur across the corpus. Inference takes one pass over the texts and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf, map_blocks
from daybook.llm.corpus import to_valid_utf8
from daybook.llm.crf import ChainCrf
from daybook.llm.fitting import sample_labelled_documents, to_matrix, to_vectors
from daybook.llm.lines import FEATURES, Lines
from daybook.llm.ragged import Ragged, changes
from daybook.operators.joins import look_up, force_reshuffle
from daybook.sources.folders import Scratch

# A line found in at least this many distinct texts is boilerplate, such as a header or footer.
RECURRING_LINE_THRESHOLD = 5

# Maximum lines per CRF training sequence. Inference runs on whole documents.
SEQUENCE_LINES = 32

_LINE_SCHEMA = "doc_id bigint, place int, features array<double>, boilerplate boolean"
_QUALITY_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,
    content_lines array<boolean>
"""


@dataclass(frozen=True)
class LineLabeller:
    """A trained CRF and the thresholds used to filter documents."""

    field: ChainCrf
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: int = 2000,
        sample_lines: int = 200_000,
    ) -> "LineLabeller":
        """Train on at most ``sample_size`` labelled documents and ``sample_lines`` of their lines.

        Line recurrence is counted over the full corpus. If there are no usable labels, every
        non-blank line is treated as content and only the base rules reject documents.
        """
        with Scratch(documents.sparkSession) as scratch:
            sample = sample_labelled_documents(documents, labels, sample_size)
            sample = scratch.stage(sample.withColumn("text", to_valid_utf8("text")))
            recurring = _find_recurring_lines(
                documents, scratch.stage(_hash_lines(sample))
            )
            annotated_sample = sample.join(recurring, "doc_id", "left")
            lines = (
                map_blocks(annotated_sample, _build_training_lines, _LINE_SCHEMA)
                .orderBy(F.floor(F.col("place") / SEQUENCE_LINES), "doc_id", "place")
                .limit(sample_lines)
                .toArrow()
            )
        is_sequence_start = changes(lines["doc_id"].to_numpy())
        is_sequence_start |= lines["place"].to_numpy() % SEQUENCE_LINES == 0
        features = to_matrix(lines["features"].combine_chunks(), len(FEATURES))
        sequences = Ragged(
            features, np.append(np.flatnonzero(is_sequence_start), len(lines))
        )
        return cls(ChainCrf.fit(sequences, lines["boilerplate"].to_numpy().astype(int)))

    def verdict(self, text: Column | str) -> Column:
        """Return a struct with the ``kept`` flag and the quality metrics behind it.

        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
        ``n_repeat_words`` counts words in trigrams that occur more than once in the text.
        ``base_failed`` means too few words or too many repeated words. ``content_lines`` has one
        flag per line (false for blank lines), and ``content_share`` is the fraction of
        ``word_chars`` in content lines. Null or empty text has zero counts and is rejected.
        """
        return block_udf(self._verdicts, _QUALITY_RESULT_SCHEMA)(to_valid_utf8(text))

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``verdict`` fields per row, including duplicate and null ids."""
        results = documents.select("doc_id", self.verdict("text").alias("verdict"))
        return results.select("doc_id", "verdict.*")

    def _verdicts(self, texts: pa.Array) -> Columns:
        lines = Lines.of(texts)
        is_content = lines.words > 0
        is_content[is_content] = ~self.field.decode(lines.features())
        n_words = lines.per_text(lines.words)
        n_repeated = lines.per_text(lines.repeated_words)
        n_chars = lines.per_text(lines.word_chars)
        content_share = lines.per_text(lines.word_chars * is_content) / np.maximum(
            n_chars, 1
        )
        failed = (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )
        return {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": lines.per_text(lines.symbols),
            "n_dup_lines": lines.per_text(lines.duplicate),
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "content_lines": Ragged(is_content, lines.bounds).to_lists(),
        }


def extract_content_text(text: Column | str, content_lines: Column | str) -> Column:
    """Return the text with only its content lines, or an empty string if the text is null."""
    lines = F.zip_with(
        F.split(text, "\n"), content_lines, lambda line, flag: F.when(flag, line)
    )
    return F.concat_ws("\n", lines)


def _hash_lines(documents: DataFrame) -> DataFrame:
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    return documents.select(
        "doc_id", F.posexplode_outer(hashes).alias("number", "line")
    )


def _find_recurring_lines(documents: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return, per sampled document, the indices of lines that recur across the corpus."""
    corpus = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    frequent_lines = (
        look_up(
            _hash_lines(corpus),
            sampled.select("line").distinct(),
            "line",
            how="left_semi",
        )
        .groupBy(force_reshuffle("line"))
        .agg(F.count_distinct("doc_id").alias("texts"))
        .where(F.col("texts") >= RECURRING_LINE_THRESHOLD)
    )
    recurring = look_up(sampled, frequent_lines, "line", how="left_semi")
    return recurring.groupBy("doc_id").agg(F.collect_list("number").alias("recurring"))


def _build_training_lines(block: pa.RecordBatch) -> Columns:
    lines = Lines.of(block["text"])
    recurring_indices = Ragged.of_lists(block["recurring"])
    is_recurring = np.zeros(len(lines.words), bool)
    is_recurring[
        lines.bounds[recurring_indices.owners()] + recurring_indices.values
    ] = True
    # A text made mostly of recurring lines is a duplicate, so recurrence doesn't imply boilerplate.
    is_mostly_unique = 2 * lines.per_text(lines.words * is_recurring) < lines.per_text(
        lines.words
    )
    features = lines.features()
    rows = features.owners()
    is_low_quality = block["quality"].to_numpy()[rows] == 0
    return {
        "doc_id": block["doc_id"].to_numpy()[rows],
        "place": np.arange(len(rows)) - features.starts[rows],
        "features": to_vectors(features.values),
        "boilerplate": is_low_quality
        | (is_recurring[lines.words > 0] & is_mostly_unique[rows]),
    }
