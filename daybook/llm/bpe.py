"""Byte-level BPE encoding and decoding, with frequent words compiled into a transducer.

A small set of words makes up most of a corpus. Their token ids are precomputed and compiled into
a minimal acyclic transducer, which executors memory-map. Other words fall back to pairwise BPE
merges, so the output never depends on the contents of the lexicon.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf, iter_block_slices, map_batches
from daybook.llm.corpus import to_valid_utf8
from daybook.llm.pretokenizer import Pretokenizer
from daybook.llm.ragged import Ragged, lengths_to_bounds
from daybook.llm.transducer import Transducer
from daybook.llm.vocabulary import Vocabulary
from daybook.sources.folders import Scratch, resolve_uri, get_shared_folder, write_bytes

# Longer words always fall back to BPE merges, which bounds the lexicon's size and depth.
LONGEST_LEXICON_WORD = 48

# Word counts are pre-aggregated over this many bytes of text before being returned to Spark.
_COUNTING_BYTES = 8 << 20

# Counts are bucketed into frequency tiers about 4% wide. The lexicon includes only whole tiers.
_TIERS_PER_DOUBLING = 16


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer. ``lexicon`` names the transducer file distributed to executors."""

    vocabulary: Vocabulary
    pretokenizer: Pretokenizer
    lexicon: str | None = None

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a JSON file in the ``tokenizers`` library format on the driver."""
        vocabulary = Vocabulary.load(path)
        return cls(vocabulary, Pretokenizer.of(vocabulary.specials))

    def with_lexicon(self, documents: DataFrame, max_words: int = 150_000) -> "ByteBpe":
        """Return a copy with a compiled lexicon of up to ``max_words`` most frequent words."""
        spark = documents.sparkSession
        texts_df = documents.select(to_valid_utf8("text").alias("text"))
        tiers_df = (
            map_batches(texts_df, self._count_words, "word binary, n_sum bigint")
            .where(F.length("word") <= LONGEST_LEXICON_WORD)
            .groupBy("word")
            .agg(F.floor(F.log2(F.sum("n_sum")) * _TIERS_PER_DOUBLING).alias("tier"))
            .where(F.col("tier") > 0)
        )
        with Scratch(spark) as scratch:
            ids = block_udf(self._merge_words, "ids array<int>")("word")["ids"]
            top_words = (
                _select_top_tiers(scratch.stage(tiers_df), max_words)
                .select("word", ids)
                .toArrow()
            )
        transducer = Transducer.compile(dict(zip(*top_words.to_pydict().values())))
        filename = f"lexicon-{uuid.uuid4().hex}.fst"
        path = f"{get_shared_folder(spark)}/{filename}"
        write_bytes(spark, path, transducer.to_bytes())
        spark.sparkContext.addFile(resolve_uri(spark, path))
        return replace(self, lexicon=filename)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null or empty text gives an empty array.

        No special tokens are added, but any that appear literally in the text map to their ids.
        """
        return block_udf(self._encode, "ids array<int>")(to_valid_utf8(text))["ids"]

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return block_udf(self._decode, "text string")(ids)["text"]

    def encode_block(self, texts: pa.Array) -> Ragged:
        """Encode a block of valid UTF-8 texts. Equivalent to ``encode``, for use within a task."""
        words = self.pretokenizer.split(texts)
        ids = self._word_ids(words.vocabulary).take(words.codes.values)
        return ids.joined(words.codes.bounds)

    def decode_block(self, ids: Ragged) -> list[str]:
        """Decode a block of token ids. Equivalent to ``decode``, for use within a task."""
        tokens = self.vocabulary.tokens
        ids = ids.where((ids.values >= 0) & (ids.values < len(tokens)))
        texts = tokens.take(ids.values.astype(np.int64)).joined(ids.bounds)
        return [text.tobytes().decode(errors="replace") for text in texts]

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_block_slices(batch["text"], _COUNTING_BYTES):
                texts = batch["text"][chunk]
                counts = pa.concat_tables(
                    self._tally(texts[block]) for block in iter_block_slices(texts)
                )
                totals = counts.group_by("word", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                yield from totals.select(["word", "n_sum"]).to_batches()

    def _tally(self, texts: pa.Array) -> pa.Table:
        words = self.pretokenizer.split(texts)
        counts = np.bincount(words.codes.values)
        return pa.table({"word": words.vocabulary.cast(pa.binary()), "n": counts})

    def _merged(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(words)
        vocabulary = self.vocabulary
        ids = vocabulary.byte_ids[word_bytes.values]
        keep_mask = np.ones(len(word_bytes.values), bool)
        # Map each special token to a single id before applying the merges.
        special_tokens = pa.array(vocabulary.specials, words.type)
        for row in pc.indices_nonzero(pc.is_in(words, special_tokens)).to_pylist():
            start, stop = word_bytes.bounds[row : row + 2]
            ids[start], keep_mask[start + 1 : stop] = (
                vocabulary.specials[words[row].as_py()],
                False,
            )
        return vocabulary.merges.apply(Ragged(ids, word_bytes.bounds).where(keep_mask))

    def _merge_words(self, words: pa.Array) -> Columns:
        return {"ids": self._merged(words).to_lists()}

    def _word_ids(self, words: pa.Array) -> Ragged:
        if self.lexicon is None:
            return self._merged(words)
        in_lexicon, lexicon_ids = Transducer.map(SparkFiles.get(self.lexicon)).look_up(
            Ragged.of_bytes(words)
        )
        merged_ids = self._merged(words.filter(~in_lexicon))
        lengths = lexicon_ids.lengths
        lengths[~in_lexicon] = merged_ids.lengths
        from_lexicon = np.repeat(in_lexicon, lengths)
        ids = np.empty(len(from_lexicon), np.int32)
        ids[from_lexicon], ids[~from_lexicon] = lexicon_ids.values, merged_ids.values
        return Ragged(ids, lengths_to_bounds(lengths))

    def _encode(self, texts: pa.Array) -> Columns:
        return {"ids": self.encode_block(texts).to_lists()}

    def _decode(self, id_lists: pa.Array) -> Columns:
        return {"text": self.decode_block(Ragged.of_lists(id_lists))}


def _select_top_tiers(words_df: DataFrame, max_words: int) -> DataFrame:
    """Select whole frequency tiers, highest first, up to a total of ``max_words`` words."""
    cumulative_count = 0
    for tier, count in sorted(words_df.groupBy("tier").count().collect(), reverse=True):
        cumulative_count += count
        if cumulative_count > max_words:
            return words_df.where(F.col("tier") > tier)
    return words_df
