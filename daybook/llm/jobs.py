"""Jobs that each run an operator over a full corpus table and return a compact report."""

import os
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, map_blocks
from daybook.llm.bpe import ByteBpe
from daybook.llm.corpus import read, to_valid_utf8
from daybook.llm.decontamination import find_contamination
from daybook.llm.language import LanguageIdentifier
from daybook.llm.line_quality import LineLabeller
from daybook.llm.minhash import MinHash
from daybook.llm.near_duplicates import find_near_duplicate_groups
from daybook.llm.quality_classifier import QualityClassifier
from daybook.llm.quotations import build_threaded_conversations
from daybook.llm.substrings import remove_repeated_words
from daybook.llm.suffixes import remove_repeated_bytes
from daybook.llm.warc_reader import read_archive
from daybook.llm.warc_writer import WarcWriter
from daybook.sources.folders import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a tokenizer file, or set TOKENIZER_DIR to find {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def label_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document passes the base rules and is mostly content, with counts."""
    documents = read(spark, source, "documents")
    labeller = LineLabeller.fit(documents, read(spark, source, "labels"))
    return labeller.assess(documents).drop("content_lines")


def score_quality(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% for testing."""
    documents = read(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    classifier = QualityClassifier.fit(
        documents, read(spark, source, "labels").where(~held_out)
    )
    return classifier.classify(documents, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for testing."""
    documents = read(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.fit(documents.where(~held_out)).identify(documents)
    return predictions.withColumnRenamed("language", "lang_pred").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def group_near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag each group's representative."""
    minhash = MinHash(shingle_words, similarity)
    groups = find_near_duplicate_groups(read(spark, source, "documents"), minhash)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def dedup_word_runs(spark: SparkSession, source: str, window: int = 20) -> DataFrame:
    """Deduplicate passages, reporting words removed per document and a digest of the rest."""
    text = F.coalesce("document.text", F.lit(""))
    normalised = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return remove_repeated_words(read(spark, source, "documents"), window).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised, 256).alias("kept_sha256"),
    )


def thread_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Render conversations as chat text in reply order, with quoted text removed."""
    return build_chat_texts(read(spark, source, "conversations"))


def build_chat_texts(messages: DataFrame) -> DataFrame:
    """Return the threaded text of each conversation part, with message and reply counts."""
    return build_threaded_conversations(messages).select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        F.size(F.array_compact("messages.reply_to")).alias("n_replies"),
        F.array_max("messages.depth").alias("max_depth"),
        "text",
    )


def tokenize_documents(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    documents = read(spark, source, "documents")
    bpe = ByteBpe.load(tokenizer or default_tokenizer_path()).with_lexicon(documents)
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text"))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_blocks(texts, partial(_tokenize_round_trip, bpe), schema)


def dedup_byte_runs(spark: SparkSession, source: str, length: int = 100) -> DataFrame:
    """Deduplicate substrings, reporting bytes removed per document and a digest of the rest."""
    return remove_repeated_bytes(read(spark, source, "documents"), length).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_benchmark_leaks(
    spark: SparkSession, source: str, window: int = 10
) -> DataFrame:
    """Count the contaminated words and matching benchmark items in each document."""
    contamination = find_contamination(
        read(spark, source, "documents"), read(spark, source, "benchmark"), window
    )
    n_hit = _total_length("spans")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read back and return the record metadata."""
    folder = resolve_output_folder(spark, output)
    WarcWriter().write(read(spark, source, "pages"), folder)
    return read_archive(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(number: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(number)


def _total_length(spans: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span["stop"] - span["start"]
    )


def _tokenize_round_trip(bpe: ByteBpe, block: pa.RecordBatch) -> Columns:
    ids = bpe.encode_block(block["text"])
    return {
        "doc_id": block["doc_id"],
        "n_tokens": ids.lengths,
        "ids_sha256": [sha256(row.astype("<u4")).hexdigest() for row in ids],
        "decoded_sha256": [
            sha256(text.encode()).hexdigest() for text in bpe.decode_block(ids)
        ],
    }
