"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages but the last preserve the ``documents`` schema. Part of the ``daybook.llm`` package.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.bpe import ByteBpe
from daybook.llm.corpus import read
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jobs import default_tokenizer_path
from daybook.llm.language import LanguageIdentifier
from daybook.llm.minhash import MinHash
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.substrings import remove_repeated_words
from daybook.sources.folders import exists, resolve_output_folder, rename


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not clearly match a language in ``lang``.

    Rows with null text are also dropped. If there are no ``lang`` labels to train on, the result
    is empty.
    """
    return LanguageIdentifier.fit(docs).drop_unidentified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Texts without words never match other texts and are kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word sequences, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null or
    empty text, are unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("document.text")
    )
    return (
        remove_repeated_words(docs, window=20)
        .where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(F.col("document").withField("n_chars", n_chars).alias("document"))
        .select("document.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or a whole item.

    All other rows are kept, including duplicates and rows without text.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens``.

    Null text produces no tokens.
    """
    bpe = ByteBpe.load(default_tokenizer_path()).with_lexicon(docs)
    encoded_df = docs.select(
        "doc_id", "lang", "source", bpe.encode("text").alias("ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet as input for the next.

    Rerunning with the same ``output`` resumes after the last completed stage.
    An empty input table produces empty output at every stage.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        path = f"{output_dir}/{name}.parquet"
        if not exists(spark, path):
            temp_path = f"{output_dir}/_{name}-{uuid.uuid4().hex}"
            stage_fn(spark, docs, sf_dir).write.parquet(temp_path)
            rename(spark, temp_path, path)
        docs = spark.read.parquet(path)
    return docs
