"""Tests for the corpus pipeline, using documents designed to trigger each stage."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm.jobs import default_tokenizer_path
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    write_corpus,
)
from tests.support import to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_dirty_documents_and_preserves_clean_ones(
    spark, tmp_path, output
):
    generator = TextGenerator(11)
    clean_texts = {n: generator.prose(8, "aa" if n % 2 else "bb") for n in range(20)}
    benchmark_item = generator.phrase(15)
    unique_text = generator.prose()
    dirty_texts = {
        21: "1 2 3 ...",
        23: clean_texts[1],
        25: generator.edited(clean_texts[3], 1),
        27: f"{' '.join(clean_texts[5].split()[:60])}\n{unique_text}",
        29: " ".join(clean_texts[7].split()[:60]),
        31: f"{generator.prose()} {benchmark_item}",
    }
    rows = [
        (n, t, "aa" if n % 2 else "bb", "web", len(t))
        for n, t in (clean_texts | dirty_texts).items()
    ]
    source = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])

    encoded = dict(
        to_tuples(corpus_pipeline.run(spark, source, output), "doc_id", "ids")
    )

    def read_dirty_doc_lengths(stage):
        remaining_docs = spark.read.parquet(f"{output}/{stage}.parquet").where(
            "doc_id >= 20"
        )
        return dict(to_tuples(remaining_docs, "doc_id", "n_chars"))

    assert set(read_dirty_doc_lengths("language_id")) == {23, 25, 27, 29, 31}
    assert set(read_dirty_doc_lengths("near_dedup")) == {27, 29, 31}
    assert read_dirty_doc_lengths("substring_dedup") == {
        27: len(unique_text),
        31: len(dirty_texts[31]),
    }
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert encoded == {
        n: tokenizer.encode(text).ids
        for n, text in (clean_texts | {27: unique_text}).items()
    }

    files = sorted(Path(output).rglob("*"))
    assert (
        dict(to_tuples(corpus_pipeline.run(spark, source, output), "doc_id", "ids"))
        == encoded
    )
    assert sorted(Path(output).rglob("*")) == files


@pytest.mark.parametrize(
    "name, kept", [*zip(dict(corpus_pipeline.STAGES), [12, 11, 20, 20, 20])]
)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    long_text = " ".join(f"same{index}" for index in range(150_000))
    rows = [(n, text, "aa", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [(None, "nameless", None, None, None), (99, long_text, "aa", "web", 1)]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path))

    assert len(to_tuples(result)) == kept
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("EvalPython") <= 1
    )
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert set(to_tuples(result)) <= {
            (*row, *COLLIDING_COLUMN_NAMES) for row in rows
        }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert to_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
