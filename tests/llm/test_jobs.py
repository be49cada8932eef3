"""End-to-end tests for corpus jobs: reference SQL parity, held-out accuracy and empty inputs."""

import pytest

from daybook.llm import jobs, sql
from daybook.llm.__main__ import JOBS, main
from daybook.llm.corpus import read
from daybook.llm.language import LanguageIdentifier
from daybook.llm.line_quality import LineLabeller
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, run_sql, write_corpus
from tests.support import assert_tables_equal, to_multiset, to_tuples

SQL_BY_JOB = {
    jobs.label_lines: sql.TEXT_COUNTS,
    jobs.group_near_duplicates: sql.NEAR_DUPLICATE_GROUPS,
    jobs.dedup_word_runs: sql.REPEATED_WORD_RUNS,
    jobs.find_benchmark_leaks: sql.BENCHMARK_LEAKS,
    jobs.archive_pages: sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    generator = TextGenerator(1)
    texts = EDGE_CASE_TEXTS * 2 + generator.patchwork(
        30, [*generator.words(30), "Ka", "#|", "\n"], " "
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(2**40 - 3 * index, text) for index, text in enumerate(texts)],
        benchmark=list(
            enumerate(EDGE_CASE_TEXTS + [text and text[:90] for text in texts[-8:]], 5)
        ),
        pages=[(page_id, None, text) for page_id, text in enumerate(texts * 2, -9)],
    )


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, spark, job, corpus):
    folder = request.getfixturevalue(corpus)
    expected = run_sql(folder, SQL_BY_JOB[job])
    assert_tables_equal(
        job(spark, folder).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert to_tuples(JOBS[name](spark, write_corpus(tmp_path))) == []


def test_quality_classifier_held_out_accuracy(spark, large_sample):
    scored = jobs.score_quality(spark, large_sample).where("held_out")
    labelled = scored.join(read(spark, large_sample, "labels"), "doc_id")
    counts = to_multiset(labelled, "quality", "predicted")
    assert counts[0, 0] >= 0.95 * (counts[0, 0] + counts[0, 1])
    assert counts[1, 1] >= 0.99 * (counts[1, 0] + counts[1, 1])


def test_language_identifier_held_out_accuracy(spark, sample):
    predictions = jobs.identify_languages(spark, sample).where("held_out")
    pairs = to_tuples(
        predictions.join(read(spark, sample, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.98 * len(pairs) > 0


def test_line_labeller_keeps_good_and_rejects_bad_held_out_documents(
    spark, large_sample
):
    documents, labels = (
        read(spark, large_sample, name) for name in ("documents", "labels")
    )
    labeller = LineLabeller.fit(documents, labels.where("doc_id % 2 = 0"))
    predictions = labeller.assess(documents).join(
        labels.where("doc_id % 2 != 0"), "doc_id"
    )
    counts = to_multiset(predictions, "quality", "base_failed", "kept")
    assert counts[1, False, False] <= 0.01 * counts[1, False, True] > 0
    assert (
        counts[0, False, True]
        <= 0.2 * (counts[0, False, False] + counts[0, True, False])
        > 0
    )


def test_good_documents_rarely_have_ambiguous_language(spark, large_sample):
    documents = read(spark, large_sample, "documents")
    predictions = LanguageIdentifier.fit(documents).identify(documents)
    labelled = predictions.join(read(spark, large_sample, "labels"), "doc_id")
    counts = to_multiset(labelled, "quality", "ambiguous")
    assert counts[1, True] <= 0.005 * counts[1, False] > 0


def test_cli_runs_job_with_options(spark, tmp_path, output):
    source = write_corpus(tmp_path, documents=[(1, "a b c"), (2, "x a b")])
    main(["dedup_word_runs", "--source", source, "--window", "2", "--result", output])
    assert dict(to_tuples(spark.read.parquet(output), "doc_id", "n_removed")) == {
        1: 0,
        2: 2,
    }
