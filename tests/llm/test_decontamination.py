"""Tests for winnowing-based decontamination against a brute-force search for benchmark n-grams."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.llm import decontamination
from daybook.llm.decontamination import Winnowing, drop_contaminated, find_contamination
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
)
from tests.support import to_multiset, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_brute_force(text, items, window):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in items:
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "window, words, cells", [(10, 2, 1), (10, 60, 10**6), (7, 5, 10**6)]
)
def test_find_contamination_matches_brute_force(
    scattered, monkeypatch, window, words, cells
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", cells)
    generator = TextGenerator(words)
    texts = generator.patchwork(50, generator.words(words, "cc"), " ") + EDGE_CASE_TEXTS
    excerpt_specs = [
        (generator.random.choice(texts[:50]).split(), size)
        for size in [*range(1, 14), 25, 40]
    ]
    items = list(
        enumerate(
            [
                ", ".join(source[7 : 7 + size]).title()
                for source, size in excerpt_specs[2:]
            ]
        )
    )
    items += list(enumerate(EDGE_CASE_TEXTS, 100))

    result = find_contamination(
        documents(scattered, list(enumerate(texts))),
        documents(scattered, items, ITEMS_SCHEMA),
        window,
    )

    rows = sorted(to_tuples(result), key=lambda row: row[0])
    tokenized_items = [(item_id, tokenize_words(text)) for item_id, text in items]
    assert [
        (
            n_words,
            [pos for span in spans for pos in range(span["start"], span["stop"])],
            item_ids,
        )
        for _, n_words, spans, item_ids in rows
    ] == [
        find_contamination_brute_force(text, tokenized_items, window) for text in texts
    ]


def test_fingerprint_density_is_about_two_per_seven_words(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(70_000)), lambda n: n.cast("string"))
    df = spark.range(1).select(words.alias("words"))
    [(count,)] = to_tuples(
        df.select(F.size(Winnowing(10).fingerprints(F.col("words"))))
    )
    assert count == pytest.approx(20_000, rel=0.03)


def test_finds_contamination_at_end_of_long_text(spark):
    item = "The quick brown fox jumps over the lazy dog, twice a day"
    docs = documents(spark, [(1, f"{TextGenerator().phrase(300_000)} {item.upper()}")])
    result = find_contamination(
        docs, documents(spark, [(7, item), (7, item)], ITEMS_SCHEMA)
    )
    assert to_tuples(result) == [
        (1, 300_012, [{"start": 300_000, "stop": 300_012}], [7])
    ]


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    clean_rows = [(1, "plain"), (1, "plain"), (None, "plain"), (2, None)]
    docs = documents(
        spark, [*clean_rows, (1, "a secret answer"), (None, "Secret: ANSWER!")]
    )
    benchmark = documents(spark, [(None, "secret answer"), (1, None)], ITEMS_SCHEMA)
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows]
    )
    assert to_multiset(drop_contaminated(docs, benchmark.limit(0))) == to_multiset(docs)
