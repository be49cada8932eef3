"""Test exact word- and byte-level deduplication against a brute-force sliding window."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import sites
from daybook.llm.prefix_free import PrefixFreeParsing
from daybook.llm.ragged import Ragged, repeats
from daybook.llm.substrings import remove_repeated_words, find_repeated_spans
from daybook.llm.suffixes import remove_repeated_bytes
from daybook.sources.folders import stage
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
)
from tests.support import to_multiset, to_tuples


def deduplicate_reference(rows, tokenize, window_size):
    """Map each document ID to its tokens and a boolean mask of the tokens to keep."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens = tokenize((text or "").encode())
        keep_mask = np.ones(len(tokens), bool)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if window in seen:
                keep_mask[start : start + window_size] = False
            seen.add(window)
        result[doc_id] = tokens, keep_mask
    return result


def assign_random_ids(generator, texts):
    return list(zip(generator.random.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("window, words", [(1, 50), (4, 3), (20, 2), (20, 300)])
def test_word_deduplication_matches_reference(scattered, window, words):
    generator = TextGenerator(window + words)
    texts = generator.patchwork(80, generator.words(words, "bb"), " ")
    rows = assign_random_ids(generator, texts + texts[:9] * 3 + EDGE_CASE_TEXTS * 2)

    deduplicated_df = remove_repeated_words(documents(scattered, rows), window)

    actual = {
        row["doc_id"]: (n_words, n_removed, (row["text"] or "").encode().split())
        for row, n_words, n_removed in to_tuples(deduplicated_df)
    }
    reference = deduplicate_reference(rows, lambda data: tuple(data.split()), window)
    assert actual == {
        doc_id: (
            len(tokens),
            (~keep_mask).sum(),
            [token for token, keep in zip(tokens, keep_mask) if keep],
        )
        for doc_id, (tokens, keep_mask) in reference.items()
    }


@pytest.mark.parametrize(
    "length, pieces", [(3, "abcdefgh"), (17, "a\0é"), (100, "ab🌿 \0")]
)
def test_byte_deduplication_matches_reference(scattered, length, pieces):
    generator = TextGenerator(length)
    texts = generator.patchwork(60, pieces, "")
    rows = assign_random_ids(
        generator,
        texts + texts[:9] * 3 + EDGE_CASE_TEXTS * 2 + ["\0" * 300, "a" * length],
    )

    deduplicated_df = remove_repeated_bytes(documents(scattered, rows), length)

    expected = []
    for doc_id, (data, keep_mask) in deduplicate_reference(rows, bytes, length).items():
        boundaries = (
            np.flatnonzero(np.diff(keep_mask, prepend=True, append=True))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "stop": stop} for start, stop in boundaries]
        expected.append(
            (doc_id, len(data), spans, np.frombuffer(data, "u1")[keep_mask].tobytes())
        )
    assert sorted(to_tuples(deduplicated_df), key=lambda row: row[0]) == expected


def test_long_duplicate_passage_compacts_into_one_span(spark):
    passage = " ".join(f"w{number}" for number in range(200_000))
    documents_df = documents(
        spark, [(1, f"first {passage} ends"), (2, f"and second {passage}")]
    )

    spans = to_tuples(
        find_repeated_spans(documents_df), "id", "start", "stop", "origin"
    )

    doc_id, start, stop, origin = max(spans, key=lambda span: span[2] - span[1])
    assert len(spans) < 40 and stop - start > 199_950
    assert (doc_id, origin["id"], origin["start"]) == (2, 1, start - 1)


def test_byte_deduplication_handles_long_text_and_frequent_passage(spark):
    long_text = "".join(f"{number:07d}" for number in range(200_000))
    rows = [(0, f"{long_text}|{long_text}")] + [
        (n, f"<{n}]{long_text[:150]}[{n}>") for n in range(1, 400)
    ]
    expected = {
        n: keep_mask.sum()
        for n, (_, keep_mask) in deduplicate_reference(rows, bytes, 100).items()
    }
    deduplicated_df = remove_repeated_bytes(documents(spark, rows))
    assert {
        doc_id: len(kept)
        for doc_id, kept in to_tuples(deduplicated_df, "doc_id", "kept")
    } == expected


def test_finds_repeated_substring_adjacent_to_duplicate_phrase(spark):
    text = TextGenerator(1).phrase(200)
    rows = [(1, text), (2, text)] + [
        (n, f"#{text[n : n + 100]}#") for n in range(3, 900, 150)
    ]
    first_df, remaining_df = (
        documents(spark, subset).repartition(1) for subset in (rows[:1], rows[1:])
    )
    deduplicated_df = remove_repeated_bytes(stage(first_df).union(stage(remaining_df)))
    assert to_multiset(deduplicated_df.where("doc_id > 2"), "kept") == {(b"##",): 6}


def test_identical_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (1, "a b\tc  d"),
        (1, "a b\tc  d"),
        (None, " x\na b\tc  y"),
        (1, "p q r"),
        (2, None),
    ]

    words_df = remove_repeated_words(documents(spark, rows), window=3).select(
        "document.*"
    )
    bytes_df = remove_repeated_bytes(documents(spark, rows), length=5)

    expected = [(doc_id, " x\ny" if doc_id is None else text) for doc_id, text in rows]
    assert to_multiset(words_df) == to_multiset(
        [(*row, *COLLIDING_COLUMN_NAMES) for row in expected]
    )
    assert to_multiset(bytes_df, "doc_id", "kept") == to_multiset(
        [(n, (text or "").encode()) for n, text in expected]
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=30, max_size=120), st.integers(3, 30))
def test_combined_suffix_array_matches_naive_sort(text, depth):
    data = text.encode()
    parser = PrefixFreeParsing(depth)
    parse = parser.parse(Ragged.of_bytes(pa.array([data])))
    phrase_ends = parse.starts + parse.leads + parser.trigger
    context_ends = parse.starts + parse.sizes + depth - 1

    suffix_array = parser.suffix_array(
        pa.array([data[start:end] for start, end in zip(parse.starts, phrase_ends)]),
        pa.array(
            [
                data[end:context_end]
                for end, context_end in zip(phrase_ends, context_ends)
            ]
        ),
        parse.sizes,
    )

    actual = [
        data[start : start + depth]
        for start in parse.starts[suffix_array.phrases] + suffix_array.offsets
    ]
    assert actual == sorted(
        data[start : start + depth] for start in range(len(data) - depth + 1)
    )
    assert suffix_array.ties.tolist() == [
        a == b for a, b in zip([None, *actual], actual)
    ]


def test_salting_spreads_hot_anchor_across_buckets():
    occurrences = np.zeros(3000, [("anchor", "i8")])
    occurrences["anchor"] = np.where(
        np.arange(3000) % 3, np.arange(3000) * 7919 % 100_003, 42
    )
    bucket_sizes = np.bincount(
        sites.salted_anchor_keys(occurrences, repeats(occurrences["anchor"])[1]) % 30
    )
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()
