"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from daybook.llm import near_duplicates
from daybook.llm.minhash import MinHash
from daybook.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
)
from tests.support import to_multiset, to_tuples


def group_duplicates_brute_force(rows, minhash):
    shingles, shingle_size = {}, minhash.shingle_words
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups, threshold = {doc_id: {doc_id} for doc_id in shingles}, Fraction(
        str(minhash.similarity)
    )
    for a, b in combinations(shingles, 2):
        if (
            len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
            > 0
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [(doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles]


@pytest.mark.parametrize(
    "minhash", [MinHash(3, 0.85), MinHash(5, 0.8)], ids=["three", "five"]
)
def test_clusters_and_chains_near_threshold_match_brute_force(
    scattered, monkeypatch, minhash
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    generator = TextGenerator(8)
    cluster = [generator.phrase(100)]
    chain = [generator.phrase(100)]
    for _ in range(150):
        cluster.append(
            generator.edited(
                generator.random.choice(cluster), generator.random.randint(0, 4)
            )
        )
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 2))
    extended_texts = [
        f"{cluster[0]} {generator.phrase(size)}" for size in range(5, 80, 5)
    ]
    texts = (
        cluster + chain + extended_texts + EDGE_CASE_TEXTS * 2 + [cluster[0].upper()]
    )
    rows = list(zip(generator.random.sample(range(-500, 500), len(texts)), texts))

    result = find_near_duplicate_groups(documents(scattered, rows), minhash)

    assert to_multiset(result) == to_multiset(
        group_duplicates_brute_force(rows, minhash)
    )


def test_groups_pairs_at_threshold_but_not_below(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    long_text = make_text("c", 200_000)
    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
        long_text,
        f"x {long_text}",
    ]
    result = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), MinHash(1, 0.85)
    )
    assert to_tuples(result.orderBy("doc_id"), "component_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
        (4,),
        (4,),
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected_rows = [
        (1, "a b c"),
        (1, "other"),
        (None, "nameless"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs = documents(
        spark, [*expected_rows, (1, "a b c"), (2, "A  b\nc"), (None, "other")]
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert to_multiset(result) == to_multiset(
        [(*row, *COLLIDING_COLUMN_NAMES) for row in expected_rows]
    )


def test_signature_agreement_approximates_jaccard_similarity(spark):
    minhash = MinHash(1, 0.5, band_rows=4)
    texts = [" ".join(map(str, range(start, start + 3000))) for start in (0, 1000)]
    signatures = documents(spark, list(enumerate(texts))).select(
        minhash.sketch("text")["signature"]
    )
    (first,), (second,) = to_tuples(signatures)
    assert sum(a == b for a, b in zip(first, second)) / len(first) == pytest.approx(
        0.5, abs=0.05
    )
    assert (1 - 0.5**4) ** minhash.bands <= minhash.miss
