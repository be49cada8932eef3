"""Tests for the transducer and for BPE encoding and decoding against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from daybook.llm.bpe import ByteBpe
from daybook.llm.corpus import read
from daybook.llm.jobs import default_tokenizer_path
from daybook.llm.ragged import Ragged
from daybook.llm.transducer import NUM_LABELS, Transducer
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import make_shuffled_df, to_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t 　\x1c\x85'sdtmS1²é!🌿",
    "'re",
    "'ll",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(default_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def look_up(transducer, words):
    found_mask, ids = transducer.look_up(Ragged.of_bytes(pa.array(words, pa.binary())))
    return [row.tolist() if found else None for found, row in zip(found_mask, ids)]


WORDS = st.text("ab\0", max_size=5).map(str.encode)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=3)), st.lists(WORDS))
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    assert look_up(Transducer.compile(lexicon), words) == [
        lexicon.get(word) for word in words
    ]


def test_transducer_shares_suffixes_and_round_trips_through_file(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    lexicon = {
        stem + suffix: [n, *ids]
        for stem, n in stems.items()
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())

    transducer = Transducer.map(str(tmp_path / "lexicon"))

    assert look_up(transducer, list(lexicon)) == list(lexicon.values())
    # Expect one state before each of: the first letter, a, l, k, the suffix, d, n, g and end of word.
    assert len(set(transducer.keys // NUM_LABELS)) == 9


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_block_matches_reference_tokenizer(bpe, library, texts):
    texts += ["".join(filter(str.isalpha, "".join(texts))) * 20]
    actual = [ids.tolist() for ids in bpe.encode_block(pa.array(texts))]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("lexicon_size", [0, 500])
def test_encode_decode_round_trip(spark, small_sample, bpe, library, lexicon_size):
    texts = [
        text for (text,) in to_tuples(read(spark, small_sample, "documents"), "text")
    ]
    texts += EDGE_CASE_TEXTS * 2 + [
        "".join(EDGE_CASE_FRAGMENTS),
        "ab" * 100_000,
        " " * 5000,
        TextGenerator().prose(15_000),
    ]
    docs = documents(spark, [(None, text) for text in texts])

    tokenizer = bpe.with_lexicon(docs, lexicon_size)
    encoded = docs.select("text", tokenizer.encode("text").alias("ids"))
    actual = to_tuples(encoded.withColumn("decoded", tokenizer.decode("ids")))

    assert len(actual) == len(texts)
    for text, ids, decoded in actual:
        assert (ids, decoded) == (library.encode(text or "").ids, text or "")
    lexicon = Transducer.map(SparkFiles.get(tokenizer.lexicon))
    assert look_up(lexicon, [b" the", b" unseen"]) == [
        [262] if lexicon_size else None,
        None,
    ]


def test_special_token_does_not_span_texts(bpe):
    words = bpe.pretokenizer.split(pa.array(["<|endof", "text|>"]))
    assert words.vocabulary.to_pylist() == [b"<|", b"endof", b"text", b"|>"]
    assert bpe.encode_block(pa.array(["a  <|endoftext|>'s"])).values.tolist()[-2:] == [
        50256,
        338,
    ]


def test_unicode_character_classes_match_reference_tokenizer(bpe, library):
    characters = map(chr, [*range(0, 0xD800, 3), *range(0xE000, 0x33500, 3)])
    texts = [
        f"a{character}1{character}!{character}\t{character}" for character in characters
    ]
    expected_counts = [
        len(library.pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]
    assert (
        bpe.pretokenizer.split(pa.array(texts)).codes.lengths.tolist()
        == expected_counts
    )


def test_decoding_partial_and_invalid_ids_matches_reference_tokenizer(
    spark, bpe, library
):
    # Synthetic token IDs; 8582 is the first half of a multi-byte character.
    id_lists = [[8582], [8582, 64, 50256], [64, 99_999, 65], [64, None, -1], [], None]
    df = make_shuffled_df(
        spark, list(enumerate(id_lists)), "n int, ids array<int>"
    ).orderBy("n")
    valid_ids = [
        [token_id for token_id in ids or [] if token_id and token_id > 0]
        for ids in id_lists
    ]
    assert to_tuples(df.select(bpe.decode("ids"))) == [
        (library.decode(v, False),) for v in valid_ids
    ]


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
