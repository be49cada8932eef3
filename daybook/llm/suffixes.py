"""Byte-level substring deduplication using a suffix array built from a prefix-free parse.

A substring is duplicated where adjacent suffixes in the corpus's suffix array tie, i.e. match on
their first ``length`` bytes. Such suffixes belong to phrases that end with the same trigger, so
the array can be partitioned by trigger, and only partitions that may contain ties are built:

1. Parse the texts. A phrase with a unique closing trigger cannot tie and is dropped.
2. Equal phrases followed by an equal parse tie on every suffix. The earliest represents the
   whole group, which makes highly repetitive text cheap to process.
3. Range-partition and sort the remaining phrases by trigger. Each block builds and combines the
   suffix arrays of its dictionary and its parse, then keeps the earliest in each run of ties.
4. A frequent trigger spans many blocks, so compare the suffixes kept by each block once more.

See ``daybook.llm.corpus`` for the ordering of null and duplicate ids.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf, map_blocks
from daybook.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    to_keyed_documents,
    to_keyed_texts,
    take_row_keys,
)
from daybook.llm.hashing import digests
from daybook.llm.prefix_free import PrefixFreeParsing
from daybook.llm.ragged import Ragged, changes, coverage_mask, repeats, find_runs
from daybook.llm.sites import (
    Parcels,
    salted_anchor_keys,
    find_duplicate_occurrences,
    with_occurrences,
)
from daybook.sources.folders import Scratch, stage

# Phrase roles: unique trigger, duplicate of an earlier phrase, or distinct with a shared trigger.
_UNIQUE, _COPY, _RIVAL = range(3)

# Avoids bucket skew when document ids have a common stride.
_ID_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_PHRASE_FIELDS = dict.fromkeys(_DIGEST_COLUMNS, "i8") | dict(
    start="i4", lead="i2", size="i4", role="i1"
)
_PHRASE_CONTEXT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, anchor bigint, start int, lead int, context binary"
)
_TIE_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, size int, digest_1 bigint, digest_2 bigint"
_DEDUP_RESULT_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: int, stop: int>>, kept binary"
)


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal half-open spans) and ``kept`` (the
    remaining bytes) for each row. ``kept`` is binary because a span may split a character.
    Substrings are matched against the original input, may overlap their first occurrence and
    never cross documents. Null text is treated as empty, other columns are ignored, and empty
    input produces an empty result.
    """
    df = to_keyed_documents(documents).select(
        *ROW_KEY_COLUMNS, "document.doc_id", "document.text"
    )
    df = with_occurrences(
        df, find_repeated_suffixes(documents, length), "start", "size", how="left"
    )
    dedup_result = block_udf(partial(_remove_byte_spans, length), _DEDUP_RESULT_SCHEMA)(
        "text", "places"
    )
    return df.select("doc_id", dedup_result.alias("cut")).select("doc_id", "cut.*")


def find_repeated_suffixes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Return zero-based byte offsets of duplicate substrings as runs of ``size`` from ``start``."""
    parsing = PrefixFreeParsing(length)
    texts = to_keyed_texts(documents)
    shuffle = Parcels.sized_for(texts, _PHRASE_FIELDS)
    by_trigger = shuffle.deal(
        texts, partial(_parse_phrases, parsing), _partition_by_trigger
    )
    by_document = shuffle.pass_on(by_trigger, _partition_by_document)
    classified = shuffle.open(
        by_document,
        _merge_duplicate_phrases,
        ["role", "anchor", "start", "lead", "size"],
    )
    with Scratch(documents.sparkSession) as scratch:
        phrases = scratch.stage(classified)
        duplicates = phrases.where(F.col("role") == _COPY).select(
            *ROW_KEY_COLUMNS, "start", "size"
        )
        candidates = phrases.where(F.col("role") == _RIVAL)
        candidate_texts = with_occurrences(
            texts, candidates, "anchor", "start", "lead", "size", how="inner"
        )
        contexts = scratch.stage(
            map_blocks(
                candidate_texts,
                partial(_extract_phrase_contexts, length),
                _PHRASE_CONTEXT_SCHEMA,
            )
        )
        sorted_contexts = contexts.repartitionByRange(
            "anchor", "context"
        ).sortWithinPartitions("anchor")
        ties = scratch.stage(
            map_blocks(
                sorted_contexts,
                partial(_find_suffix_ties, parsing),
                _TIE_SCHEMA,
                "context",
            )
        )
        within_blocks = ties.where(F.col("digest_1").isNull()).select(
            duplicates.columns
        )
        across_blocks = find_duplicate_occurrences(
            ties.dropna(), *_DIGEST_COLUMNS
        ).select(duplicates.columns)
        return stage(duplicates.union(within_blocks).union(across_blocks))


def _parse_phrases(parsing: PrefixFreeParsing, block: pa.RecordBatch) -> Columns:
    """Parse a block into phrases, each with a digest of all bytes used to compare its suffixes."""
    texts = Ragged.of_bytes(block["text"])
    parse = parsing.parse(texts)
    trigger_starts = parse.starts + parse.leads
    context_stops = parse.starts + parse.sizes + parsing.depth - 1
    return {
        **take_row_keys(block, parse.rows),
        **dict(
            zip(_DIGEST_COLUMNS, digests(texts.values, parse.starts, context_stops))
        ),
        "anchor": digests(
            texts.values, trigger_starts, trigger_starts + parsing.trigger
        )[0],
        "start": parse.starts - texts.starts[parse.rows],
        "lead": parse.leads,
        "size": parse.sizes,
    }


def _classify_phrases(phrases: np.ndarray) -> np.ndarray:
    """Assign phrase roles in place and return a mask of phrases that need not be co-located."""
    shared_indices = np.flatnonzero(
        repeats(phrases["anchor"])[0] & (phrases["role"] != _COPY)
    )
    # If a _RIVAL phrase turns out to be a duplicate, its first occurrence must inherit the role.
    anchors = phrases["anchor"][shared_indices]
    phrases["role"][
        shared_indices[
            np.isin(anchors, anchors[phrases["role"][shared_indices] == _RIVAL])
        ]
    ] = _RIVAL

    columns = {
        name: phrases[name][shared_indices]
        for name in (*_DIGEST_COLUMNS, *ROW_KEY_COLUMNS, "start")
    }
    order = pc.sort_indices(
        pa.table(columns), [(name, "ascending") for name in columns]
    ).to_numpy()
    change_masks = [changes(values[order]) for values in columns.values()]
    is_new_digest = change_masks[0] | change_masks[1]
    dense_rank = np.cumsum(np.any(change_masks, axis=0))
    is_duplicate = dense_rank > np.maximum.accumulate(dense_rank * is_new_digest)
    phrases["role"][shared_indices[order[is_duplicate]]] = _COPY

    is_redundant = phrases["role"] == _COPY
    first_indices = np.flatnonzero(~is_redundant)
    is_candidate, is_redundant[first_indices] = repeats(
        phrases["anchor"][first_indices]
    )
    phrases["role"][first_indices[is_candidate]] = _RIVAL
    return is_redundant


def _partition_by_trigger(hand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = salted_anchor_keys(hand, _classify_phrases(hand))
    _clear_hashes(hand, hand["role"] == _COPY, "anchor", *_DIGEST_COLUMNS)
    return hand, keys


def _partition_by_document(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _classify_phrases(bucket)
    non_unique = bucket.compress(bucket["role"] != _UNIQUE)
    _clear_hashes(non_unique, non_unique["role"] == _COPY, "anchor")
    _clear_hashes(non_unique, slice(None), *_DIGEST_COLUMNS)
    return (
        non_unique,
        (non_unique["id"] * _ID_HASH_MULTIPLIER >> 16) ^ non_unique["variant"],
    )


def _clear_hashes(
    phrases: np.ndarray, selection: np.ndarray | slice, *hash_columns: str
) -> None:
    """Zero out hashes that are no longer needed to improve shuffle compression."""
    for name in hash_columns:
        phrases[name][selection] = 0


def _merge_duplicate_phrases(bucket: np.ndarray) -> np.ndarray:
    """Return a bucket's phrases with each document's contiguous duplicates merged."""
    phrases = bucket.take(
        np.lexsort([bucket[name] for name in ("start", "variant", "id")])
    )
    is_duplicate = phrases["role"] == _COPY
    stops = phrases["start"] + phrases["size"]
    is_run_start = changes(phrases["id"]) | changes(phrases["variant"])
    is_run_start[1:] |= ~(
        is_duplicate[1:] & is_duplicate[:-1] & (phrases["start"][1:] <= stops[:-1])
    )
    merged = phrases.compress(is_run_start)
    merged["size"] = (
        np.maximum.reduceat(stops, np.flatnonzero(is_run_start)) - merged["start"]
    )
    return merged


def _extract_phrase_contexts(length: int, block: pa.RecordBatch) -> Columns:
    """Return each listed phrase with its ``context``: the phrase bytes plus lookahead bytes."""
    texts = Ragged.of_bytes(block["text"])
    occurrences = {
        field: Ragged.of_lists(block["places"], field)
        for field in ("anchor", "start", "lead", "size")
    }
    rows = occurrences["start"].owners()
    starts = texts.starts[rows] + occurrences["start"].values
    contexts = Ragged.of_slices(
        texts.values, starts, starts + occurrences["size"].values + length - 1
    )
    return {
        **take_row_keys(block, rows),
        **{field: values.values for field, values in occurrences.items()},
        "context": contexts.to_binaries(),
    }


def _find_suffix_ties(parsing: PrefixFreeParsing, block: pa.RecordBatch) -> Columns:
    """Return runs of duplicate suffixes (null digests), then the unresolved suffixes (with
    digests) of the first and last triggers, which may continue in an adjacent block."""
    contexts = Ragged.of_bytes(block["context"])
    positions, phrase_rows, is_duplicate = _flag_duplicate_suffixes(
        parsing, block, contexts
    )
    duplicate_mask = np.zeros(len(contexts.values), bool)
    duplicate_mask[positions[is_duplicate]] = True
    starts, stops = find_runs(duplicate_mask, contexts.bounds)

    anchors = block["anchor"].to_numpy()
    unresolved = positions[
        ~is_duplicate & np.isin(anchors, anchors[[0, -1]])[phrase_rows]
    ]
    digest_halves = digests(contexts.values, unresolved, unresolved + parsing.depth)
    null_digests = pa.nulls(len(starts), pa.int64())

    starts = np.concatenate([starts, unresolved])
    stops = np.concatenate([stops, unresolved + 1])
    rows = np.searchsorted(contexts.bounds, starts, "right") - 1
    return {
        **take_row_keys(block, rows),
        **{
            name: pa.concat_arrays([null_digests, pa.array(h)])
            for name, h in zip(_DIGEST_COLUMNS, digest_halves)
        },
        "start": block["start"].to_numpy()[rows] + starts - contexts.starts[rows],
        "size": stops - starts,
    }


def _flag_duplicate_suffixes(
    parsing: PrefixFreeParsing, block: pa.RecordBatch, contexts: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's offset in ``contexts``, row, and whether it matches an earlier one."""
    phrase_stops = contexts.starts + block["lead"].to_numpy() + parsing.trigger
    suffixes = parsing.suffix_array(
        Ragged.of_slices(contexts.values, contexts.starts, phrase_stops).to_binaries(),
        Ragged.of_slices(contexts.values, phrase_stops, contexts.stops).to_binaries(),
        contexts.lengths - parsing.depth + 1,
    )
    sort_keys = np.column_stack(
        [block[name].to_numpy() for name in (*ROW_KEY_COLUMNS, "start")]
    )
    ranks = np.unique(sort_keys, axis=0, return_inverse=True)[1].ravel()[
        suffixes.phrases
    ]
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(~suffixes.ties))
    is_duplicate = ranks > min_ranks[np.cumsum(~suffixes.ties) - 1]
    return (
        contexts.starts[suffixes.phrases] + suffixes.offsets,
        suffixes.phrases,
        is_duplicate,
    )


def _remove_byte_spans(length: int, texts: pa.Array, places: pa.Array) -> Columns:
    data = Ragged.of_bytes(texts)
    offsets = Ragged.of_lists(places, "start")
    sizes = Ragged.of_lists(places, "size")
    span_starts = data.starts[offsets.owners()] + offsets.values
    removed_mask = coverage_mask(
        len(data.values), span_starts, span_starts + sizes.values + length - 1
    )
    starts, stops = find_runs(removed_mask, data.bounds)
    bounds = np.searchsorted(starts, data.bounds)
    row_offsets = np.repeat(data.starts, np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, stops - row_offsets], ["start", "stop"]
    )
    return {
        "n_bytes": data.lengths,
        "removed": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
        "kept": data.where(~removed_mask).to_binaries(),
    }
