"""Word-level substring deduplication using De Bruijn graph compaction.

Each window of ``window`` words is an edge from its prefix node (all but the last word) to its
suffix node (all but the first). A document is a walk, and an edge traversed twice is a duplicate.

1. Consecutive edges with the same minimizer (the n-gram with the smallest hash) form a segment.
   Equal edges have equal minimizers, so segments with a unique minimizer are dropped.
2. A join with per-minimizer aggregates finds where the graph may branch. Elsewhere, all segments
   with that minimizer have the same words, including the preceding and following word.
3. Anti joins merge nonbranching segments that share a node into paths. Every walk that enters
   such a path follows it to the end, so a duplicated page is one row regardless of its length.
   At a branch, each segment is its own path, as is each edge of its first occurrence.
4. Each path is re-read from its source position. It is a duplicate only if the 128-bit digest
   of its words also occurs at an earlier position.

See Chikhi et al., "Compacting de Bruijn graphs from sequencing data quickly and in low memory"
(2016). See ``daybook.llm.corpus`` for the ordering of null and duplicate ids.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf, map_blocks
from daybook.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    to_keyed_documents,
    to_keyed_texts,
    take_row_keys,
)
from daybook.llm.hashing import digests, ngram_hashes, sliding_argminima
from daybook.llm.ragged import (
    Ragged,
    changes,
    coverage_mask,
    concat_ranges,
    repeats,
    find_runs,
    row_sums,
)
from daybook.llm.sites import (
    Parcels,
    salted_anchor_keys,
    find_duplicate_occurrences,
    with_occurrences,
)
from daybook.llm.words import Words, is_word_byte
from daybook.operators.joins import look_up
from daybook.sources.folders import Scratch, stage

_SEGMENT_FIELDS = {"context": "i8", "start": "i4", "stop": "i4", "repeated": "?"}
_PATH_DIGEST_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start int, stop int, digest_1 bigint, digest_2 bigint"
)
_DEDUP_RESULT_SCHEMA = "text binary, n_words bigint, n_removed bigint"


def remove_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Returns ``n_words``, ``n_removed`` and ``document`` (a struct of all input columns with the
    deduplicated text) for each row. Words are removed with their trailing whitespace; everything
    else is unchanged. Windows are matched against the original input, so the first occurrence of
    a passage is kept. Null text stays null and has no words. Text shorter than the window is
    never modified.
    """
    spans = find_repeated_spans(documents, window)
    df = with_occurrences(
        to_keyed_documents(documents), spans, "start", "stop", how="left"
    )
    text = F.col("document.text")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the counts.
    remove_spans_udf = block_udf(
        _remove_word_spans, _DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    df = df.select("document", remove_spans_udf(text, "places").alias("cut"))
    deduped_text = F.when(text.isNotNull(), F.col("cut.text").cast("string"))
    return df.select(
        F.col("document").withField("text", deduped_text).alias("document"),
        "cut.n_words",
        "cut.n_removed",
    )


def find_repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Return one row per verified duplicate span.

    The columns are ``id``, ``variant``, ``start``, ``stop`` and ``origin`` (the location of the
    first occurrence). Spans are half-open, zero-based word ranges and may overlap within a
    document. The result is empty if the corpus is empty or has no duplicates.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts = to_keyed_texts(documents)
    shuffle = Parcels.sized_for(texts, _SEGMENT_FIELDS)
    partitioned = shuffle.deal(
        texts, partial(_extract_segments, window), _partition_by_minimizer
    )
    repeated = shuffle.open(
        partitioned, _filter_repeated_segments, ["anchor", "context", "start", "stop"]
    )
    with Scratch(documents.sparkSession) as scratch:
        segments = scratch.stage(repeated)
        paths = scratch.stage(
            _compact_segments(scratch.stage(_mark_branches(segments, scratch)))
        )
        texts_with_paths = with_occurrences(
            texts, paths, "start", "stop", "first", how="inner"
        )
        path_digests = scratch.stage(
            map_blocks(
                texts_with_paths, partial(_hash_paths, window), _PATH_DIGEST_SCHEMA
            )
        )
        duplicates = find_duplicate_occurrences(path_digests, "digest_1", "digest_2")
        return stage(duplicates.select(*ROW_KEY_COLUMNS, "start", "stop", "origin"))


def _extract_segments(window: int, block: pa.RecordBatch) -> Columns:
    """Extract a block's segments, each spanning nodes ``start`` to ``stop`` of its document."""
    word_hashes = Words.of(block["text"]).hashes()
    gram_size = max(1, 2 * window // 5)
    gram_hashes = ngram_hashes(word_hashes.values, gram_size)
    edges = word_hashes.windows(window)
    minimizers = sliding_argminima(gram_hashes, window - gram_size + 1)[edges]
    segment_offsets = np.flatnonzero(changes(minimizers))
    starts = edges[segment_offsets]
    stops = starts + np.diff(segment_offsets, append=len(edges))
    rows = np.searchsorted(word_hashes.bounds, starts, "right") - 1
    # Zero-pad document boundaries so the first and last words also have neighbours.
    padded_hashes = ngram_hashes(
        np.insert(word_hashes.values, word_hashes.bounds, 0), window + 2
    ).view(np.int64)
    # The first and last edges, each with its adjacent words, cover the whole segment.
    context_hashes = (
        padded_hashes[starts + rows]
        ^ padded_hashes[stops - 1 + rows].byteswap()
        ^ (stops - starts)
    )
    return {
        **take_row_keys(block, rows),
        "anchor": gram_hashes[minimizers[segment_offsets]].view(np.int64),
        "context": context_hashes,
        "start": starts - word_hashes.starts[rows],
        "stop": stops - word_hashes.starts[rows],
    }


def _partition_by_minimizer(hand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hand["repeated"], is_redundant = repeats(hand["anchor"])
    return hand, salted_anchor_keys(hand, is_redundant)


def _filter_repeated_segments(bucket: np.ndarray) -> np.ndarray:
    return bucket.compress(bucket["repeated"] | repeats(bucket["anchor"])[0])


def _mark_branches(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Flag branching segments, marking the lowest id per anchor and context as ``first``."""
    contexts = scratch.stage(
        segments.groupBy("anchor", "context").agg(F.min("id").alias("first_id"))
    )
    branch_anchors = contexts.groupBy("anchor").count().where(F.col("count") > 1)
    branch_contexts = look_up(contexts, branch_anchors, "anchor", how="left_semi")
    return look_up(segments, branch_contexts, "anchor", "context").select(
        *ROW_KEY_COLUMNS,
        "start",
        "stop",
        F.col("first_id").isNotNull().alias("branching"),
        F.col("first_id").eqNullSafe(F.col("id")).alias("first"),
    )


def _compact_segments(segments: DataFrame) -> DataFrame:
    """Merge each chain of nonbranching segments into one path, keeping branching ones as is."""
    nonbranching = segments.where(~F.col("branching"))
    start_nodes = nonbranching.select(*ROW_KEY_COLUMNS, F.col("start").alias("node"))
    stop_nodes = nonbranching.select(*ROW_KEY_COLUMNS, F.col("stop").alias("node"))
    heads = start_nodes.join(stop_nodes, start_nodes.columns, "left_anti")
    tails = stop_nodes.join(start_nodes, start_nodes.columns, "left_anti")
    endpoints = heads.withColumn("head", F.lit(True)).union(
        tails.withColumn("head", F.lit(False))
    )
    next_endpoint = F.lead("node").over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("node")
    )
    paths = (
        endpoints.distinct()
        .withColumn("stop", next_endpoint)
        .where("head")
        .select(
            *ROW_KEY_COLUMNS,
            F.col("node").alias("start"),
            "stop",
            F.lit(False).alias("first"),
        )
    )
    return paths.unionByName(segments.where("branching").drop("branching"))


def _hash_paths(window: int, block: pa.RecordBatch) -> Columns:
    """Return the word span and digest of each path, and of each edge in a ``first`` path."""
    words = Words.of(block["text"])
    heads, tails, is_first = (
        Ragged.of_lists(block["places"], field) for field in ("start", "stop", "first")
    )
    sizes = tails.values - heads.values
    n_edges = np.where(is_first.values & (sizes > 1), sizes, 0)
    edges = concat_ranges(heads.values, heads.values + n_edges)
    rows = np.concatenate([heads.owners(), np.repeat(heads.owners(), n_edges)])
    starts = np.concatenate([heads.values, edges])
    stops = np.concatenate([tails.values, edges + 1]) + window - 1
    # Use both halves of each word's digest to rule out 64-bit hash collisions.
    word_digests = words.digests().T[words.codes.values].ravel()
    row_offsets = words.codes.starts[rows]
    digest_1, digest_2 = digests(
        word_digests, 2 * (row_offsets + starts), 2 * (row_offsets + stops)
    )
    return {
        **take_row_keys(block, rows),
        "start": starts,
        "stop": stops,
        "digest_1": digest_1,
        "digest_2": digest_2,
    }


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    data = Ragged.of_bytes(texts)
    word_starts, _ = find_runs(is_word_byte(data.values), data.bounds)
    bounds = np.searchsorted(word_starts, data.bounds)
    starts = Ragged.of_lists(spans, "start")
    stops = Ragged.of_lists(spans, "stop")
    rows = starts.owners()
    span_starts = bounds[rows] + starts.values
    span_stops = bounds[rows] + stops.values
    byte_stops = np.minimum(
        np.append(word_starts, len(data.values))[span_stops], data.stops[rows]
    )
    removed_mask = coverage_mask(len(data.values), word_starts[span_starts], byte_stops)
    return {
        "text": data.where(~removed_mask).to_binaries(),
        "n_words": np.diff(bounds),
        "n_removed": row_sums(
            coverage_mask(len(word_starts), span_starts, span_stops), bounds
        ),
    }
