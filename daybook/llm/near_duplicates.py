"""Near-duplicate detection using MinHash LSH and connected components.

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. Signatures are split into bands, and documents that match on a band share a bucket.
3. Each bucket member is compared only with the bucket's pivot, its most central member: first by
   signature, then by full shingle set. This resolves a bucket of close duplicates of any size.
4. Members that remain unconnected may still match each other. Those with too many unique shingles
   to match are pruned; the rest are compared in tiles of bounded size, each of which emits a
   spanning forest rather than all pairs. No candidate is capped or dropped.
5. The large-star/small-star algorithm computes connected components from the edges.

See ``daybook.llm.corpus`` for how null and duplicate ids are ordered.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.corpus import (
    ROW_KEY_COLUMNS,
    to_keyed_documents,
    to_keyed_texts,
    decode_null_key,
)
from daybook.llm.minhash import MinHash
from daybook.llm.ragged import Ragged, concat_ranges
from daybook.operators.components import connected_components
from daybook.operators.joins import look_up
from daybook.operators.timeline import Timeline
from daybook.sources.folders import Scratch, stage

# A tile holds two blocks, each with about this many shingles and at most this many documents.
BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 512

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_NODE_TYPE = "struct<id: bigint, variant: bigint>"


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

    A text that is null or has no words matches nothing. ``component_id`` is null only if every
    id in the group is null. Other columns are ignored, and empty input yields empty output.
    """
    return _find_component_roots(documents, minhash).select(
        decode_null_key(F.col("node.id")).alias("doc_id"),
        "n_shingles",
        decode_null_key(F.col("root.id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns."""
    roots = _find_component_roots(documents, minhash).where(
        F.col("node") == F.col("root")
    )
    root_keys = roots.select("node.*").distinct()
    rows = look_up(
        to_keyed_documents(documents), root_keys, *ROW_KEY_COLUMNS, how="left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("id"))
    return (
        rows.withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .select("document.*")
    )


def _find_component_roots(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``node``, ``n_shingles`` and ``root`` (its component's lowest node)."""
    texts = to_keyed_texts(documents).select(
        F.struct(*ROW_KEY_COLUMNS).alias("node"), "text"
    )
    with Scratch(documents.sparkSession) as scratch:
        sketched = texts.select("node", minhash.sketch("text").alias("sketch"))
        sketches = scratch.stage(sketched.select("node", "sketch.*"))
        signatures = scratch.stage(
            sketches.where(F.col("n_shingles") > 0)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("node").alias("node"), F.first("signature").alias("signature"))
        )
        roots = connected_components(
            _find_verified_edges(texts, signatures, minhash, scratch)
        )
        digest_roots = signatures.join(roots, "node", "left").select(
            *_DIGEST_COLUMNS, F.coalesce("root", "node").alias("root")
        )
        return stage(
            sketches.join(digest_roots, _DIGEST_COLUMNS, "left").select(
                "node", "n_shingles", F.coalesce("root", "node").alias("root")
            )
        )


def _find_verified_edges(
    texts: DataFrame, signatures: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return enough verified edges between representatives to connect each duplicate group."""
    members = scratch.stage(
        _with_pivots(scratch.stage(_find_bucket_members(signatures, minhash)))
    )
    shingle_sets = scratch.stage(
        look_up(texts, members.select("node").distinct(), "node", how="left_semi")
        .select("node", minhash.shingles("text").alias("shingles"))
        .dropDuplicates(["node"])
    )
    pivot_edges = scratch.stage(
        _find_pivot_edges(members, signatures, shingle_sets, minhash)
    )
    edges = pivot_edges.select("node", "other")
    unresolved = scratch.stage(_find_unresolved_members(members, pivot_edges))
    if unresolved.isEmpty():
        return edges
    blocks = _assign_blocks(
        scratch.stage(_filter_by_shingle_overlap(unresolved, shingle_sets, minhash))
    )
    tile_assignments = _assign_tiles(scratch.stage(unresolved.join(blocks, "node")))
    tiles = tile_assignments.join(shingle_sets, "node").groupBy(
        "low_block", "high_block"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(minhash, tile)

    return edges.union(
        tiles.applyInArrow(find_edges, f"node {_NODE_TYPE}, other {_NODE_TYPE}")
    )


def _find_bucket_members(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of shared buckets. A larger total bucket size gives a lower ``rank``."""
    banded = signatures.select(
        "node", F.explode(minhash.buckets("signature")).alias("bucket")
    )
    shared_buckets = banded.groupBy("bucket").count().where(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return look_up(banded, shared_buckets, "bucket", how="inner").select(
        "bucket",
        "node",
        F.struct((-centrality).alias("solitude"), "node").alias("rank"),
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    pivots = members.groupBy("bucket").agg(F.min("rank").alias("pivot"))
    return look_up(members.drop("rank"), pivots, "bucket", how="inner")


def _find_pivot_edges(
    members: DataFrame, signatures: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges from a ``node`` to ``other``, the ``pivot`` of one of its buckets."""
    pairs = (
        members.select("node", "pivot")
        .distinct()
        .withColumn("other", F.col("pivot.node"))
    )
    pairs = _join_pair_values(
        pairs.where(F.col("node") != F.col("other")), signatures, "signature"
    )
    candidates = pairs.where(minhash.may_link("signature", "other_signature"))
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
    sizes = [F.size(name).cast("bigint") for name in ("shingles", "other_shingles")]
    verified = _join_pair_values(candidates, shingle_sets, "shingles").where(
        minhash.links(overlap, *sizes)
    )
    return verified.select("node", "other", "pivot")


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    values = nodes.select("node", column)
    return pairs.join(values, "node").join(
        values.toDF("other", f"other_{column}"), "other"
    )


def _find_unresolved_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets where they are not all known to be connected.

    Members with the same ``label`` are known to be connected. A member's label is its most
    central matching pivot, or the member itself if no pivot matches.
    """
    labels = pivot_edges.groupBy("node").agg(F.min("pivot")["node"].alias("label"))
    labelled = (
        members.where(F.col("node") != F.col("pivot.node"))
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    buckets = labelled.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    return look_up(labelled, buckets.where("mixed"), "bucket", how="left_semi")


def _filter_by_shingle_overlap(
    unresolved: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep unresolved nodes whose shingle overlap with all the others combined allows a match."""
    nodes = unresolved.groupBy("node").agg(
        F.min("pivot").alias("pivot"), F.min("label").alias("label")
    )
    nodes = nodes.join(shingle_sets, "node")
    unique_shingle_counts = (
        nodes.select("node.*", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(name).alias(name) for name in ROW_KEY_COLUMNS],
        )
        .where(F.col("holders") == 1)
        .groupBy(F.struct(*ROW_KEY_COLUMNS).alias("node"))
        .agg(F.count("*").alias("own"))
    )
    size = F.size("shingles").cast("bigint")
    max_overlap = size - F.zeroifnull("own")
    return (
        nodes.join(unique_shingle_counts, "node", "left")
        .where(minhash.links(max_overlap, size, max_overlap))
        .select("node", "pivot", "label", size.alias("size"))
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Partition nodes into blocks, keeping those with the same pivot and label adjacent."""
    weight = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    ordered = Timeline.of(
        nodes.withColumn("queue", F.lit(0)), ["queue"], ["pivot", "label", "node"]
    )
    block = F.floor((F.col("load") - weight) / BLOCK_SHINGLES)
    return ordered.running_sums(load=weight).select("node", block.alias("block"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each node to the tiles (block pairs) in which it must be compared.

    A node's block is paired with every block that has a differently labelled node in the same
    bucket.
    """
    label_ranges = members.groupBy("bucket", F.col("block").alias("other_block")).agg(
        F.min("label").alias("first_label"), F.max("label").alias("last_label")
    )
    label_differs = (F.col("label") != F.col("first_label")) | (
        F.col("label") != F.col("last_label")
    )
    return (
        members.join(label_ranges, "bucket")
        .where(label_differs)
        .select(
            F.least("block", "other_block").alias("low_block"),
            F.greatest("block", "other_block").alias("high_block"),
            "block",
            "node",
            F.xxhash64("label").alias("label"),
        )
        .distinct()
    )


def _find_spanning_edges(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Compare the shingle sets of a tile's two blocks and return edges that merge components."""
    shingle_sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    block_ids = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    row_ids = shingle_sets.owners()
    sizes = shingle_sets.lengths
    positions = np.flatnonzero((block_ids == tile["high_block"].to_numpy())[row_ids])
    positions = positions[np.argsort(shingle_sets.values[positions])]
    shingles = shingle_sets.values[positions]
    postings = row_ids[positions]

    src_rows, dst_rows = [], []
    for row in np.flatnonzero(block_ids == tile["low_block"].to_numpy()):
        query = shingle_sets.values[shingle_sets.starts[row] : shingle_sets.stops[row]]
        matches = concat_ranges(
            np.searchsorted(shingles, query), np.searchsorted(shingles, query, "right")
        )
        overlap = np.bincount(postings[matches], minlength=len(shingle_sets))
        linked = np.flatnonzero(
            minhash.links(overlap, sizes[row], sizes) & (labels != labels[row])
        )
        merged_labels, first_indices = np.unique(labels[linked], return_index=True)
        labels[np.isin(labels, merged_labels)] = labels[row]
        src_rows += [row] * len(merged_labels)
        dst_rows += linked[first_indices].tolist()
    edges = {"node": src_rows, "other": dst_rows}
    return pa.table(
        {name: tile["node"].take(np.array(rows, int)) for name, rows in edges.items()}
    )
