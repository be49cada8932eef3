"""Find the few duplicate spans among many candidates, for the two exact deduplicators.

A *site* is a short span of a document with an ``anchor``, a hash that it shares with every site
that has text in common with it. Most anchors are unique, so sites are shuffled in packed form,
many per row, and only the relevant ones are expanded into individual rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.blocks import Columns, iter_block_slices, map_batches, to_record_batch
from daybook.llm.corpus import ROW_KEY_COLUMNS
from daybook.llm.ragged import Ragged, changes
from daybook.operators.joins import look_up

# A reduce task holds one bucket, with the sites of up to roughly this much text.
TEXT_BYTES_PER_BUCKET = 16 << 20

# Sites from this much text (one map batch) are compared map-side before the shuffle.
TEXT_BYTES_PER_MAP_BATCH = 8 << 20

_SHUFFLE_SCHEMA = pa.schema([("bucket", pa.int32()), ("sites", pa.binary())])

# Takes sites and returns those to shuffle with their partition keys. Equal keys share a bucket.
Partitioner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Parcels:
    """A packed shuffle of sites (NumPy records of dtype ``layout``) into ``buckets`` partitions."""

    layout: np.dtype
    buckets: int

    @classmethod
    def sized_for(cls, texts: DataFrame, fields: Mapping[str, str]) -> "Parcels":
        """Create a shuffle sized for ``texts``. Sites have a row key, an anchor and ``fields``."""
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dtype = np.dtype(
            [("anchor", "i8"), *fields.items(), ("id", "i8"), ("variant", "i8")]
        )
        return cls(dtype, max(n_partitions, -(-text_bytes // TEXT_BYTES_PER_BUCKET)))

    def deal(
        self,
        texts: DataFrame,
        find_sites: Callable[[pa.RecordBatch], Columns],
        partitioner: Partitioner,
    ) -> DataFrame:
        """Extract sites from each block of texts, partition them per map batch and shuffle."""

        def extract_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_block_slices(batch["text"], TEXT_BYTES_PER_MAP_BATCH):
                    map_batch = batch[rows]
                    sites = [
                        self._records(find_sites(map_batch[block]))
                        for block in iter_block_slices(map_batch["text"])
                    ]
                    yield self._pack(*partitioner(np.concatenate(sites)))

        # Sort so that a retried task produces the same map batches.
        return self._shuffle(
            texts.sortWithinPartitions(*ROW_KEY_COLUMNS), extract_and_pack
        )

    def pass_on(self, packed_sites: DataFrame, partitioner: Partitioner) -> DataFrame:
        """Repartition the sites of each bucket using ``partitioner``."""

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield self._pack(*partitioner(self._unpack(batches)))

        return self._shuffle(packed_sites, repack)

    def open(
        self,
        packed_sites: DataFrame,
        selector: Callable[[np.ndarray], np.ndarray],
        fields: Sequence[str],
    ) -> DataFrame:
        """Unpack each bucket and return the row key and ``fields`` of every selected site."""
        names = [*ROW_KEY_COLUMNS, *fields]
        schema = pa.schema(
            [(name, pa.from_numpy_dtype(self.layout[name])) for name in names]
        )

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            selected = selector(self._unpack(batches))
            yield to_record_batch(
                {name: selected[name].copy() for name in names}, schema
            )

        return map_batches(packed_sites, unpack, from_arrow_schema(schema))

    def _shuffle(self, df: DataFrame, pack: Callable) -> DataFrame:
        packed = map_batches(df, pack, from_arrow_schema(_SHUFFLE_SCHEMA))
        return packed.repartitionById(self.buckets, "bucket")

    def _records(self, columns: Columns) -> np.ndarray:
        sites = np.zeros(len(columns["anchor"]), self.layout)
        for name, values in columns.items():
            sites[name] = values
        return sites

    def _pack(self, sites: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        buckets = (keys % self.buckets).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(changes(buckets[order]))
        bounds = np.append(starts, len(sites)) * sites.itemsize
        packed = Ragged(sites.take(order).view(np.uint8), bounds).to_binaries()
        return to_record_batch(
            {"bucket": buckets[order[starts]], "sites": packed}, _SHUFFLE_SCHEMA
        )

    def _unpack(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        buffer = bytearray().join(
            Ragged.of_bytes(batch["sites"]).values for batch in batches
        )
        return np.frombuffer(buffer, self.layout)


def salted_anchor_keys(sites: np.ndarray, is_redundant: np.ndarray) -> np.ndarray:
    """Return each site's anchor as its partition key, salted for redundant sites.

    Salting prevents skew from hot anchors: a map batch sends each anchor to its bucket once, and
    already knows that its other sites with that anchor are duplicates.
    """
    salts = np.random.default_rng(0).integers(1 << 62, size=len(sites))
    return sites["anchor"] ^ (is_redundant * salts)


def find_duplicate_occurrences(
    occurrences: DataFrame, *content_columns: str
) -> DataFrame:
    """Return occurrences whose ``content_columns`` appear earlier, with the first as ``origin``."""
    position = F.struct(*ROW_KEY_COLUMNS, "start")
    origins = (
        occurrences.groupBy(*content_columns)
        .agg(F.min(position).alias("origin"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return look_up(occurrences, origins, *content_columns, how="inner").where(
        position > F.col("origin")
    )


def with_occurrences(
    documents: DataFrame, occurrences: DataFrame, *fields: str, how: str
) -> DataFrame:
    """Add each document's occurrences as ``places``, an array bounded by the document's length."""
    collected = occurrences.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct(*fields)).alias("places")
    )
    return look_up(documents, collected, *ROW_KEY_COLUMNS, how=how)
