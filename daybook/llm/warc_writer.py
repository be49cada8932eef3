"""Write pages to a sharded WARC archive with byte-for-byte deterministic output.

Pages are range-partitioned into shards and sorted by id. Shard boundaries come from hash-based
sampling, so they do not depend on the input partitioning. Each shard is written by one task,
which rolls over to a new file based on compressed size. A file is renamed to its final name only
when complete, and the archive is committed only when its manifest exists. Tasks are idempotent:
a retry writes the same bytes to the same file names.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import warc_format
from daybook.llm.blocks import ddl_to_arrow_schema, iter_block_slices, map_batches
from daybook.llm.corpus import encode_null_key, decode_null_key, to_valid_utf8
from daybook.llm.fitting import lot
from daybook.llm.warc_format import Capture
from daybook.operators.joins import look_up
from daybook.operators.timeline import assign_ids
from daybook.sources.folders import Scratch, resolve_uri, list_names, rename

MANIFEST = "manifest"
MANIFEST_SCHEMA = """
    file string, records bigint, bytes bigint, sha256 string,
    first_page_id bigint, last_page_id bigint
"""

# Capped because every task receives all shard boundaries, at about 100 bytes each.
MAX_SHARDS = 100_000

# This sample size keeps most shards within 5% of their target size.
_SAMPLES_PER_SHARD = 512

# Approximate header overhead per record.
_HEADER_BYTES = 600

_KEY_COLUMNS = ["id", "digest"]


@dataclass(frozen=True)
class WarcWriter:
    """Sharded WARC archive writer. Increase ``file_bytes`` to get fewer files for a large crawl.

    Each shard holds about ``shard_bytes`` of pages, or more if needed to limit the shard count to
    about ``max_shards``. Shards are streamed, never held in memory. A file rolls over before its
    compressed size would exceed ``file_bytes``, but always has at least one page. Pages have no
    timestamp, so all records use ``date``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated.
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 8 << 20
    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    max_shards: int = MAX_SHARDS

    def write(self, pages: DataFrame, output_dir: str) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory.

        Among rows with identical payloads, the lowest id becomes the response record and the rest
        become revisit records. Ties are broken by URL, then arbitrarily among identical rows. A
        null html becomes an empty payload, a null URL becomes a URN, and null ids sort last. Other
        columns are ignored. Empty input produces a manifest with no files.
        """
        spark = pages.sparkSession
        if list_names(spark, output_dir):
            raise FileExistsError(f"archive folder {output_dir} is not empty")
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        records = pages.select(
            encode_null_key(F.col("page_id")).alias("id"),
            F.sha2(payload, 256).alias("digest"),
            to_valid_utf8("url").alias("url"),
            F.length(payload).alias("size"),
            payload.alias("payload"),
        )
        uri = resolve_uri(spark, output_dir)
        schema = ddl_to_arrow_schema(MANIFEST_SCHEMA)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                list(self._write_files(uri, batches)), schema
            )

        temp_manifest_path = f"{output_dir}/_{MANIFEST}-{uuid.uuid4().hex}"
        with Scratch(spark) as scratch:
            metadata = scratch.stage(records.drop("payload"))
            boundaries = self._cuts(metadata)
            # Union in the revisit markers to shuffle payloads once; each sorts before its pages.
            shards = (
                records.unionByName(
                    self._revisit_notes(metadata), allowMissingColumns=True
                )
                .withColumn(
                    "shard", _find_shard_index(F.struct(*_KEY_COLUMNS), boundaries)
                )
                .repartitionById(len(boundaries) + 1, "shard")
                .sortWithinPartitions(*_KEY_COLUMNS, F.isnull("original"), "url")
                .withColumn("page_id", decode_null_key(F.col("id")))
            )
            map_batches(shards, write_shards, MANIFEST_SCHEMA).write.json(
                temp_manifest_path
            )
        rename(spark, temp_manifest_path, f"{output_dir}/{MANIFEST}")

    def _cuts(self, listed: DataFrame) -> list[tuple[int, str]]:
        """Return the shard boundaries: the start key of every shard except the first."""
        weight = F.col("size").cast("bigint") + _HEADER_BYTES
        total_bytes = listed.agg(F.sum(weight)).first()[0] or 0
        shard_bytes = max(self.shard_bytes, total_bytes / self.max_shards)
        count = F.floor(
            weight * (_SAMPLES_PER_SHARD / shard_bytes) + lot(F.struct(*_KEY_COLUMNS))
        )
        samples = listed.where(count > 0).select(
            *_KEY_COLUMNS, F.explode(F.sequence(F.lit(1), count))
        )
        numbered = assign_ids(samples, samples.columns, number=0)
        boundaries = numbered.where(F.col("number") % _SAMPLES_PER_SHARD == 0).select(
            *_KEY_COLUMNS
        )
        return sorted(map(tuple, boundaries.distinct().collect()))

    def _revisit_notes(self, listed: DataFrame) -> DataFrame:
        """Return marker rows linking each page with a deduplicated payload to its ``original``."""
        originals = (
            listed.where(F.col("size") >= self.min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.min(F.struct("id", "url")).alias("first"), F.count("*").alias("pages")
            )
            .where(F.col("pages") > 1)
        )
        original = F.struct(
            decode_null_key(F.col("first.id")).alias("page_id"), "first.url"
        )
        matched = look_up(
            listed.select(*_KEY_COLUMNS).distinct(), originals, "digest", how="inner"
        )
        return matched.select(*_KEY_COLUMNS, original.alias("original"))

    def _write_files(
        self, uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for block_slice in iter_block_slices(batch["payload"])
            for row in batch[block_slice].to_pylist()
        )
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            file_members = self._roll(shard, self._members(shard_rows))
            for name, members in groupby(file_members, lambda member: member[0]):
                yield self._write_file(uri, name, (member[1:] for member in members))

    def _members(self, rows: Iterable[dict]) -> Iterator[tuple[int | None, bytes]]:
        """Yield each page's id and compressed record (one gzip member)."""
        for _, group in groupby(rows, lambda row: (row["id"], row["digest"])):
            first = next(group)
            original = first["original"] and Capture(
                *first["original"].values(), first["digest"]
            )
            pages = group if original else chain([first], group)
            for url, copies in groupby(pages, lambda row: row["url"]):
                for copy_index, row in enumerate(copies):
                    capture = Capture(row["page_id"], url, row["digest"], copy_index)
                    yield capture.page_id, self._member(capture, original, row)

    def _member(self, capture: Capture, original: Capture | None, row: dict) -> bytes:
        if original in (None, capture):
            return warc_format.build_response_record(capture, self.date, row["payload"])
        return warc_format.build_revisit_record(
            capture, self.date, row["size"], original
        )

    def _roll(self, shard: int, members: Iterable[tuple]) -> Iterator[tuple]:
        """Yield ``(file name, page id, member)``, rolling over to a new file at the size limit."""
        file_index, remaining_bytes = -1, 0
        for page_id, member in members:
            if len(member) > remaining_bytes:
                file_index += 1
                name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
                remaining_bytes = self.file_bytes - len(
                    warc_format.build_warcinfo_record(name, self.date)
                )
            remaining_bytes -= len(member)
            yield name, page_id, member

    def _write_file(self, uri: str, name: str, members: Iterable[tuple]) -> dict:
        filesystem, output_dir = resolve_filesystem(uri)
        filesystem.create_dir(output_dir)
        temp_path = f"{output_dir}/_{name}.{uuid.uuid4().hex}.open"
        warcinfo = warc_format.build_warcinfo_record(name, self.date)
        manifest_entry = {"file": name}
        digest = hashlib.sha256(warcinfo)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            for count, (page_id, member) in enumerate(members, 1):
                stream.write(member)
                digest.update(member)
                manifest_entry.setdefault("first_page_id", page_id)
                manifest_entry.update(last_page_id=page_id, records=count)
            manifest_entry.update(bytes=stream.tell(), sha256=digest.hexdigest())
        filesystem.move(temp_path, f"{output_dir}/{name}")
        return manifest_entry


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark directory URI to a PyArrow filesystem and path for use in a task."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _find_shard_index(key: Column, boundaries: list[tuple[int, str]]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    bounds_json = json.dumps(
        [dict(zip(_KEY_COLUMNS, boundary)) for boundary in boundaries]
    )
    bounds = F.from_json(
        F.lit(bounds_json), "array<struct<id: bigint, digest: string>>"
    )
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length() + 1))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)
