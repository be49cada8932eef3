"""Read an archive written by ``WarcWriter``, validating each file against the manifest."""

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.blocks import BLOCK_BYTES, ddl_to_arrow_schema, map_batches
from daybook.llm.warc_format import RESPONSE, WARCINFO, Record, read_records
from daybook.llm.warc_writer import (
    MANIFEST,
    MANIFEST_SCHEMA,
    MAX_SHARDS,
    resolve_filesystem,
)
from daybook.sources.folders import exists, resolve_uri

_PAGE_SCHEMA = """
    page_id bigint, payload_bytes bigint, payload_digest string, record_type string,
    refers_to bigint, url string, record_id string, refers_to_record string, file string,
    payload binary
"""


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file. Raises for an incomplete archive, which has no manifest."""
    if not exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(
            f"{folder} has no {MANIFEST}, so it is not a finished archive"
        )
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record in the files that the manifest lists; others are not looked at.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for a revisit,
    which has no ``payload`` but names the page that has it in ``refers_to``. With ``payloads``
    off they are still read and checked, but not returned. A file that differs from the manifest,
    or a record from its digest, fails the read.
    """
    manifest = read_manifest(spark, folder)
    uri = resolve_uri(spark, folder)
    schema = ddl_to_arrow_schema(_PAGE_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                for pages in _read_file(uri, entry, payloads):
                    yield pa.RecordBatch.from_pylist(pages, schema)

    n_partitions = min(max(manifest.count(), 1), MAX_SHARDS)
    return map_batches(manifest.repartition(n_partitions), read_files, _PAGE_SCHEMA)


class _HashingReader(io.RawIOBase):
    """A stream wrapper that computes the SHA-256 of all bytes read."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int = -1) -> bytes:
        """Read up to ``size`` bytes and update the digest."""
        data = self.stream.read(size)
        self.digest.update(data)
        return data


def _read_file(uri: str, entry: dict, payloads: bool) -> Iterator[list[dict]]:
    filesystem, folder = resolve_filesystem(uri)
    pages, buffered_bytes = [], 0
    with filesystem.open_input_stream(
        f"{folder}/{entry['file']}", None, BLOCK_BYTES
    ) as stream:
        reader = _HashingReader(stream)
        for record in read_records(gzip.GzipFile(fileobj=reader, mode="rb")):
            if record.fields["warc-type"] != WARCINFO:
                pages.append({**_parse_page(record, payloads), "file": entry["file"]})
                buffered_bytes += len(record.block)
            if buffered_bytes >= BLOCK_BYTES:
                yield pages
                pages, buffered_bytes = [], 0
    if reader.digest.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} is not the file that the manifest lists")
    yield pages


def _parse_page(record: Record, payloads: bool) -> dict:
    warc_headers, (http_headers, payload) = record.fields, record.http()
    page = {
        "page_id": _parse_optional_int(warc_headers.get("page-id")),
        "record_type": warc_headers["warc-type"],
        "url": warc_headers["warc-target-uri"],
        "record_id": warc_headers["warc-record-id"],
    }
    if warc_headers["warc-type"] == RESPONSE:
        return page | {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "payload": payload if payloads else None,
        }
    return page | {
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": warc_headers["warc-payload-digest"].removeprefix("sha256:"),
        "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
        "refers_to_record": warc_headers["warc-refers-to"],
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
