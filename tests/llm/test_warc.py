"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import zlib
from dataclasses import replace
from pathlib import Path

import pytest

from daybook.llm import warc_writer
from daybook.llm.warc_reader import read_archive, read_manifest
from daybook.llm.warc_writer import WarcWriter
from tests.llm.made_up import TextGenerator, documents
from tests.support import to_multiset, to_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_WRITER = WarcWriter(shard_bytes=100_000, file_bytes=12_000)


@pytest.fixture(scope="module")
def pages():
    generator = TextGenerator(10)
    duplicate_text = generator.prose()
    texts = [generator.prose() if n % 3 else duplicate_text for n in range(300)]
    return [(n, f"http://example.test/{n}", text) for n, text in enumerate(texts)]


@pytest.fixture
def archive(spark, pages, output):
    SMALL_FILE_WRITER.write(documents(spark, pages, PAGES_SCHEMA), output)
    return output


def read_warc_files(directory):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(directory).glob("*.warc.gz"))
    }


def test_pages_round_trip_with_deduplicated_payloads(spark, pages, archive):
    records = {
        row["page_id"]: row
        for row in read_archive(spark, archive).toArrow().to_pylist()
    }

    for page_id, url, html in pages:
        record = records[page_id]
        original = record if page_id % 3 else records[0]
        assert (record["url"], original["payload"]) == (url, html.encode())
        assert record["refers_to_record"] == (
            None if original is record else original["record_id"]
        )
    assert len({record["record_id"] for record in records.values()}) == len(pages)


def test_files_cover_contiguous_id_ranges_within_size_limit(spark, archive):
    files = read_warc_files(archive)
    manifest_df = read_manifest(spark, archive).orderBy("file")
    id_ranges = to_tuples(manifest_df, "first_page_id", "last_page_id")

    assert dict(to_tuples(manifest_df, "file", "bytes")) == {
        name: len(data) for name, data in files.items()
    }
    assert [first for first, _ in id_ranges] == [0] + [
        last + 1 for _, last in id_ranges[:-1]
    ]
    assert 11_000 < max(map(len, files.values())) <= SMALL_FILE_WRITER.file_bytes
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    assert not list(Path(archive).glob("_*"))


def test_max_shards_increases_shard_size_without_dropping_pages(spark, pages, output):
    writer = replace(SMALL_FILE_WRITER, shard_bytes=1000, max_shards=3)

    writer.write(documents(spark, pages, PAGES_SCHEMA), output)

    files = read_warc_files(output)
    assert len({name.split("-")[1] for name in files}) == pytest.approx(3, abs=1)
    assert max(map(len, files.values())) <= writer.file_bytes
    assert to_multiset(read_archive(spark, output), "page_id", "url") == to_multiset(
        [page[:2] for page in pages]
    )


def test_each_record_is_a_separate_gzip_member(archive):
    remaining = next(iter(read_warc_files(archive).values()))
    records = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert (
        records[0].startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and len(records) > 2
    )
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_output_is_independent_of_partitioning_and_row_order(
    scattered, pages, archive, tmp_path
):
    second_output = str(tmp_path / "with a space")
    SMALL_FILE_WRITER.write(
        documents(scattered, pages[::-1], PAGES_SCHEMA).repartition(3), second_output
    )
    assert read_warc_files(second_output) == read_warc_files(archive)


def test_edge_case_and_duplicate_rows_each_produce_a_record(spark, output):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n" * 10
    large_html = "x" * 3_000_000
    rows = [
        (None, None, warc_like_html),
        (5, "a b\r\nX: é", warc_like_html),
        (5, "a b\r\nX: é", warc_like_html),
    ]
    rows += [
        (5, "", None),
        (6, "u", ""),
        (7, "u", "y" * 99),
        (8, "u", "y" * 99),
        (9, "u", large_html),
    ]

    SMALL_FILE_WRITER.write(documents(spark, rows, PAGES_SCHEMA), output)

    escaped_url = "a%20b%0D%0AX:%20%C3%A9"
    assert to_multiset(
        read_archive(spark, output), "page_id", "url", "payload_bytes", "refers_to"
    ) == to_multiset(
        [
            (None, "urn:page:None", 160, 5),
            (5, escaped_url, 160, None),
            (5, escaped_url, 160, 5),
        ]
        + [
            (5, "urn:page:5", 0, None),
            (6, "u", 0, None),
            (7, "u", 99, None),
            (8, "u", 99, None),
        ]
        + [(9, "u", 3_000_000, None)]
    )


def test_incomplete_archive_cannot_be_read_or_overwritten(
    spark, pages, output, monkeypatch
):
    def fail_rename(*_):
        raise OSError("stopped by the test")

    monkeypatch.setattr(warc_writer, "rename", fail_rename)
    with pytest.raises(OSError, match="stopped"):
        SMALL_FILE_WRITER.write(documents(spark, pages, PAGES_SCHEMA), output)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, output)
    with pytest.raises(FileExistsError):
        SMALL_FILE_WRITER.write(documents(spark, pages, PAGES_SCHEMA), output)


@pytest.mark.parametrize(
    "old, new", [(b"200 OK", b"200 ok"), (b"example.test", b"example.text")]
)
def test_read_fails_on_corrupted_file(spark, archive, old, new):
    # Corrupt the file: one case changes a content block, the other changes bytes outside any block.
    path = min(Path(archive).glob("*.warc.gz"))
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(old, new))
    )
    with pytest.raises(
        Exception, match="is damaged|not the file that the manifest lists"
    ):
        read_archive(spark, archive).collect()
