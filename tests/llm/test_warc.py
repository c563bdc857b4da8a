"""Tests for WARC archive round trips, format compliance and index lookups."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from bordereau.llm import capture_index, queries
from bordereau.llm.capture_index import CaptureIndex, StorageFolder, url_key
from bordereau.llm.warc import write_archive
from tests.books import to_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_clashing_columns

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
AT_LIMIT, UNDER_LIMIT = "é" * 500, "x" * 999

# Synthetic pages, including parser edge cases, each paired with the ID of the page it revisits.
ARCHIVED_PAGES = [
    ((1, "http://example.com/a", AT_LIMIT), 12),
    ((2, "https://www.EXAMPLE.com/a#top", AT_LIMIT), 12),
    *[((12, "http://example.com/a", AT_LIMIT), None)] * 2,
    ((3, "http://blog.example.com/", UNDER_LIMIT), None),
    ((4, "http://example.org/ü😀", UNDER_LIMIT), None),
    ((5, None, None), None),
    ((6, "", ""), None),
    ((7, "not a url\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"), None),
    ((8, "http://example.org/long", "long " * 700_000), None),
    ((None, "http://example.net", "no id"), None),
]


@pytest.fixture(scope="module")
def pages(spark):
    df = to_frame(spark, [page for page, _ in ARCHIVED_PAGES], PAGE_SCHEMA)
    return with_clashing_columns(df, "payload", "original", "content").coalesce(2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "my crawl"


@pytest.fixture(scope="module")
def archive(pages, folder):
    capture_time = datetime(2025, 3, 4, tzinfo=UTC)
    return write_archive(
        pages, str(folder), capture_time, file_bytes=1200, block_lines=2
    )


def test_round_trip_preserves_all_payloads(archive, pages):
    records = archive.read(archive.locate(pages))
    assert_same_rows(
        records.select("page_id", "payload", "record_type", "refers_to").collect(),
        [
            (
                page_id or -1,
                (html or "").encode(),
                "revisit" if original else "response",
                original,
            )
            for (page_id, _, html), original in ARCHIVED_PAGES
        ],
    )


def test_locates_captures_by_url_and_host_prefix(spark, archive):
    def single_column_df(name, *values):
        return to_frame(spark, [(value,) for value in values], {name: "string"})

    by_url = archive.locate(
        single_column_df("url", "example.com/a", "http://example.com/absent", "zzz")
    )
    assert sorted(row.page_id for row in by_url.collect()) == [1, 2, 12, 12]
    by_site = archive.locate_prefixes(single_column_df("prefix", "com,example", None))
    assert sorted(row.page_id for row in by_site.collect()) == [1, 2, 3, 12, 12]


def test_output_files_are_valid_warc(archive, folder):
    record_types = []
    files = list(folder.glob("warc/*.warc.gz"))
    for buffer in (gzip.decompress(file.read_bytes()) for file in files):
        while buffer:
            header, buffer = buffer.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2025-03-04T00:00:00Z" in header
            )
            record_types += re.findall(rb"\nWARC-Type: (\w+)", header)
            buffer = buffer[int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4 :]
    assert len(files) > 2
    assert sorted(record_types) == [b"response"] * 9 + [b"revisit"] * 2 + [
        b"warcinfo"
    ] * len(files)


def test_read_fails_on_payload_digest_mismatch(archive, pages):
    corrupt_df = archive.locate(pages.filter("page_id = 1")).withColumn(
        "original", F.col("record")
    )
    with pytest.raises(PythonException, match="recorded digest"):
        archive.read(corrupt_df).collect()


def test_write_fails_if_archive_exists(archive, pages):
    with pytest.raises(FileExistsError):
        write_archive(pages, archive.path)


def test_empty_input_writes_empty_archive(pages, tmp_path):
    empty_archive = write_archive(pages.limit(0), f"{tmp_path}/empty")
    assert empty_archive.read(empty_archive.locate(pages)).collect() == []


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://user@www2.Example.com:443/A/b?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.com?": "com,example)/",
        "http://[::1]/x": "[::1])/x",
    }
    urls = to_frame(spark, [(url,) for url in expected_keys], {"url": "string"})
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_lookup_reads_only_matching_blocks_and_ignores_uncommitted_parts(
    tmp_path, monkeypatch
):
    folder = StorageFolder(tmp_path.as_uri())
    lines = [f"key{i:04}" for i in range(3000)]
    parts = [
        capture_index.write_part(folder, batch, 10) for batch in batched(lines, 750)
    ]
    capture_index.write_part(folder, ["key1234 from a failed attempt"], 10)
    capture_index.publish_manifest(folder, parts[::-1], "2025")
    reads, read_range = [], folder.read_range
    monkeypatch.setattr(
        folder, "read_range", lambda *args: reads.append(args) or read_range(*args)
    )

    index = CaptureIndex(folder)
    assert (list(index.starting_with("key1234")), len(reads)) == (["key1234"], 1)
    for prefix in ("", "a", "key0000", "key07", "key0750", "key2999", "z"):
        assert list(index.starting_with(prefix)) == [
            key for key in lines if key.startswith(prefix)
        ]


def test_sample_pages_round_trip(spark, sample_book):
    pages = pq.read_table(f"{sample_book}/pages.parquet").to_pylist()
    expected = [
        (row["page_id"], hashlib.sha1(row["html"].encode()).hexdigest())
        for row in pages
    ]
    actual_df = queries.archive_pages(spark, sample_book).select(
        "page_id", "payload_digest"
    )
    assert_same_rows(actual_df.collect(), expected)
