"""Write pages to WARC files with a capture index, and read them back by byte range.

Each task writes its input pages to ``.warc.gz`` files, so payloads are not shuffled. Large payloads
are deduplicated: one copy is stored and the others become revisit records. Spark then builds a
sorted index with one line per capture. Readers look up captures in the index and read only the
matching byte ranges.

Each task attempt uses unique file names, and only files from successful attempts are indexed. The
index manifest is written last. Losing an executor causes a retry and at most an orphaned file.

Edge cases: null html becomes an empty payload. A null or empty URL is recorded as ``about:blank``,
and whitespace and control characters in a URL as ``%20``. A null page id is recorded as -1.
Duplicate rows each get a record. Empty input gives an empty archive. Other columns are not stored.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bordereau.llm import capture_index
from bordereau.llm.capture_index import CaptureIndex, StorageFolder, url_key
from bordereau.llm.ragged import batch_slices
from bordereau.llm.warc_format import (
    Page,
    decode_capture,
    encode_capture,
    encode_info,
    payload_digest,
)
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import summarize
from bordereau.sources.files import exists, qualify_path
from bordereau.sources.workspace import materialize

REVISIT_MIN_BYTES = 1000
FILE_BYTES = 1 << 30
BLOCK_LINES = 1000

# Size of the file splits assigned to readers, and of the payload batches they emit.
_READ_BYTES = 2 << 20
_BATCH_ROWS = 256

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "refers_to": pa.int64()}
_BYTE_RANGE_TYPE = pa.struct(
    {"filename": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_WRITE_RESULT_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"digest": pa.string(), "size": pa.int64(), "record": _BYTE_RANGE_TYPE}
)
_CAPTURE_SCHEMA = _WRITE_RESULT_SCHEMA.append(pa.field("original", _BYTE_RANGE_TYPE))
_RECORD_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"record_type": pa.string(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class Archive:
    """An archive folder created by :func:`write_archive`."""

    spark: SparkSession
    path: str

    def locate(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up captures by the key of each ``url``, and by ``page_id`` if that column exists.

        Each capture is returned once, even if it is requested multiple times.
        """
        prefix_parts = [url_key(_target_uri()), F.lit(" ")]
        if "page_id" in lookup_keys.columns:
            page_id_prefix = (
                f'{CaptureIndex(StorageFolder(self._uri)).timestamp} {{"page_id":'
            )
            prefix_parts += [
                F.lit(page_id_prefix),
                _page_id().cast("string"),
                F.lit(","),
            ]
        return self.locate_prefixes(lookup_keys.select(F.concat(*prefix_parts)))

    def locate_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Look up captures by a one-column DataFrame of key prefixes, such as ``org,example``."""
        sorted_prefixes = prefixes.toDF("prefix").dropna().distinct().orderBy("prefix")
        lines = sorted_prefixes.mapInArrow(
            partial(_search_index, self._uri), "line string"
        )
        capture = F.from_json(
            F.split("line", " ", 3)[2], from_arrow_schema(_CAPTURE_SCHEMA)
        )
        return lines.select(F.inline(F.array(capture)))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read each capture's ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        Revisits include the full payload. The read fails on a payload digest mismatch.
        """
        split_id = F.expr(f"record.offset DIV {_READ_BYTES}")
        by_file = captures.repartition(
            "record.filename", split_id
        ).sortWithinPartitions("record")
        return by_file.mapInArrow(
            partial(_read_records, self._uri), from_arrow_schema(_RECORD_SCHEMA)
        )

    @property
    def _uri(self) -> str:
        return qualify_path(self.spark, self.path)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder accessible to all executors.

    Payloads of at least ``revisit_min_bytes`` are deduplicated and stored with the largest page id.
    """
    archive = Archive(pages.sparkSession, path)
    if exists(archive.spark, path):
        raise FileExistsError(f"{path} exists, and an archive is never written over")
    uri = qualify_path(archive.spark, path)
    capture_time = (captured_at or datetime.now()).astimezone(UTC)

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    rows = pages.select(
        _page_id().alias("page_id"), _target_uri().alias("url"), payload
    )
    write_partition = partial(
        _write_records, uri, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    records = _with_originals(rows, revisit_min_bytes)
    write_results = records.mapInArrow(
        write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
    )
    captures = _with_original_locations(materialize(write_results, "captures"))

    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    line = F.concat_ws(
        " ", url_key(F.col("url")), F.lit(timestamp), F.to_json(F.struct("*"))
    )
    lines = captures.select(line.alias("line")).orderBy("line")
    write_partition = partial(_write_index, uri, block_lines)
    parts = lines.mapInArrow(write_partition, "first_line string, name string")
    capture_index.publish_manifest(
        StorageFolder(uri), [part.asDict() for part in parts.collect()], timestamp
    )
    return archive


def _page_id() -> Column:
    return F.coalesce(F.col("page_id").cast("long"), F.lit(-1))


def _target_uri() -> Column:
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    return F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page that stores each row's payload, or null if it stores its own."""
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    candidates = hashed.where(F.octet_length("payload") >= min_bytes).drop("payload")
    candidates = materialize(candidates, "payload-hashes")
    groups = summarize(
        candidates, ["content"], original="max(struct(page_id, url))", copies="count(*)"
    )
    originals = materialize(groups.where("copies > 1"), "originals")
    revisits = candidates.join(originals, "content").where(
        "page_id != original.page_id"
    )
    revisits = materialize(
        revisits.select("page_id", "content", "original").distinct(), "revisits"
    )
    return hashed.join(
        broadcast_if_small(revisits), ["page_id", "content"], "left"
    ).drop("content")


def _with_original_locations(write_results: DataFrame) -> DataFrame:
    """Add the byte range of each revisit's ``original``, so readers avoid a second lookup."""
    responses = write_results.where("refers_to IS NULL")
    locations = summarize(
        responses, ["page_id AS refers_to", "digest"], original="min(record)"
    )
    revisits = write_results.where("refers_to IS NOT NULL")
    resolved = revisits.join(
        materialize(locations, "responses"), ["refers_to", "digest"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _write_records(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = StorageFolder(uri)
    rows = _iter_rows(batches)
    for first_row in rows:
        write_results = _write_warc_file(
            folder, date, file_bytes, chain([first_row], rows)
        )
        for chunk in batched(write_results, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, _WRITE_RESULT_SCHEMA)


def _write_warc_file(
    folder: StorageFolder, date: str, file_bytes: int, rows: Iterator[dict]
) -> Iterator[dict]:
    """Write rows to a new file until it reaches ``file_bytes``, yielding each record's location."""
    filename = f"{uuid.uuid4().hex}.warc.gz"
    with folder.create(f"warc/{filename}") as file:
        file.write(encode_info(filename, date))
        for row in rows:
            page, payload = Page(row["page_id"], row["url"]), row["payload"]
            original = row["original"] and Page(**row["original"])
            offset = file.tell()
            length = file.write(encode_capture(page, date, payload, original))
            yield vars(page) | {
                "digest": payload_digest(payload),
                "size": len(payload),
                "refers_to": original and original.page_id,
                "record": {"filename": filename, "offset": offset, "length": length},
            }
            if offset + length >= file_bytes:
                break


def _write_index(
    uri: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (row["line"] for row in _iter_rows(batches))
    if first_line := next(lines, None):
        part = capture_index.write_part(
            StorageFolder(uri), chain([first_line], lines), block_lines
        )
        yield pa.RecordBatch.from_pylist([part])


def _search_index(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = CaptureIndex(StorageFolder(uri))
    lines = (
        line
        for row in _iter_rows(batches)
        for line in index.starting_with(row["prefix"])
    )
    for chunk in batched(lines, _BATCH_ROWS):
        yield pa.record_batch({"line": chunk})


def _read_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = StorageFolder(uri)
    for batch in batches:
        for chunk in batch_slices(batch["size"].to_numpy(), _READ_BYTES):
            captures = batch[chunk].select(["record", "original"]).to_pylist()
            records = [_read_record(folder, **capture) for capture in captures]
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_record(folder: StorageFolder, record: dict, original: dict | None) -> dict:
    def read_range(filename: str, offset: int, length: int) -> bytes:
        return folder.read_range(f"warc/{filename}", offset, length)

    capture = decode_capture(read_range(**record))
    payload = (
        decode_capture(read_range(**original)).payload
        if capture.original
        else capture.payload
    )
    if payload_digest(payload) != capture.digest:
        raise ValueError(
            f"the payload of {capture.page} does not have its recorded digest"
        )
    return vars(capture.page) | {
        "record_type": "revisit" if capture.original else "response",
        "refers_to": capture.original and capture.original.page_id,
        "payload": payload,
    }
