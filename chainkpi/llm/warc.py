"""Write pages to WARC 1.1 archives and read them back.

Output is deterministic: the same pages and settings produce byte-identical files, regardless of input partitioning.
Each record is a separate gzip member, so a reader can seek to any record's offset.

Files are renamed to their final path only when complete, and the manifest commits the archive. Task retries
are idempotent, as they rename an identical file into place, and readers open only files listed in the manifest.
"""

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import attrgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.functions.times import as_utc
from chainkpi.llm.columns import null_to_max_long, bucketize
from chainkpi.operators.joins import lookup_join
from chainkpi.session import materialize
from chainkpi.sources.files import HadoopDirectory

MANIFEST_NAME = "manifest"
MANIFEST_SCHEMA = "file_name string, records bigint, bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, file_name string, file_offset bigint"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:unknown"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 31
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 512
_READ_CHUNK_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and compression settings for an archive.

    A shard is a range of page ids holding about `shard_bytes` uncompressed, or less if needed to reach
    `min_shards`. Each of its files holds at most `file_bytes` compressed, unless it contains a single page.
    """

    shard_bytes: int = 1 << 30
    min_shards: int = 24
    file_bytes: int = 100 << 20
    compression_level: int = 4


class _Page(NamedTuple):
    shard: int
    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    # The remaining fields are set only for pages with a duplicate payload.
    shared_sha1: bytes | None
    first_id: int | None
    first_url: str | None


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to `archive_dir`, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records. Headers and digests are regenerated and dated `captured_at`.

    A null html is written as an empty payload and a null url as ``urn:unknown``. Invalid URL characters are
    percent-encoded. Null ids sort last, and among equal ids the smallest url becomes the response. A duplicate
    row is a revisit of its first copy. Empty input produces an empty manifest. Other columns are ignored.
    A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    target = HadoopDirectory(spark, archive_dir)
    if target.exists(f"{MANIFEST_NAME}/_SUCCESS"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    target.create()
    archive_uri = target.uri()
    date = as_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    pages = pages.withColumns(
        {
            "payload_bytes": F.length("payload"),
            "content": F.unhex(F.sha2("payload", 256)),
        }
    )
    page_index = materialize(
        pages.withColumn("sha1", F.unhex(F.sha1("payload"))).drop("payload")
    )
    bounds = _compute_shard_bounds(page_index, layout)

    records = lookup_join(
        pages,
        _find_duplicate_payloads(page_index, min_revisit_bytes),
        ["content"],
        "left",
        ["page_id", "url"],
    )
    is_first = F.expr(
        "shared_sha1 IS NULL OR page_id <=> first_id AND url <=> first_url"
    )
    shard = bucketize(_record_sort_key(), bounds, "struct<id:bigint,tie:bigint>")
    records = records.withColumns(
        {"payload": F.when(is_first, F.col("payload")), "shard": shard}
    )
    records = records.repartitionById(len(bounds) + 1, "shard")
    records = records.sortWithinPartitions(
        "shard", F.asc_nulls_last("page_id"), _record_sort_key()["tie"]
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Page(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for shard_id, shard_pages in groupby(rows, attrgetter("shard")):
            manifest_rows = _write_shard(
                archive_uri,
                shard_id,
                _build_page_records(shard_pages, date),
                date,
                layout,
            )
            yield _to_record_batch(list(manifest_rows), MANIFEST_SCHEMA)

    records.select(*_Page._fields).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.json(f"{archive_dir}/{MANIFEST_NAME}", "append")
    return read_manifest(spark, archive_dir)


def _record_sort_key() -> Column:
    """Return the record sort key. Its tiebreaker lets pages with duplicate or null ids be split across shards."""
    return F.struct(
        null_to_max_long(F.col("page_id")).alias("id"),
        F.xxhash64("url", "content").alias("tie"),
    )


def _compute_shard_bounds(
    page_index: DataFrame, layout: ArchiveLayout
) -> list[dict[str, int]]:
    """Compute range boundaries for similarly sized shards from a hash-based, size-weighted sample."""
    record_bytes = F.col("payload_bytes") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / layout.shard_bytes), layout.min_shards)
    bytes_per_sample = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sampled = page_index.filter(
        F.pmod(F.xxhash64(_record_sort_key()), F.lit(bytes_per_sample)) < record_bytes
    )
    sample_keys = sampled.agg(F.sort_array(F.collect_set(_record_sort_key()))).first()[
        0
    ]
    bound_indices = sorted(
        {
            len(sample_keys) * shard // num_shards
            for shard in range(1, num_shards)
            if sample_keys
        }
    )
    return [sample_keys[i].asDict() for i in bound_indices]


def _find_duplicate_payloads(page_index: DataFrame, min_bytes: int) -> DataFrame:
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url", "sha1")).alias(
        "first"
    )
    groups = (
        page_index.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("content")
        .agg(first_page, F.count("*").alias("pages"))
    )
    columns = (
        "content",
        "first.sha1 AS shared_sha1",
        "first.page_id AS first_id",
        "first.url AS first_url",
    )
    return materialize(groups.filter("pages > 1").selectExpr(*columns))


def _build_page_records(
    pages: Iterable[_Page], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and serialized record. Duplicate rows must be adjacent and are distinguished by index."""

    def page_key(page: _Page) -> tuple:
        return (
            page.page_id,
            page.url,
            page.shared_sha1 or hashlib.sha1(page.payload).digest(),
        )

    for (page_id, url, sha1), duplicates in groupby(pages, page_key):
        for duplicate_index, page in enumerate(duplicates):
            is_revisit = (
                page.payload is None
                or duplicate_index > 0
                and page.shared_sha1 is not None
            )
            headers = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": _make_record_id(
                    date, page_id, url, sha1, duplicate_index
                ),
                "WARC-Date": date,
                "WARC-Target-URI": _encode_uri(url),
                "WARC-Payload-Digest": _format_digest(sha1),
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            if is_revisit:
                headers |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _make_record_id(
                        date, page.first_id, page.first_url, sha1, 0
                    ),
                    "WARC-Refers-To-Target-URI": _encode_uri(page.first_url),
                    "WARC-Refers-To-Date": date,
                    "Refers-To-Page-ID": page.first_id,
                }
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": page.payload_bytes,
            }
            yield page_id, _serialize_record(
                headers,
                _serialize_headers("HTTP/1.1 200 OK", http_headers)
                + (b"" if is_revisit else page.payload),
            )


def _write_shard(
    archive_uri: str,
    shard_id: int,
    records: Iterator[tuple[int | None, bytes]],
    date: str,
    layout: ArchiveLayout,
) -> Iterator[tuple]:
    """Write `records`, rolling over to a new file at the size limit, and yield a manifest row for each file."""
    fs, archive_dir = FileSystem.from_uri(archive_uri)
    members = (
        (page_id, zlib.compress(record, layout.compression_level, _GZIP_WBITS))
        for page_id, record in records
    )
    page_id, member = next(members)
    file_index = 0
    while member:
        file_name = f"pages-{shard_id:06}-{file_index:05}.warc.gz"
        temp_path = f"{archive_dir}/_draft-{uuid.uuid4().hex}"
        warcinfo = zlib.compress(
            _build_warcinfo_record(file_name, date),
            layout.compression_level,
            _GZIP_WBITS,
        )
        digest = hashlib.sha256(warcinfo)
        file_size = len(warcinfo)
        record_count = 0
        first_id = page_id
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            stream.write(warcinfo)
            while member and (
                record_count == 0 or file_size + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                file_size, record_count, last_id = (
                    file_size + len(member),
                    record_count + 1,
                    page_id,
                )
                page_id, member = next(members, (None, None))
        fs.move(temp_path, f"{archive_dir}/{file_name}")
        yield file_name, record_count, file_size, digest.hexdigest(), first_id, last_id
        file_index += 1


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: chainkpi\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return b"".join(
        [_serialize_headers("WARC/1.1", headers | block_headers), block, b"\r\n\r\n"]
    )


def _serialize_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or _UNKNOWN_URL, _URL_SAFE_CHARS)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    if not HadoopDirectory(spark, archive_dir).exists(f"{MANIFEST_NAME}/_SUCCESS"):
        raise FileNotFoundError(f"{archive_dir} holds no finished archive")
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(f"{archive_dir}/{MANIFEST_NAME}")
        .distinct()
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's response and revisit records as `RECORD_SCHEMA` rows, using one task per file.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for a revisit,
    whose ``payload`` is null. Reading fails if a file or record does not match its digests.
    """
    manifest = read_manifest(spark, archive_dir)
    archive_uri = HadoopDirectory(spark, archive_dir).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_file(archive_uri, entry["file_name"], entry["sha256"])

    return manifest.repartitionByRange(
        max(manifest.count(), 1), "file_name"
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def _read_file(
    archive_uri: str, file_name: str, expected_sha256: str
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = FileSystem.from_uri(archive_uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_stream(
        f"{archive_dir}/{file_name}", compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for offset, record in _iter_gzip_members(stream, file_name, expected_sha256):
            if fields := _parse_record(record):
                rows.append((*fields, file_name, offset))
            if (buffered_bytes := buffered_bytes + len(record)) > _BATCH_BYTES:
                yield _to_record_batch(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield _to_record_batch(rows, RECORD_SCHEMA)


def _iter_gzip_members(
    stream: BinaryIO, file_name: str, expected_sha256: str
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member, then verify the file's checksum."""
    digest = hashlib.sha256()
    bytes_read = 0
    offset = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    while pending := stream.read(_READ_CHUNK_BYTES):
        digest.update(pending)
        bytes_read += len(pending)
        while pending:
            chunks.append(decompressor.decompress(pending))
            pending = decompressor.unused_data
            if decompressor.eof:
                yield offset, b"".join(chunks)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                chunks = []
                offset = bytes_read - len(pending)
    if digest.hexdigest() != expected_sha256:
        raise ValueError(f"{file_name} is not the file that the manifest lists")


def _parse_record(record: bytes) -> tuple | None:
    headers, body = _split_headers_and_body(record)
    block = body[: int(headers["Content-Length"])]
    record_type = headers["WARC-Type"]
    _verify_digest(block, headers, "WARC-Block-Digest")
    if record_type == "warcinfo":
        return None
    http_headers, payload = _split_headers_and_body(block)
    if record_type == "response":
        _verify_digest(payload, headers, "WARC-Payload-Digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    payload_fields = (
        (payload, len(payload))
        if record_type == "response"
        else (None, int(http_headers["Content-Length"]))
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return (
        page_id,
        headers["WARC-Target-URI"],
        record_type,
        headers["WARC-Record-ID"],
        refers_to,
        *payload_fields,
        digest,
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _verify_digest(content: bytes, headers: dict[str, str], header_name: str) -> None:
    if _format_digest(hashlib.sha1(content).digest()) != headers[header_name]:
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its {header_name}"
        )


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    arrow_types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = enumerate(map(str.split, schema.split(", ")))
    return pa.record_batch(
        {
            name: pa.array([row[i] for row in rows], arrow_types[sql_type])
            for i, (name, sql_type) in fields
        }
    )
