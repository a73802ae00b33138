import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainkpi.llm import queries, warc
from tests.llm.support import make_df, generate_text, with_clashing_columns

LAYOUT = warc.ArchiveLayout(min_shards=3, file_bytes=4_000)
# Synthetic pages, some of which embed WARC syntax to check for header and record injection.
PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<p>{generate_text(page_id % 40, 300)}</p>",
        )
        for page_id in range(60)
    ),
    (-5, None, None),
    (70, "http://example.org/é x\r\nWARC-Type: forged", ""),
    (71, "http://example.org/inner", "語\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (72, "http://example.org/twice", "same row"),
    (72, "http://example.org/twice", "same row"),
    (None, "http://example.org/no-id", "same row"),
    (73, "http://example.org/long", generate_text(99, 200_000)),
]


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def expected_records(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def summarize_records(records):
    return Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )


def read_archive_files(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    warc.write_archive(
        with_clashing_columns(make_pages_df(spark, PAGES), "payload", "shard"),
        str(archive_dir),
        layout=LAYOUT,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, archive):
    records = warc.read_archive(spark, str(archive)).collect()
    assert summarize_records(records) == Counter(expected_records(PAGES))
    assert {row.payload for row in records} == {
        None,
        *((html or "").encode() for _, _, html in PAGES),
    }
    assert len({row.record_id for row in records}) == len(PAGES)
    response_ids = {
        row.page_id: row.record_id for row in records if row.record_type == "response"
    }
    for row in records:
        record = (
            zlib.decompressobj(31)
            .decompress(read_archive_files(archive)[row.file_name][row.file_offset :])
            .decode()
        )
        assert f"WARC-Record-ID: {row.record_id}\r\n" in record
        assert (
            row.record_type == "response"
            or f"WARC-Refers-To: {response_ids[row.refers_to]}\r\n" in record
        )


def test_files_roll_over_by_compressed_size_in_page_id_order(spark, archive):
    manifest = warc.read_manifest(spark, str(archive)).orderBy("file_name").collect()
    files = read_archive_files(archive)
    assert {row.file_name: row.bytes for row in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert len(manifest) > LAYOUT.min_shards and not list(archive.glob("_draft*"))
    assert all(row.bytes <= LAYOUT.file_bytes or row.records == 1 for row in manifest)
    decompressed = b"".join(gzip.decompress(files[row.file_name]) for row in manifest)
    ids = list(map(int, re.findall(rb"\r\nPage-ID: (-?\d+)", decompressed)))
    assert ids == sorted(page_id for page_id, _, _ in PAGES if page_id is not None)


def test_rerun_after_interruption_is_byte_identical_regardless_of_partitioning(
    spark, archive, tmp_path
):
    (tmp_path / min(read_archive_files(archive))).write_bytes(b"left by a stopped run")
    with pytest.raises(FileNotFoundError):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(
        make_pages_df(spark, PAGES[::-1]).repartition(5), str(tmp_path), layout=LAYOUT
    )
    assert read_archive_files(tmp_path) == read_archive_files(archive)
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark, PAGES), str(tmp_path))


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    warc.write_archive(
        make_pages_df(spark, PAGES[:-1]),
        str(tmp_path),
        min_revisit_bytes=9,
        layout=LAYOUT,
    )
    assert summarize_records(
        warc.read_archive(spark, str(tmp_path)).collect()
    ) == Counter(expected_records(PAGES[:-1], 9))
    name, data = read_archive_files(tmp_path).popitem()
    (tmp_path / name).write_bytes(data[:-20])
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_archive(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_round_trip_job_returns_every_page(spark, small_data_dir):
    rows = zip(*pq.read_table(f"{small_data_dir}/pages.parquet").to_pydict().values())
    assert summarize_records(
        queries.archive_round_trip(spark, small_data_dir).collect()
    ) == Counter(expected_records(rows))
