"""Test deduplicated WARC archives with round trips and independent parsing of the raw bytes."""

import gzip
import re
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from newsloom.llm import warc
from tests.llm.corpus import PAGES_SCHEMA, create_df_with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

# Synthetic pages. One payload resembles a WARC record, and one URL attempts header injection.
LARGE = "é" * 700
EDGE = "x" * 1000
SMALL = "x" * 999
NESTED_WARC_TEXT = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
PAGE_ROWS = [
    *[(n, f"https://a.example/{n}", LARGE) for n in (1, 2, 30)],
    *[(n, f"https://b.example/{n}", EDGE) for n in (4, 5, 5)],
    *[(n, "https://c.example/", SMALL) for n in (6, 7)],
    (8, None, None),
    (9, "", ""),
    (10, "https://d.example/ü x\r\nWARC-Type: revisit", NESTED_WARC_TEXT),
    (11, "https://d.example/long", "long " * 1_500_000),
    (None, "https://a.example/none", LARGE),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("warc") / "new folder"
    date = datetime(2025, 3, 3, 12, tzinfo=UTC)
    files = warc.write_archives(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, PAGE_ROWS),
        str(output_dir),
        date=date,
    ).collect()
    assert sum(file.records for file in files) == len(PAGE_ROWS)
    assert {file.file for file in files} == {path.name for path in output_dir.iterdir()}
    return output_dir


def read_gzip_records(path: Path) -> list[tuple[dict[str, str], bytes]]:
    """Return the WARC headers and content block of each gzip member."""
    data, records = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        assert raw_headers.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        records.append(
            (
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode())),
                body[:-4],
            )
        )
        data = decompressor.unused_data
    return records


def test_round_trip_restores_all_payloads(spark, archives):
    restored_df = warc.resolve_revisits(
        warc.read_archives(spark, str(archives)), "payload"
    )
    original_ids = {1: 30, 2: 30, None: 30, 4: 5}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            html or "",
        )
        for page_id, _, html in PAGE_ROWS
    ]
    result_df = restored_df.selectExpr(
        "page_id", "record_type", "refers_to", "string(payload)"
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_records_are_valid_warc_and_revisits_reference_original_response(archives):
    files = [read_gzip_records(path) for path in archives.iterdir()]
    assert all(records[0][0]["WARC-Type"] == "warcinfo" for records in files)
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block)
        for records in files
        for headers, block in records
    }
    for headers, block in records_by_id.values():
        assert (
            int(headers["Content-Length"]) == len(block)
            and headers["WARC-Date"] == "2025-03-03T12:00:00Z"
        )
        assert (
            headers["WARC-Block-Digest"]
            == "sha1:" + b32encode(sha1(block).digest()).decode()
        )

    revisits = [
        (headers, block)
        for headers, block in records_by_id.values()
        if headers["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 4
    for headers, block in revisits:
        original_headers, _ = records_by_id[headers["WARC-Refers-To"]]
        assert original_headers["WARC-Type"] == "response" and block.endswith(
            b"\r\n\r\n"
        )
        assert original_headers["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
        assert (
            original_headers["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]
        )


def test_truncated_archive_raises(spark, archives, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        gzip.decompress(next(archives.iterdir()).read_bytes())[:-20]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_digest_mismatch_in_uncompressed_archive_raises(spark, archives, tmp_path):
    # Deliberately corrupted for the test.
    corrupted = gzip.decompress(next(archives.iterdir()).read_bytes()).replace(
        b"200 OK", b"201 OK"
    )
    (tmp_path / "changed.warc").write_bytes(corrupted)
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_folded_headers_from_other_writers(spark, tmp_path):
    headers = "warc-type: response\r\nWARC-Target-URI:\r\n\thttps://e.example/\r\nContent-Length:\r\n 2"
    (tmp_path / "other.warc").write_bytes(
        f"WARC/1.0\r\n{headers}\r\n\r\nka\r\n\r\n".encode()
    )
    records_df = warc.read_archives(spark, str(tmp_path)).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert collect_sorted_rows(records_df) == [(None, "https://e.example/", "ka")]


def test_task_retries_after_partial_write_are_idempotent(spark, tmp_path, monkeypatch):
    record_fields = {
        "url": None,
        "payload": b"ka",
        "digest": sha1(b"ka").digest(),
        "original": None,
    }

    def run_task_attempt(should_fail: bool) -> None:
        def generate_batches():
            yield pa.RecordBatch.from_pylist([{"page_id": 1, **record_fields}])
            if should_fail:
                raise ConnectionError
            yield pa.RecordBatch.from_pylist([{"page_id": 2, **record_fields}])

        with monkeypatch.context() as patch:
            patch.setattr(
                warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
            )
            list(
                warc._write_file(
                    generate_batches(), tmp_path.as_uri(), "2025-03-03T12:00:00Z"
                )
            )

    with pytest.raises(ConnectionError):
        run_task_attempt(should_fail=True)
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
    run_task_attempt(should_fail=False)
    run_task_attempt(should_fail=False)
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)).select("page_id")
    ) == [(1,), (2,)]


def test_empty_input_writes_no_records_and_existing_directory_raises(spark, tmp_path):
    output_dir = str(tmp_path / "empty")
    assert (
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), output_dir).collect()
        == []
    )
    assert (
        warc.resolve_revisits(
            warc.read_archives(spark, output_dir), "payload"
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), output_dir)
