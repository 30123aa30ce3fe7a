"""Read and write WARC 1.1 archives with payload deduplication.

To select the original for each payload, only headers are shuffled by payload digest. Other pages
with the same payload are joined to the original and written as revisit records, whose own headers
reference it. If the originals are small enough to broadcast, the join shuffles no payloads;
otherwise it shuffles the pages once. On read, revisits are resolved with a similar join.
"""

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.functions.numbers import sum_or_zero
from newsloom.llm.batches import Batches, split_batches
from newsloom.llm.task_files import resolve_file_system
from newsloom.operators.joins import lookup, apply_join_hint
from newsloom.operators.ranking import first_per_group
from newsloom.sources.files import Location
from newsloom.workspace import materialize, materialize_with_metrics

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BASE32_SHA1 = re.compile(r"sha1:[A-Z2-7]{32}")
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31
_SLICE_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new `folder`; return each `file` and its `records` count.

    Among pages that share a payload of at least `min_bytes`, the one with the largest page_id is
    written as a response and the rest as revisits. Rows tied for the largest are all responses, and
    a null page_id sorts lowest. Null html becomes an empty payload, and a null or empty url becomes
    `urn:page:<page_id>`. Records are dated `date` (default: now). Empty input gives an empty folder.

    Each task writes one hidden temporary file, with a gzip member per record, and renames it when
    complete. A retried task overwrites its file, so executor loss neither drops nor duplicates records.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(
            f"{folder} exists already; archives are written to a new folder"
        )
    target.make_folder()

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    captures = pages.select("page_id", "url", payload).withColumn(
        "digest", unhex(F.sha1("payload"))
    )
    originals, metrics = materialize_with_metrics(
        captures.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("captures"),
        )
        .where("captures > 1")
        .drop("captures"),
        rows=count("*"),
        text_bytes=sum_or_zero(octet_length("original.url")),
    )
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, folder_uri=target.uri(), date=warc_date)
    joined = lookup(captures, apply_join_hint(originals, **metrics), ["digest"], "left")
    return materialize(
        joined.mapInArrow(write_partition, "file string, records bigint")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the `.warc` and `.warc.gz` files in `folder`.

    Columns: record_id, record_type, page_id, url, date, declared_digest, refers_to_record and the
    HTTP body `payload`, which is null for revisits. Files are streamed, so they can be any size.
    Reading fails on a corrupt or truncated file, or on a base-32 SHA-1 block digest mismatch.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Fill each revisit's `inherited_cols` from its response, and add the response's page_id as `refers_to`.

    `records` is the output of `read_archives` and is scanned twice. Inherit `payload` to restore the
    pages, or only derived columns to avoid shuffling payloads. If several responses match a revisit's
    digest, the one with the largest page_id is used. Unmatched revisits keep their nulls.
    """
    is_revisit = col("record_type") == "revisit"
    response = col("_response")
    responses = records.where(~is_revisit & col("declared_digest").isNotNull()).select(
        "declared_digest", struct("page_id", *inherited_cols).alias("_response")
    )
    originals = first_per_group(
        responses, ["declared_digest"], [response["page_id"].desc()]
    )
    joined = lookup(records, originals.hint("merge"), ["declared_digest"], "left")
    resolved_cols = {
        name: when(is_revisit, response[name]).otherwise(col(name))
        for name in inherited_cols
    }
    resolved_cols["refers_to"] = when(is_revisit, response["page_id"])
    return joined.withColumns(resolved_cols).drop("_response")


def _write_file(batches: Batches, folder_uri: str, date: str) -> Batches:
    captures = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload", _SLICE_BYTES)
    )
    first = next(captures, None)
    if first is None:
        return
    fs, folder = resolve_file_system(folder_uri)
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_SLICE_BYTES
    ) as file:
        file.write(_build_warcinfo_record(folder_uri, filename, date))
        for capture in chain([first], captures):
            file.write(_build_capture_record(date, **capture))
            n_records += 1
    fs.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch({"file": [filename], "records": [n_records]})


def _build_warcinfo_record(folder_uri: str, filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder_uri, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: newsloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest.hex(), date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": _format_digest(digest),
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest.hex(), date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _serialize_record(
        headers, http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": _format_digest(sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT)


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(page_id: int | None, url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _read_files(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        for headers, block in _iter_records(uri):
            if headers.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(headers, block))
                buffered_bytes += len(block) + sum(map(len, headers.values()))
            if buffered_bytes >= _SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _record_to_row(headers: Mapping[str, str], block: bytes) -> tuple:
    record_type = headers["warc-type"]
    page_id = headers.get("warc-page-id")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    return (
        headers.get("warc-record-id"),
        record_type,
        None if page_id is None else int(page_id),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-payload-digest"),
        headers.get("warc-refers-to"),
        None if record_type == "revisit" else payload,
    )


def _iter_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in a file, with header names lowercased."""
    fs, path = resolve_file_system(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression="detect"), 2**20
    ) as file:
        for version_line in filter(bytes.strip, file):
            if not version_line.startswith(b"WARC/"):
                raise ValueError(
                    f"{uri} has {version_line[:40]!r} where a record should begin"
                )
            headers = _read_headers(file)
            length = int(headers.get("content-length", -1))
            block = file.read(max(length, 0))
            if len(block) != length:
                raise ValueError(f"{uri} ends inside a record")
            expected_digest = headers.get("warc-block-digest", "")
            if _BASE32_SHA1.fullmatch(
                expected_digest
            ) and expected_digest != _format_digest(sha1(block).digest()):
                raise ValueError(
                    f"Record {headers.get('warc-record-id')} of {uri} does not match its digest"
                )
            yield headers, block


def _read_headers(file: io.BufferedReader) -> dict[str, str]:
    """Parse headers up to the next blank line. A line starting with whitespace continues the previous header."""
    headers, name = {}, None
    while line := file.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            line = f"{name}:{headers[name]} {line.lstrip()}"
        raw_name, _, value = line.partition(":")
        name = raw_name.lower()
        headers[name] = value.strip(" \t")
    return headers
