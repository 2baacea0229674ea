"""Read and write WARC 1.1 files."""

import base64
import datetime
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.archives import FIELDS_MIME, MAX_LINE_BYTES, parse_files, split_http
from tallycast.llm.file_sets import write_files
from tallycast.llm.rows import skewed_lookup_join
from tallycast.sources.scratch import stored

FILE_BYTES = 16 << 20
COMPRESSION_LEVEL = 4

# Maps column names to WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_ID_FIELDS = ("record_id", "refers_to")
_DATE_FIELDS = ("date", "refers_to_date")
_HTTP_RESPONSE_MIME = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARCINFO_PAYLOAD = b"software: tallycast\r\nformat: WARC File Format 1.1\r\n"


def write_warc(
    records: DataFrame,
    path: str,
    file_bytes: int = FILE_BYTES,
    file_system: FileSystem | None = None,
) -> None:
    """Write records as ``.warc.gz`` files of about ``file_bytes`` to the new directory ``path``.

    Expects the columns in ``HEADERS`` plus ``mime``, ``http_headers`` and ``payload``. Null headers
    are omitted, and a null payload is written as empty. Each file starts with a warcinfo record,
    and each record is a separate gzip member, allowing random access by offset. Duplicate rows are
    each written, other columns are ignored, and empty input yields a directory with no records.

    The files are tracked in a manifest, and ``file_system`` is passed to ``file_sets.write_files``.
    List them with ``file_sets.read_files``, which skips output from lost or duplicate task attempts.
    """

    def serialize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        members, size = [], 0
        for record in (record for batch in batches for record in batch.to_pylist()):
            if not members:
                members.append(_to_gzip_member(_build_warcinfo_record(record)))
            members.append(_to_gzip_member(record))
            size += len(members[-1])
            if size >= file_bytes:
                yield b"".join(members)
                members, size = [], 0
        if members:
            yield b"".join(members)

    output_df = records.select(*HEADERS, "mime", "http_headers", "payload")
    write_files(output_df, serialize_files, path, ".warc.gz", file_system)


def read_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files, given as ``path`` and ``content``, to one row per record.

    ``payload_digest`` is the declared SHA-1 in hex. ``error`` is set if a block does not match its
    declared digest. An unreadable or truncated record yields an error row and stops parsing of that
    file. Null or empty files yield no records, duplicate files are each parsed, and other columns
    are ignored.
    """
    string_fields = dict.fromkeys([*HEADERS, "mime"], pa.string())
    binary_fields = dict.fromkeys(["http_headers", "payload"], pa.binary())
    records = parse_files(files, _parse_records, string_fields | binary_fields)
    return records.withColumns(
        {name: F.col(name).try_cast("timestamp_ntz") for name in _DATE_FIELDS}
    )


def resolve_revisits(records: DataFrame, value: Column, name: str) -> DataFrame:
    """Add column ``name`` with the ``value`` (e.g. payload) of the record each revisit refers to.

    The column is null for other records and for revisits whose original is missing. The join
    handles skew, as most revisits may refer to one original. ``records`` is read three times, so it
    should be materialized.
    """
    counts = records.groupBy(F.col("refers_to").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    values = records.select(F.col("record_id").alias("key"), value.alias("value"))
    originals = stored(counts.join(values, "key").dropDuplicates(["key"]))
    # Give records with a null refers_to their own join keys so they don't all land in one task.
    key = F.coalesce("refers_to", F.concat(F.lit(" "), "record_id"))
    return skewed_lookup_join(
        records, key, originals, name, spread_by=F.col("record_id")
    )


def _build_warcinfo_record(first_record: dict) -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": uuid.uuid5(
            uuid.NAMESPACE_URL, f"warcinfo#{first_record['record_id']}"
        ).urn,
        "date": first_record["date"],
        "mime": FIELDS_MIME,
        "payload": _WARCINFO_PAYLOAD,
    }


def _to_gzip_member(record: dict) -> bytes:
    http_headers = record.get("http_headers")
    block = (http_headers or b"") + (record["payload"] or b"")
    headers = {
        header: _format_header_value(name, record[name])
        for name, header in HEADERS.items()
        if record.get(name) is not None
    }
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
    mime = (
        _HTTP_RESPONSE_MIME
        if http_headers
        else record["mime"] or "application/octet-stream"
    )
    headers["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    headers["Content-Type"] = _format_header_value("mime", mime)
    headers["Content-Length"] = len(block)
    header_text = "".join(f"{header}: {value}\r\n" for header, value in headers.items())
    content = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
    return gzip.compress(content, COMPRESSION_LEVEL, mtime=0)


def _format_header_value(name: str, value: str | datetime.datetime) -> str:
    if name in _DATE_FIELDS:
        return f"{value.isoformat()}Z"
    if name == "payload_digest":
        return _format_sha1_digest(bytes.fromhex(value))
    text = value.replace("\r", "%0D").replace("\n", "%0A")
    return (
        f"<{text}>"
        if name in _ID_FIELDS
        else text.replace(" ", "%20") if "uri" in name else text
    )


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _sha1_digest_to_hex(labelled_digest: str | None) -> str | None:
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            base64.b32decode(value, True) if len(value) == 32 else bytes.fromhex(value)
        ).hex()
    except ValueError:
        return None


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        length = headers.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) <= 10):
            yield {"error": "unreadable record header"}
            return
        record = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
        record |= {
            name: record[name].strip("<>") for name in _ID_FIELDS if record[name]
        }
        record["payload_digest"] = _sha1_digest_to_hex(record["payload_digest"])
        record["mime"] = headers.get("content-type")

        block = stream.read(int(length))
        is_http = (record["mime"] or "").startswith("application/http")
        record["http_headers"], record["payload"] = (
            split_http(block) if is_http else (None, block)
        )
        expected_digest = _sha1_digest_to_hex(headers.get("warc-block-digest"))
        if len(block) < int(length):
            record["error"] = "record is cut short"
        elif expected_digest not in (None, hashlib.sha1(block).hexdigest()):
            record["error"] = "block does not match its digest"
        yield record


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (
        line := stream.readline(MAX_LINE_BYTES).rstrip(b"\r\n").decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers
