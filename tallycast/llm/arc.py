"""Convert legacy ARC web archives (versions 1 and 2) to WARC."""

import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.archives import FIELDS_MIME, MAX_LINE_BYTES, parse_files, split_http
from tallycast.llm.rows import skewed_lookup_join
from tallycast.sources.scratch import stored

MIN_REVISIT_BYTES = 1000

# Record header fields by ARC format version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        *("url", "ip", "date", "content_type"),
        *(
            "result_code",
            "checksum",
            "location",
            "stated_offset",
            "file_name",
            "length",
        ),
    ),
}
# (start, length) of the year, month, day, hour, minute and second in an ARC date string.
_DATE_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
_VERSION_BLOCK = b"filedesc://"
_LINE_ENDS = (b"\n", b"\r\n")
_URL_SCHEME_PATTERN = re.compile(rb"[a-z]+:")
_HEADER_LINE_PATTERN = re.compile(rb"\n[a-z]++:[^\n]* [0-9]++\r?\n")
_CAPTURE_FIELDS = {
    "offset": pa.int64(),
    "version": pa.int32(),
    **dict.fromkeys(HEADER_FIELDS[2][:7], pa.string()),
    "http_headers": pa.binary(),
    "payload": pa.binary(),
}


def read_arc(files_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files (``path``, ``content``) into one row per capture.

    The length declared in a record's header is trusted, regardless of content, as long as it ends
    on a valid record boundary. An invalid length, a truncated record or a run of unparseable lines
    each produce a row with ``error`` set. Parsing resumes at the next header line, so a bad length
    loses only one record. A too-short length that lands on a line ending is indistinguishable from
    a complete record followed by unparseable lines, and is reported that way. Null or empty files
    produce no records.
    """
    return parse_files(files_df, _parse_captures, _CAPTURE_FIELDS)


def convert_arc(
    files_df: DataFrame,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert every capture in the ARC files to a WARC record, ready for ``write_warc``.

    Record ids are deterministic name-based UUIDs of the file path, offset and digest. HTTP captures
    become response records and all others become resource records. Responses with identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: one is kept as the original and the
    rest become revisit records with no payload. The original is the one with the lowest
    ``precedence``, an expression over the output columns that defaults to the capture time; ties
    are broken by lowest id. The files are scanned twice, the first time only to compute digests.

    Partial dates are padded to the start of their period, and invalid dates default to 1970. Empty
    and very large payloads are preserved in full. Each ``read_arc`` error becomes a metadata record
    describing the error and its location. Duplicate input files are converted again with the same
    ids, and a null path is treated as empty. Extra columns are ignored, and empty input produces
    empty output.
    """
    has_error, location = F.isnotnull("error"), F.concat_ws("#", "path", "offset")
    error_payload = F.format_string(
        "error: %s\r\nsource: %s\r\n", "error", location
    ).cast("binary")
    records_df = (
        read_arc(files_df)
        .withColumn(
            "payload", F.when(has_error, error_payload).otherwise(F.col("payload"))
        )
        .withColumn(
            "content_type",
            F.when(has_error, FIELDS_MIME).otherwise(F.col("content_type")),
        )
        .withColumn("digest", F.sha1("payload"))
    )
    record_type = F.when(has_error, "metadata").when(
        F.isnull("http_headers"), "resource"
    )
    padded_date = F.concat(
        "date", F.substr(F.lit("00000101000000"), F.length("date") + 1)
    )
    date_parts = (padded_date.substr(*span).cast("int") for span in _DATE_PARTS)
    records_df = records_df.select(
        _record_id(F.concat_ws("#", "path", "offset", "digest")).alias("record_id"),
        record_type.otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.coalesce(
            F.try_make_timestamp_ntz(*date_parts), F.expr("TIMESTAMP_NTZ'1970'")
        ).alias("date"),
        F.when(~F.col("ip").isin("-", "0", "0.0.0.0"), F.col("ip")).alias("ip_address"),
        F.when(
            ~F.col("content_type").isin("-", "no-type"), F.col("content_type")
        ).alias("mime"),
        F.col("digest").alias("payload_digest"),
        "http_headers",
        "payload",
    )

    is_dedup_candidate = F.isnotnull("http_headers") & (
        F.length("payload") >= min_revisit_bytes
    )
    rank = F.col("date") if precedence is None else precedence
    original = F.min(F.struct(rank.alias("rank"), "record_id", "target_uri", "date"))
    originals_df = (
        records_df.filter(is_dedup_candidate)
        .groupBy(F.col("payload_digest").alias("key"))
        .agg(original.alias("value"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    join_key = F.when(is_dedup_candidate, F.col("payload_digest")).otherwise(
        F.col("record_id")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    revisit_columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        "refers_to": F.when(is_revisit, F.col("original.record_id")),
        "refers_to_uri": F.when(is_revisit, F.col("original.target_uri")),
        "refers_to_date": F.when(is_revisit, F.col("original.date")),
    }
    joined_df = skewed_lookup_join(
        records_df, join_key, stored(originals_df), "original", F.col("record_id")
    )
    return joined_df.withColumns(revisit_columns).drop("original")


def _record_id(name: Column) -> Column:
    """Return the version 5 UUID of a name in the URL namespace, formatted as a URN."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(digest, variant, 17), pattern, "urn:uuid:$1-$2-5$3-$4-$5"
    )


class _PushbackStream:
    """A binary stream wrapper that supports pushing bytes back and tracks its read position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()
        self.position = 0

    def read(self, length: int) -> bytes:
        buffered = self._returned.read(length)
        return self._counted(buffered + self._stream.read(length - len(buffered)))

    def read_line(self) -> bytes:
        line = self._returned.readline()
        rest = b"" if line.endswith(b"\n") else self._stream.readline(MAX_LINE_BYTES)
        return self._counted(line + rest)

    def take_back(self, content: bytes) -> None:
        self._returned = io.BytesIO(content + self._returned.read())
        self.position -= len(content)

    def _counted(self, content: bytes) -> bytes:
        self.position += len(content)
        return content


def _parse_captures(source: BinaryIO) -> Iterator[dict]:
    stream = _PushbackStream(source)
    version = 1
    is_resyncing = False
    while line := stream.read_line():
        if not line.rstrip(b"\r\n"):
            continue
        header = _parse_header_bytes(line, version)
        record = {
            **(header or {}),
            "offset": stream.position - len(line),
            "version": version,
        }
        if header is None:
            if not is_resyncing:
                yield {**record, "error": "unreadable header line"}
            is_resyncing = True
            continue
        block = stream.read(int(header["length"]))
        is_truncated = len(block) < int(header["length"])
        if is_version_block := line.startswith(_VERSION_BLOCK):
            version = 2 if block.startswith(b"2") else 1
        if is_resyncing := is_truncated or not _is_record_boundary(
            stream, block, version
        ):
            stream.take_back(block)
            yield {
                **record,
                "error": (
                    "record is cut short" if is_truncated else "wrong record length"
                ),
            }
        elif not is_version_block:
            http_headers, payload = split_http(block)
            yield {**record, "http_headers": http_headers, "payload": payload}


def _is_record_boundary(stream: _PushbackStream, block: bytes, version: int) -> bool:
    """Return whether a block is followed by a line ending, EOF or a header line.

    A line ending can occur by coincidence, so a block that appears to contain other records must
    be followed by EOF or a valid header line (ignoring blank lines).
    """
    line = stream.read_line()
    if line in _LINE_ENDS and not _HEADER_LINE_PATTERN.search(block):
        return True
    while line in _LINE_ENDS:
        line = stream.read_line()
    stream.take_back(line)
    return not line or bool(
        _URL_SCHEME_PATTERN.match(line) and _parse_header_bytes(line, version)
    )


def _parse_header_bytes(line: bytes, version: int) -> dict | None:
    text = line.rstrip(b"\r\n").decode(errors="replace")
    # The version is only declared after this line, so try both formats; each ends with the length.
    if line.startswith(_VERSION_BLOCK):
        return _parse_header(text, 2) or _parse_header(text, 1)
    return _parse_header(text, version)


def _parse_header(line: str, version: int) -> dict | None:
    """Parse a header line, splitting from the right because legacy URLs may contain spaces."""
    field_names = HEADER_FIELDS[version]
    header = dict(zip(field_names, line.rsplit(" ", len(field_names) - 1)))
    date_and_length = f"{header.get('date')} {header.get('length')}"
    return header if re.fullmatch("[0-9]{4,17} [0-9]{1,10}", date_and_length) else None
