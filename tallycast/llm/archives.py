"""Shared utilities for reading ARC and WARC files."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallycast.sources.workers import configure_executors

FIELDS_MIME = "application/warc-fields"
MAX_LINE_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 512
_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load files as one (``path``, ``content``) row each, up to 2 GB per file."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "content")


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """Split an HTTP response into its headers (including the status line) and payload.

    For a non-HTTP block, the headers are ``None`` and the whole block is the payload.
    """
    if not block.startswith(b"HTTP/"):
        return None, block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def parse_files(
    files_df: DataFrame,
    parse_fn: Callable[[BinaryIO], Iterable[dict]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Parse each file into records with ``parse_fn``, adding ``path`` and ``error`` columns.

    Files are decompressed as a stream, and records are emitted in size-bounded batches. Corrupt
    gzip data stops parsing of that file and produces a final row with ``error`` set.
    """
    schema = pa.schema({"path": pa.string(), **fields, "error": pa.string()})

    def iter_records(content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from parse_fn(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"error": "damaged compression"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in iter_records(content.as_py() or b""):
                    records.append({"path": path, **record})
                    buffered_bytes += _RECORD_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    configure_executors(files_df.sparkSession)
    return files_df.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )
