"""Detect and mask personally identifiable information (PII), including obfuscated forms."""

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.rows import text_or_empty
from tallycast.llm.transducers import Rewritten, deobfuscate
from tallycast.sources.workers import configure_executors

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}
_ARROW_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
# The lookbehinds do not affect what matches. They avoid retrying at every position of a long run.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_COMPILED_PATTERNS = {
    kind: regex.compile(pattern) for kind, pattern in _PATTERNS.items()
}
_DIGIT_SEQUENCE_PATTERN = regex.compile(r"[0-9](?:[\x20()-]{0,2}[0-9])++")

Span = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start``, ``end`` and ``disguised`` of each match.

    ``text`` is scanned as is, then again after normalising homoglyphs and spelled-out digits and
    symbols. Matches from the second pass are mapped back to their original offsets and added
    unless a first-pass match of the same kind covers them. Offsets are zero-based code points with
    exclusive ends. Spans are sorted by start, then in ``PII_KINDS`` order, then by end, and may
    overlap.

    Null and empty texts have no spans. Texts of any length are scanned in full, in linear time.
    Rows are processed independently without a shuffle, so duplicate rows are preserved and empty
    input gives empty output. An existing ``pii`` column is overwritten.
    """
    configure_executors(docs.sparkSession)

    @F.arrow_udf(SPANS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_spans, texts.to_pylist()), _ARROW_SPANS_TYPE)

    return docs.withColumn("pii", detect_pii(text_or_empty()))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the ``pii`` spans in ``text`` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder that uses the kind of the first span. Null
    text stays null. Rows are processed independently, so duplicate rows are preserved and empty
    input gives empty output.
    """
    configure_executors(docs.sparkSession)

    @F.arrow_udf("string")
    def mask_pii(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", mask_pii(F.make_valid_utf8("text"), "pii"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(formatted, ",")


def find_spans(text: str) -> list[Span]:
    """Return the sorted PII spans of a single text."""
    spans = [(*match, False) for match in _find_identifiers(text)]
    normalised = deobfuscate(text)
    if normalised.source is not None:
        for kind, start, end in _find_identifiers(normalised.text):
            spans.append((kind, *normalised.original_span(start, end), True))
        spans += (
            ("phone", *span, True)
            for span in _find_spelled_phone_numbers(text, normalised)
        )
    deduplicated = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for kind, start, end, is_obfuscated in sorted(spans, key=lambda x: (x[1], x[3])):
        if not is_obfuscated or end > max_end_by_kind[kind]:
            deduplicated.append((kind, start, end, is_obfuscated))
            max_end_by_kind[kind] = max(max_end_by_kind[kind], end)
    return sorted(
        deduplicated, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for kind in PII_KINDS if "@" in text else PII_KINDS[1:]:
        for match in _COMPILED_PATTERNS[kind].finditer(text):
            if _is_valid(kind, match[0]):
                yield kind, *match.span()


def _find_spelled_phone_numbers(
    text: str, normalised: Rewritten
) -> Iterator[tuple[int, int]]:
    """Yield spans of 10 to 15 digits, some spelled out, as phone numbers even without a leading plus."""
    for match in _DIGIT_SEQUENCE_PATTERN.finditer(normalised.text):
        start, end = normalised.original_span(*match.span())
        has_valid_length = 10 <= sum(map(str.isdigit, match[0])) <= 15
        has_spelled_digits = any(map(str.isalpha, text[start:end]))
        if has_valid_length and has_spelled_digits and not _is_valid("card", match[0]):
            yield start, end


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in candidate.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = [int(character) for character in candidate if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
