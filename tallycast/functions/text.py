"""String expressions for cleaning names and parsing single CSV lines with RFC 4180 quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE = rf"\A(?>{_CSV_FIELD})(?:,(?>{_CSV_FIELD}))*+\z"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def split_lines(text: Column) -> Column:
    """Split file content into lines on LF or CRLF, dropping any leading byte order mark."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.split(body, r"\r?\n")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; return null if the quoting is malformed.

    ``from_csv`` is unsuitable here: it repairs malformed quoting and needs one schema for all lines.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape a field returned by :func:`split_csv_fields`."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
