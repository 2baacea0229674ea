"""Deduplicate sequences of consecutive lines across the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.generators import let
from tallycast.llm.rows import (
    document_key,
    lookup_join,
    skewed_lookup_join,
    unique_column_name,
)
from tallycast.sources.scratch import stored

WINDOW_LINES = 3
_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove from ``text`` every line that belongs to a duplicate window of lines.

    A window is ``window`` consecutive lines, ignoring blank lines and surrounding whitespace. Its
    first occurrence, ordered by ``doc_id`` and then position, is not a duplicate; later ones are,
    even in the same document. Overlapping duplicates are merged into one span, which includes any
    blank lines inside it. Adds ``removed_spans`` (zero-based line ranges with exclusive ends) and
    ``n_removed_lines``. Only hashes are compared; texts are shuffled in at most one join.

    Null and empty texts, and texts with fewer lines than a window, are unchanged. A text with all
    lines removed becomes empty. Null ids sort first, and ties on id are broken by a hash of the
    text. Rows with the same id and text are treated as one document and get the same result.
    Runtime is linear in text length. Empty input gives empty output, and existing columns with the
    same names as the added ones are overwritten.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one line, got {window}")
    # Compute the key first: in the generator's select, the text would be rehashed for every window.
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    occurrences = stored(
        keyed_docs.select("doc", F.inline(_hash_windows(F.split("text", "\n"), window)))
    )
    window_hash = F.struct("high", "low")
    position = F.struct("doc", "start")
    duplicate_windows = stored(
        occurrences.groupBy("high", "low")
        .agg(F.min(position).alias("value"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .select(window_hash.alias("key"), "value", "n_rows")
    )
    spans_by_doc = (
        skewed_lookup_join(
            occurrences, window_hash, duplicate_windows, "first", spread_by=position
        )
        .filter(F.col("first") != position)
        .groupBy(F.col("doc").alias("key"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .select("key", _merge_spans(F.col("spans")).alias("value"))
    )
    spans_col = unique_column_name(docs, "cuts")
    spans = F.coalesce(spans_col, F.array())
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    deduplicated_text = let(
        F.split("text", "\n"), lambda lines: _remove_line_spans(lines, F.col(spans_col))
    )
    output_columns = {
        "text": F.when(F.isnull(spans_col), F.col("text")).otherwise(deduplicated_text),
        "removed_spans": spans,
        "n_removed_lines": n_removed.cast("bigint"),
    }
    return (
        lookup_join(docs, document_key(), spans_by_doc, spans_col)
        .withColumns(output_columns)
        .drop(spans_col)
    )


def _hash_windows(lines: Column, window: int) -> Column:
    """Return the line span and 128-bit hash (as two 64-bit halves) of every window in a text."""

    def index_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(_WHITE_SPACE)).alias("line")
        )

    def hash_window(window_lines: list[Column]) -> Column:
        texts = [entry["line"] for entry in window_lines]
        return F.struct(
            window_lines[0]["number"].alias("start"),
            (window_lines[-1]["number"] + 1).alias("end"),
            F.xxhash64(F.lit(0), *texts).alias("high"),
            F.xxhash64(F.lit(1), *texts).alias("low"),
        )

    def build_windows(non_blank: Column) -> Column:
        starts = F.slice(
            non_blank, 1, F.greatest(F.size(non_blank) - window + 1, F.lit(0))
        )
        return F.transform(
            starts,
            lambda _, i: hash_window(
                [F.get(non_blank, i + offset) for offset in range(window)]
            ),
        )

    return let(
        F.filter(F.transform(lines, index_line), lambda x: x["line"] != ""),
        build_windows,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    # Select lines by index, because slicing once per span would copy all lines each time.
    def index_range(start: Column, end: Column) -> Column:
        return F.array_remove(F.sequence(start, end), end)

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(lines))
    retained_indices = F.flatten(F.zip_with(starts, ends, index_range))
    return F.array_join(F.transform(retained_indices, lambda i: F.get(lines, i)), "\n")
