"""Parse CSV files delivered as text in a table, where column order can vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import METRICS, REPORT_HEADERS
from tallycast.functions.generators import with_pushdown_barrier
from tallycast.functions.text import split_csv_fields, split_lines, unquote

LINE_KEY = ("file_id", "line_no")
LARGE_FILE_BYTES = 1 << 20

_VALID_COUNT_PATTERN = r"\A(?:-?\d+(?:\.\d+)?|NaN|)\z"


def parse_deliveries(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse files into one row per non-empty data line, or a single row for a rejected file.

    ``reason`` is null for accepted lines, and otherwise ``empty_file``, ``bad_header``,
    ``bad_fields`` or ``bad_count``. Small files are parsed without a shuffle. Only the lines of
    large files are repartitioned, so that one big delivery does not create a straggler task.
    """
    is_large = F.coalesce(F.octet_length("csv_text"), F.lit(0)) > large_file_bytes
    lines = _split_lines(files.filter(~is_large)).unionByName(
        _split_lines(files.filter(is_large)).repartition(*LINE_KEY)
    )
    field_values = {
        name: unquote(F.get("fields", F.col("layout")[name])) for name in REPORT_HEADERS
    }
    return (
        lines.withColumn(
            "fields", with_pushdown_barrier(split_csv_fields(F.col("raw_line")))
        )
        .withColumns(field_values)
        .withColumn("reason", with_pushdown_barrier(_rejection_reason()))
        .withColumn("raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line")))
        .select(*LINE_KEY, *REPORT_HEADERS, "reason", "raw_line")
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed raw reports. Empty fields and NaN counts become null."""
    columns = {name: F.nullif(F.col(name), F.lit("")) for name in REPORT_HEADERS}
    for metric in METRICS:
        columns[metric] = F.nullif(columns[metric], F.lit("NaN")).try_cast("double")
    return (
        parsed_df.filter(F.col("reason").isNull())
        .withColumns(columns)
        .select(*LINE_KEY, *REPORT_HEADERS)
    )


def refused_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines, with the rejection reason and original text."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "raw_line"
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines with their ``layout``. Invalid files yield only the first line."""
    text = F.when(F.col("csv_text") != "", F.col("csv_text"))
    header = F.transform(split_csv_fields(F.get("lines", 0)), unquote)
    has_valid_header = F.col("layout").isNotNull()
    is_record = (F.col("index") > 0) & (F.col("raw_line") != "")
    return (
        files.select("file_id", with_pushdown_barrier(split_lines(text)).alias("lines"))
        .withColumn("header", with_pushdown_barrier(header))
        .withColumn(
            "layout", with_pushdown_barrier(_parse_header_layout(F.col("header")))
        )
        .select(
            "file_id",
            "layout",
            F.posexplode(
                F.when(has_valid_header, F.col("lines")).otherwise(
                    F.array(F.get("lines", 0))
                )
            ).alias("index", "raw_line"),
        )
        .filter(~has_valid_header | is_record)
        .select("file_id", (F.col("index") + 1).alias("line_no"), "layout", "raw_line")
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the field count and required column indexes, or null if any is missing or duplicated."""
    is_valid = header.isNotNull()
    for header_name in REPORT_HEADERS.values():
        is_valid &= F.size(header) - F.size(F.array_remove(header, header_name)) == 1
    indexes = (
        (F.array_position(header, header_name) - 1).cast("int").alias(name)
        for name, header_name in REPORT_HEADERS.items()
    )
    return F.when(is_valid, F.struct(F.size(header).alias("n_fields"), *indexes))


def _rejection_reason() -> Column:
    has_valid_counts = F.lit(True)
    for metric in METRICS:
        has_valid_counts &= F.col(metric).rlike(_VALID_COUNT_PATTERN)
    return (
        F.when(F.col("raw_line").isNull(), "empty_file")
        .when(F.col("layout").isNull(), "bad_header")
        .when(
            ~F.array_size("fields").eqNullSafe(F.col("layout.n_fields")), "bad_fields"
        )
        .when(~has_valid_counts, "bad_count")
    )
