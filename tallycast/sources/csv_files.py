"""CSV readers and writers for reports and the country list, matching columns by header name."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import METRICS, REPORT_HEADERS
from tallycast.sources.formats import LOSSLESS_CSV, PLAIN_CSV, FileFormat
from tallycast.sources.inputs import to_ddl, require_columns

# Maps each required country list column to its CSV header.
COUNTRY_HEADERS = {"dim_country": "Country", "region": "Region"}


def read_reports_csv(
    spark: SparkSession, path: str, file_format: FileFormat = PLAIN_CSV
) -> DataFrame:
    """Read raw reports from a CSV file, or from a folder of files with the same header.

    Extra columns are dropped. A non-numeric count fails the read.
    """
    column_types = {REPORT_HEADERS[metric]: "double" for metric in METRICS}
    df = _read_typed(spark, path, file_format, REPORT_HEADERS, column_types)
    return df.select(
        *(F.col(header).alias(name) for name, header in REPORT_HEADERS.items())
    )


def read_countries_csv(
    spark: SparkSession, path: str, file_format: FileFormat = PLAIN_CSV
) -> DataFrame:
    """Read the country list. Extra columns are kept as strings and renamed to snake_case.

    If there is no ``line_no`` column, one is added that increases in line order.
    """
    df = _read_typed(spark, path, file_format, COUNTRY_HEADERS, {"line_no": "bigint"})
    header_to_column = {header: name for name, header in COUNTRY_HEADERS.items()}
    df = df.toDF(
        *(header_to_column.get(header) or _snake_case(header) for header in df.columns)
    )
    if "line_no" in df.columns:
        return df
    return df.withColumn("line_no", F.monotonically_increasing_id() + 1)


def write_reports_csv(reports: DataFrame, path: str) -> None:
    """Export raw reports to a new folder; read it back with ``LOSSLESS_CSV``."""
    df = reports.select(*REPORT_HEADERS).toDF(*REPORT_HEADERS.values())
    LOSSLESS_CSV.writer(df).save(path)


def write_countries_csv(countries: DataFrame, path: str) -> None:
    """Export the raw country list to a new folder; read it back with ``LOSSLESS_CSV``."""
    LOSSLESS_CSV.writer(countries.withColumnsRenamed(COUNTRY_HEADERS)).save(path)


def _read_typed(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    required_headers: Mapping[str, str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read a CSV with a schema built in header order, as Spark applies CSV schemas by position."""
    headers = file_format.reader(spark).load(path).columns
    require_columns(headers, required_headers.values(), path)
    schema = to_ddl({header: column_types.get(header, "string") for header in headers})
    return file_format.reader(spark).schema(schema).load(path)


def _snake_case(header: str) -> str:
    return "_".join(re.findall(r"\w+", header.lower()))
