"""Ingestion jobs for reports, delivered files and the country list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import LOCATION_DATE_KEYS
from tallycast.operators.cleaning import (
    CLEAN_COLUMNS,
    clean_reports,
    require_valid_dates,
    unreadable_reports,
)
from tallycast.operators.countries import deduplicate_countries
from tallycast.operators.deliveries import (
    get_accepted_records,
    parse_deliveries,
    refused_lines,
)
from tallycast.operators.ordering import with_global_row_number
from tallycast.sources.csv_files import (
    read_countries_csv,
    read_reports_csv,
    write_countries_csv,
    write_reports_csv,
)
from tallycast.sources.formats import LOSSLESS_CSV
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import cached


def clean_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse dates, tag the outbreak, fill missing counts and provinces, and normalize countries.

    Reports with an unparseable date are quarantined unchanged in the ``unreadable_reports`` table.
    If ``strict`` is set, such a report fails the job instead.
    """
    raw_reports = Inputs(spark, data_dir).observations()
    if strict:
        require_valid_dates(raw_reports)
    Outputs(spark, out_dir).table("unreadable_reports").replace(
        unreadable_reports(raw_reports)
    )
    return clean_reports(raw_reports).select("row_id", *CLEAN_COLUMNS)


def sort_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sort cleaned reports by delivered country, province and date, and write them with row numbers.

    Null countries and dates sort last. Reading the ``sorted_reports`` files in filename order
    preserves the global sort order.
    """
    reports = clean_reports(Inputs(spark, data_dir).observations())
    sort_keys = [
        F.asc_nulls_last(name)
        for name in ("delivered_country", "province", "date", "row_id")
    ]
    table = Outputs(spark, out_dir).table("sorted_reports")
    rows = reports.select("row_id", "delivered_country", *CLEAN_COLUMNS)
    return with_global_row_number(rows, sort_keys, table.replace).select(
        "position", "row_id", *LOCATION_DATE_KEYS
    )


def reload_observation_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw reports as CSV in the source layout and read them back."""
    path = Outputs(spark, out_dir).new_export("daily reports.csv")
    write_reports_csv(Inputs(spark, data_dir).observations(), path)
    return read_reports_csv(spark, path, LOSSLESS_CSV)


def ingest_deliveries(
    files: DataFrame, outputs: Outputs, stamp: str | None = None
) -> DataFrame:
    """Parse files once into the tables ``refused_lines`` and ``records``; return the records."""
    with cached(parse_deliveries(files)) as parsed:
        outputs.table("refused_lines").replace(refused_lines(parsed))
        return outputs.table("records").replace(get_accepted_records(parsed), stamp)


def ingest_observation_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into the typed ``records`` table, matching columns by header name.

    Malformed files and lines are quarantined in ``refused_lines``. Duplicate lines and redelivered
    files are not deduplicated.
    """
    return ingest_deliveries(
        Inputs(spark, data_dir).deliveries(), Outputs(spark, out_dir)
    )


def quarantine_file_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected files and lines to ``refused_lines`` for repair, and return them."""
    parsed = parse_deliveries(Inputs(spark, data_dir).deliveries())
    return Outputs(spark, out_dir).table("refused_lines").replace(refused_lines(parsed))


def load_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the countries to forecast, trimming and deduplicating their names for use as join keys.

    The list is round-tripped through CSV, the format it is maintained in. Duplicate names are
    written to the ``repeated_countries`` table.
    """
    outputs = Outputs(spark, out_dir)
    path = outputs.new_export("country list.csv")
    write_countries_csv(Inputs(spark, data_dir).countries(), path)
    countries = deduplicate_countries(read_countries_csv(spark, path, LOSSLESS_CSV))
    outputs.table("repeated_countries").replace(
        countries.filter(F.col("times_listed") > 1)
    )
    return countries
