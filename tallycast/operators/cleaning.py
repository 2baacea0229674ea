"""Clean raw reports into rows with a date, a location and three counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import METRICS, REPORT_HEADERS
from tallycast.functions.dates import parse_date
from tallycast.functions.generators import with_pushdown_barrier
from tallycast.functions.numbers import zero_if_missing
from tallycast.sources.inputs import require_columns

# The outbreak tag added to every report, and the fill value for a missing province.
OUTBREAK = "COVID_2019"
DEFAULT_PROVINCE = "Others"

# Maps reported country names to their canonical names in the country list.
COUNTRY_ALIASES = {
    "US": "United States",
    "Mainland China": "China",
    "Viet Nam": "Vietnam",
    "UK": "United Kingdom",
    "South Korea": "Korea, South",
    "Taiwan, China": "Taiwan",
    "Hong Kong SAR, China": "Hong Kong",
}

CLEAN_COLUMNS = ("outbreak", "province", "country", "date", *METRICS)


def with_parsed_date(raw_df: DataFrame) -> DataFrame:
    """Add ``date``, parsed from ``observation_date``. Null or unparseable values give null."""
    require_columns(raw_df.columns, REPORT_HEADERS, "the reports table")
    return raw_df.withColumn(
        "date", with_pushdown_barrier(parse_date(F.col("observation_date")))
    )


def has_invalid_date() -> Column:
    """Return whether a row from :func:`with_parsed_date` has a non-null but unparseable date."""
    return F.col("observation_date").isNotNull() & F.col("date").isNull()


def has_valid_key() -> Column:
    """Return whether a row from :func:`with_parsed_date` has both a country and a date."""
    return F.col("country").isNotNull() & F.col("date").isNotNull()


def clean_reports(
    raw_df: DataFrame,
    outbreak: str = OUTBREAK,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> DataFrame:
    """Parse dates, tag the outbreak, fill missing provinces and counts, and map country aliases.

    Only rows with an unparseable date are dropped. Text is never trimmed or case-folded. Other
    columns pass through, and ``delivered_country`` preserves the original country name.
    """
    return clean_all_reports(raw_df, outbreak, aliases).filter(~has_invalid_date())


def clean_all_reports(
    raw_df: DataFrame,
    outbreak: str = OUTBREAK,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> DataFrame:
    """Clean like :func:`clean_reports`, but keep all rows. Unparseable dates become null."""
    return (
        with_parsed_date(raw_df)
        .withColumns(
            {
                "outbreak": F.lit(outbreak),
                "delivered_country": F.col("country"),
                "province": F.coalesce("province", F.lit(DEFAULT_PROVINCE)),
                **{metric: zero_if_missing(F.col(metric)) for metric in METRICS},
            }
        )
        .replace(dict(aliases), subset=["country"])
    )


def clean_keyed_reports(
    raw_df: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Return the cleaned reports that have a country and a date. Only these are aggregated."""
    return clean_reports(raw_df, aliases=aliases).filter(has_valid_key())


def unreadable_reports(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_reports` drops for having an unparseable date."""
    return with_parsed_date(raw_df).filter(has_invalid_date()).drop("date")


def get_rejected_reports(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_keyed_reports` drops, each with a ``reason``."""
    reason = (
        F.when(F.col("observation_date").isNull(), "missing_date")
        .when(has_invalid_date(), "unreadable_date")
        .otherwise("missing_country")
    )
    return (
        with_parsed_date(raw_df)
        .filter(~has_valid_key())
        .withColumn("reason", reason)
        .drop("date")
    )


def require_valid_dates(raw_df: DataFrame) -> None:
    """Raise ``ValueError`` if any report has an unparseable date."""
    invalid_row = unreadable_reports(raw_df).select("observation_date").first()
    if invalid_row is not None:
        raise ValueError(
            f"unreadable observation date: {invalid_row.observation_date!r}"
        )
