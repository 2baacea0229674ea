"""Data quality checks on the raw reports and their coverage of the country list."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import METRICS, N_LAGS, LOCATION_DATE_KEYS, SERIES_KEYS
from tallycast.functions.numbers import is_missing
from tallycast.operators.cleaning import (
    COUNTRY_ALIASES,
    has_valid_key,
    has_invalid_date,
    with_parsed_date,
)
from tallycast.operators.countries import select_country_names
from tallycast.operators.histories import value_at

# Reports with an issue in any of these columns are excluded from the features.
_KEY_COLUMNS = ("observation_date", "country")


def report_issues(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per report and column that cleaning would drop, fill in or leave negative."""
    issues = {
        "observation_date": F.when(
            F.col("observation_date").isNull(), "missing_date"
        ).when(has_invalid_date(), "unreadable_date"),
        "country": F.when(F.col("country").isNull(), "missing_country"),
        "province": F.when(F.col("province").isNull(), "missing_province"),
    }
    for metric in METRICS:
        missing_issue = F.when(is_missing(F.col(metric)), "missing_count")
        issues[metric] = missing_issue.when(F.col(metric) < 0, "negative_count")
    return (
        with_parsed_date(raw_df)
        .withColumns(issues)
        .unpivot(id_column, list(issues), "column_name", "issue")
        .filter(F.col("issue").isNotNull())
        .withColumn("is_dropped", F.col("column_name").isin(*_KEY_COLUMNS))
    )


def count_cleaning_stages(raw_df: DataFrame) -> DataFrame:
    """Return one row of report counts: total, kept by cleaning, and with both a country and date."""
    return with_parsed_date(raw_df).agg(
        F.count("*").alias("n_raw"),
        F.count_if(~has_invalid_date()).alias("n_clean"),
        F.count_if(has_valid_key()).alias("n_keyed"),
    )


def count_modelling_stages(totals: DataFrame) -> DataFrame:
    """Count each metric's daily totals: all, positive, and positive with non-constant lags."""

    def has_varying_lags(_: Column, index: Column) -> Column:
        lags = [value_at(index - lag) for lag in range(1, N_LAGS + 1)]
        return F.least(*lags) != F.greatest(*lags)

    positive_days = F.sort_array(
        F.collect_list(F.when(F.col("value") > 0, F.struct("date", "value")))
    )
    return (
        totals.groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("n_days"), positive_days["value"].alias("values"))
        .groupBy("metric")
        .agg(
            F.sum("n_days").alias("n_summed"),
            F.sum(F.size("values")).alias("n_positive"),
            F.sum(F.size(F.filter("values", has_varying_lags))).alias("n_trainable"),
        )
    )


def find_duplicate_reports(
    reports: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Return the locations and dates with multiple reports, and how much those reports differ.

    Exact duplicates are pre-aggregated, so copies of one report are never shuffled to a single task.
    """
    versions = reports.groupBy(*LOCATION_DATE_KEYS, *METRICS).agg(
        F.count("*").alias("n_reports"),
        F.min("row_id").alias("first_row_id"),
        F.bit_or(_alias_bit(aliases)).alias("spellings"),
    )
    return (
        versions.groupBy(*LOCATION_DATE_KEYS)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.min("first_row_id").alias("first_row_id"),
            F.count("*").alias("n_versions"),
            F.bit_count(F.bit_or("spellings")).cast("bigint").alias("n_spellings"),
            F.sum(F.col("confirmed") * F.col("n_reports")).alias("confirmed_sum"),
            F.max("confirmed").alias("confirmed_max"),
        )
        .filter(F.col("n_reports") > 1)
    )


def compute_country_coverage(
    daily_values: DataFrame, countries: DataFrame
) -> DataFrame:
    """Classify each metric and country as ``unlisted``, ``no_history`` or ``forecast``."""
    history_stats = (
        daily_values.groupBy("metric", "country", "province")
        .agg(F.count("*").alias("n_rows"), F.max("date").alias("last_date"))
        .groupBy("metric", "country")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_rows").alias("n_rows"),
            F.max("last_date").alias("last_date"),
        )
    )
    listed_df = select_country_names(countries).select(
        "country",
        F.explode(F.lit(list(METRICS))).alias("metric"),
        F.lit(True).alias("is_listed"),
    )
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("n_rows").isNull(), "no_history")
        .otherwise("forecast")
    )
    return (
        history_stats.join(listed_df, ["metric", "country"], "full")
        .select(
            "metric",
            "country",
            status.alias("status"),
            "n_series",
            "n_rows",
            "last_date",
        )
        .fillna(0)
    )


def find_unmatched_countries(reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the reported countries missing from the country list, each with its ``n_reports``."""
    return (
        reports.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count("*").alias("n_reports"))
        .join(select_country_names(countries), "country", "left_anti")
    )


def _alias_bit(aliases: Mapping[str, str]) -> Column:
    """Map each spelling of a country to its own bit, so counting spellings needs no extra shuffle."""
    bit, last_bit_by_country = F.lit(1), {}
    for alias, country in aliases.items():
        last_bit_by_country[country] = last_bit_by_country.get(country, 1) << 1
        bit = F.when(
            F.col("delivered_country") == alias, last_bit_by_country[country]
        ).otherwise(bit)
    return bit
