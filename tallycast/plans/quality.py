"""Data quality jobs that detect issues in the reports and measure their impact on the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import METRICS
from tallycast.operators.cleaning import clean_reports
from tallycast.operators.countries import with_closest_country_match
from tallycast.operators.histories import build_series_histories
from tallycast.operators.quality import (
    count_cleaning_stages,
    compute_country_coverage,
    count_modelling_stages,
    find_duplicate_reports,
    report_issues,
    find_unmatched_countries,
)
from tallycast.operators.repair import repair_histories
from tallycast.operators.series_checks import (
    find_decreases,
    find_gaps,
    find_gap_plateau_overlaps,
    find_plateaus,
    profile_series,
    find_spikes,
)
from tallycast.operators.totals import (
    MIXED_GRAIN,
    PROVINCE_GRAIN,
    compute_positive_totals,
    compute_series_totals,
)
from tallycast.plans.steps import load_country_list, load_reports
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs


def validate_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record reports that are dropped, imputed or have a negative count in ``report_issues``."""
    issues = report_issues(Inputs(spark, data_dir).observations(), "row_id")
    return Outputs(spark, out_dir).table("report_issues").replace(issues)


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports for a location and date, whose counts are summed downstream."""
    return find_duplicate_reports(load_reports(Inputs(spark, data_dir)))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which countries have a forecast, which are unlisted, and which have no history."""
    inputs = Inputs(spark, data_dir)
    positive_totals = compute_positive_totals(load_reports(inputs), MIXED_GRAIN)
    return compute_country_coverage(positive_totals, load_country_list(inputs))


def suggest_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match in the country list for each unmatched country name."""
    inputs = Inputs(spark, data_dir)
    countries = load_country_list(inputs)
    unmatched_names = find_unmatched_countries(
        clean_reports(inputs.observations()), countries
    )
    return with_closest_country_match(unmatched_names, countries)


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining at each stage from the raw reports to the training set."""
    inputs = Inputs(spark, data_dir)
    metric = F.explode(F.lit(list(METRICS))).alias("metric")
    cleaning_counts = count_cleaning_stages(inputs.observations()).select(metric, "*")
    modelling_counts = count_modelling_stages(
        compute_series_totals(load_reports(inputs), MIXED_GRAIN)
    )
    return cleaning_counts.join(modelling_counts, "metric", "left").fillna(0)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: date range, length, latest and maximum values, and staleness."""
    return profile_series(_load_series_histories(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each series, where a one-row lag spans more than one day."""
    return find_gaps(_load_series_histories(spark, data_dir))


def count_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates when a count decreased, due to revisions, duplicates or missing provinces."""
    return find_decreases(_load_series_histories(spark, data_dir))


def count_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Find one-day spikes far above both adjacent values, which dominate a squared-error loss."""
    return find_spikes(_load_series_histories(spark, data_dir), factor)


def plateau_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant values long enough to exclude rows from training."""
    return find_plateaus(_load_series_histories(spark, data_dir))


def gap_plateau_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in one metric that overlap a plateau in another metric for the same country."""
    return find_gap_plateau_overlaps(
        _load_series_histories(spark, data_dir), MIXED_GRAIN
    )


def repair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each province's daily history and make it non-decreasing with minimal change."""
    reports = load_reports(Inputs(spark, data_dir))
    return repair_histories(build_series_histories(reports, PROVINCE_GRAIN))


def _load_series_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_series_histories(load_reports(Inputs(spark, data_dir)), MIXED_GRAIN)
