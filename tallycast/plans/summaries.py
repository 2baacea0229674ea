"""Jobs that summarise historical data to give context for the forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.countries import with_country_attributes
from tallycast.operators.histories import build_series_histories
from tallycast.operators.summaries import (
    compute_reporting_delay,
    estimate_reporting_places,
    estimate_value_quantiles,
    compute_weekly_increase,
)
from tallycast.operators.totals import PROVINCE_GRAIN, compute_positive_totals
from tallycast.plans.steps import load_country_list, load_reports
from tallycast.sources.inputs import Inputs


def weekly_region_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the increase in each metric by region and ISO week."""
    inputs = Inputs(spark, data_dir)
    histories = build_series_histories(load_reports(inputs), PROVINCE_GRAIN)
    return compute_weekly_increase(
        with_country_attributes(histories, load_country_list(inputs), ["province"])
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily values per region, and count values beyond the scaling bound."""
    inputs = Inputs(spark, data_dir)
    totals = compute_positive_totals(load_reports(inputs), PROVINCE_GRAIN)
    return estimate_value_quantiles(
        with_country_attributes(totals, load_country_list(inputs), ["province"])
    )


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting places per region and week, to monitor coverage."""
    inputs = Inputs(spark, data_dir)
    reports = with_country_attributes(
        load_reports(inputs), load_country_list(inputs), ["row_id"]
    )
    return estimate_reporting_places(reports).select(
        "region", "week_start", "n_reports", "n_places"
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting delay per country, to help choose the lookback window for refreshes."""
    return compute_reporting_delay(load_reports(Inputs(spark, data_dir)))
