"""Jobs that aggregate reports and build model features and training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycast.columns import FEATURE_COLUMNS, MODEL_INPUTS, SERIES_DATE_KEYS
from tallycast.operators.countries import with_country_attributes
from tallycast.operators.features import (
    ROLLING_WINDOW_DAYS,
    find_lag_columns,
    with_rolling_means,
    with_validation_flag,
)
from tallycast.operators.totals import (
    COUNTRY_GRAIN,
    MIXED_GRAIN,
    PER_COUNTRY,
    PER_PROVINCE,
    PROVINCE_GRAIN,
    daily_totals,
    compute_positive_totals,
)
from tallycast.plans.steps import (
    build_features_stamp,
    load_country_list,
    load_dictionaries,
    load_histories,
    load_reports,
    load_training_rows,
    write_features,
)
from tallycast.sources.formats import GZIPPED_CSV
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs


def sum_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the three metrics per province and day, including duplicates and negative counts."""
    return daily_totals(load_reports(Inputs(spark, data_dir)), PER_PROVINCE)


def sum_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the three metrics per country and day. Missing province reports are not imputed."""
    return daily_totals(load_reports(Inputs(spark, data_dir)), PER_COUNTRY)


def series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive totals to model: per province for confirmed, otherwise per country."""
    return compute_positive_totals(load_reports(Inputs(spark, data_dir)), MIXED_GRAIN)


def rolling_mean_features(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Add rolling means over the preceding ``spans`` calendar days (7, 14 and 28 by default)."""
    return with_rolling_means(series_values(spark, data_dir), spans)


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join country attributes to every daily value, keeping rows with unmatched countries."""
    countries_df = load_country_list(Inputs(spark, data_dir))
    values_df = series_values(spark, data_dir)
    return with_country_attributes(
        values_df, countries_df, spread_by=["province", "date"]
    )


def label_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode outbreaks, countries and regions per metric, and write the ``labels`` table."""
    labels_df = load_dictionaries(Inputs(spark, data_dir))
    return Outputs(spark, out_dir).table("labels").replace(labels_df)


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write ``features``: daily values with region, calendar fields, lags and codes.

    Confirmed is aggregated per province; deaths and recovered are aggregated per country.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).features()
    stamp = build_features_stamp(inputs)
    return write_features(table, load_histories(inputs), stamp).select(*FEATURE_COLUMNS)


def build_features_by_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write ``country_features``, with all three metrics aggregated per country."""
    histories_df = load_histories(Inputs(spark, data_dir), COUNTRY_GRAIN)
    table = Outputs(spark, out_dir).per_metric("country_features")
    return write_features(table, histories_df).select(*FEATURE_COLUMNS)


def build_features_by_province(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write ``province_features``, with all three metrics aggregated per province."""
    histories_df = load_histories(Inputs(spark, data_dir), PROVINCE_GRAIN)
    table = Outputs(spark, out_dir).per_metric("province_features")
    return write_features(table, histories_df).select(*FEATURE_COLUMNS)


def reload_feature_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, exports: int = 2
) -> DataFrame:
    """Export the feature tables as gzipped CSV and read them back as a downstream job would.

    By default the export runs twice, simulating two daily runs, so the result also shows whether
    each export overwrites the previous one.
    """
    histories_df = load_histories(Inputs(spark, data_dir))
    table = Outputs(spark, out_dir).per_metric("feature_files", GZIPPED_CSV)
    for _ in range(exports):
        write_features(table, histories_df)
    features_df = table.read()
    scaled_lag_cols = find_lag_columns(features_df, "scaled_lag")
    return features_df.select(
        *SERIES_DATE_KEYS, "value", "region", "density", "week", *scaled_lag_cols
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine model inputs and the target for rows whose lags are not all equal."""
    return load_training_rows(Inputs(spark, data_dir)).select(
        *SERIES_DATE_KEYS, *MODEL_INPUTS, "value"
    )


def split_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to a reproducible random 80/20 train/validation split."""
    split_df = with_validation_flag(load_training_rows(Inputs(spark, data_dir)))
    return split_df.select(*SERIES_DATE_KEYS, "value", "is_valid")
