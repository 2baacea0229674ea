"""Jobs that evaluate the saved models against historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import SERIES_KEYS, SERIES_DATE_KEYS
from tallycast.operators.arrivals import build_point_in_time_seeds, with_forecast_error
from tallycast.operators.cleaning import clean_keyed_reports
from tallycast.operators.countries import with_country_attributes
from tallycast.operators.evaluation import (
    EARLY_STOPPING_PATIENCE,
    build_backtest_pairs,
    truncate_to_best_iteration,
    find_best_iterations,
    summarize_errors_by_step,
    summarize_errors,
    compute_mae_curve,
    with_prediction_intervals,
)
from tallycast.operators.features import build_feature_rows, filter_trainable_rows
from tallycast.operators.forecasting import (
    COUNTRY_FORECAST_COLUMNS,
    DEFAULT_HORIZON,
    forecast,
)
from tallycast.operators.labels import extract_history_dictionaries, with_stored_codes
from tallycast.operators.scoring import Models
from tallycast.operators.seeds import get_latest_seeds
from tallycast.operators.totals import PROVINCE_GRAIN, aggregate_to_grain
from tallycast.plans.steps import (
    load_country_list,
    load_histories,
    load_models,
    load_reports,
    load_training_rows,
    build_published_forecast,
    build_report_dictionaries,
)
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import stored


def predict_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row with its metric's saved model."""
    return _score_training_rows(Inputs(spark, data_dir)).select(
        *SERIES_DATE_KEYS, "value", "prediction"
    )


def one_step_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model error per metric, region and month, alongside a naive last-value baseline."""
    month_start = F.trunc("date", "month").alias("month_start")
    return summarize_errors(
        _score_training_rows(Inputs(spark, data_dir)), ["metric", "region", month_start]
    )


def validation_mae_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean absolute error after every boosting iteration.

    The saved models were trained on other data, so all training rows serve as the validation set.
    """
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    return compute_mae_curve(load_training_rows(inputs), models)


def best_iteration(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find each saved model's early stopping point and the best iteration up to that point."""
    return find_best_iterations(validation_mae_curve(spark, data_dir), patience)


def publish_best_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Truncate each model to its best iteration, publish it, and forecast from the stored release."""
    inputs = Inputs(spark, data_dir)
    registry = Outputs(spark, out_dir).models()
    saved_models = load_models(inputs)
    histories_df = load_histories(inputs)
    best_iterations_df = find_best_iterations(
        compute_mae_curve(
            filter_trainable_rows(build_feature_rows(histories_df)), saved_models
        )
    )
    truncated_trees_df = truncate_to_best_iteration(
        inputs.model_trees(), best_iterations_df
    )
    release = registry.save(
        truncated_trees_df, labels=extract_history_dictionaries(histories_df)
    )

    trees_df = registry.read_release(release)
    models = Models(trees_df)
    registry.promote(release, models.names)
    tree_counts_df = trees_df.groupBy("metric").agg(
        F.count("*").cast("int").alias("n_trees")
    )
    forecasts_df = build_published_forecast(
        get_latest_seeds(histories_df), load_country_list(inputs), models, horizon
    )
    return forecasts_df.join(tree_counts_df, "metric").select(
        *COUNTRY_FORECAST_COLUMNS, "n_trees"
    )


def backtest_forecasts(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Backtest every province from each month end and summarize the error per forecast step."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    return summarize_errors_by_step(
        build_backtest_pairs(load_histories(inputs, PROVINCE_GRAIN), models, horizon)
    )


def approx_forecast_bands(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Add 80% prediction intervals to province forecasts, from backtest errors at the same step."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    histories_df = load_histories(inputs, PROVINCE_GRAIN)
    forecasts_df = forecast(get_latest_seeds(histories_df), models, horizon)
    return with_prediction_intervals(
        forecasts_df, build_backtest_pairs(histories_df, models, horizon)
    ).select(
        *SERIES_KEYS,
        "step",
        "date",
        "last_value",
        "forecast",
        "q_low",
        "q_high",
        "low",
        "high"
    )


def score_reports_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every live report against a point-in-time forecast as of its arrival.

    The forecast uses the history plus updates received strictly earlier, and extends to the report
    date. Regions keep their codes from the history; unseen regions are encoded as -1.
    """
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    countries_df = load_country_list(inputs)
    totals_df = stored(aggregate_to_grain(load_reports(inputs), PROVINCE_GRAIN))
    seeds_df = build_point_in_time_seeds(
        totals_df, clean_keyed_reports(inputs.live_updates())
    )
    seeds_df = with_country_attributes(seeds_df, countries_df, spread_by=["update_id"])
    labels_df = build_report_dictionaries(
        totals_df, countries_df, PROVINCE_GRAIN, is_summed=True
    )
    return with_forecast_error(
        with_stored_codes(seeds_df, labels_df, ["update_id"]), models
    ).select(
        "update_id",
        *SERIES_DATE_KEYS,
        "actual",
        "seed_date",
        "step",
        "forecast",
        "error"
    )


def _score_training_rows(inputs: Inputs) -> DataFrame:
    models = load_models(inputs)
    return load_training_rows(inputs).withColumn("prediction", models.prediction())
