"""Batch forecasting jobs that use the saved models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import LAG_COLUMNS, SERIES_KEYS
from tallycast.functions.dates import calendar_fields
from tallycast.operators.cleaning import clean_keyed_reports
from tallycast.operators.coherence import with_reconciled_values
from tallycast.operators.concurrency import run_concurrently, union_all
from tallycast.operators.countries import filter_listed_countries
from tallycast.operators.explanations import explain_predictions
from tallycast.operators.features import build_encoded_histories
from tallycast.operators.forecasting import (
    DEFAULT_HORIZON,
    PROVINCE_FORECAST_COLUMNS,
    validate_horizon,
    compare_layouts,
    find_decreasing_paths,
    rank_fastest_growing,
    forecast,
    forecast_target_date,
    explode_forecast_paths,
    compare_province_sums,
    roll_up,
    with_forecast_path,
)
from tallycast.operators.seeds import (
    select_country_seeds,
    get_latest_seeds,
    compute_seed_share,
)
from tallycast.operators.selection import forecast_with_best_method
from tallycast.operators.totals import COUNTRY_GRAIN, PER_PROVINCE, PROVINCE_GRAIN
from tallycast.plans.steps import (
    build_country_total_forecast,
    forecast_stored_features,
    load_country_list,
    load_histories,
    load_models,
    load_training_rows,
    open_features,
)
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize

TARGET_DATE = datetime.date(2021, 3, 31)
ISSUE_CUTOFF = datetime.datetime(2020, 12, 25)


def forecast_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed (initial feature values) of each listed country's published forecast."""
    seeds = _load_country_seeds(Inputs(spark, data_dir)).withColumns(
        calendar_fields("seed_date")
    )
    return seeds.select(
        *SERIES_KEYS, "seed_date", "region_enc", "month", "week", *LAG_COLUMNS
    )


def forecast_countries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Build the published forecast for each listed country, reusing each prediction as a lag.

    Refreshes the feature tables in ``out_dir`` before reading them. The confirmed forecast is
    seeded from the country's last province in name order, and month and week are passed to the
    models one slot earlier than in training; :func:`forecast_country_totals` has neither quirk.
    """
    validate_horizon(horizon)
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    features = open_features(inputs, Outputs(spark, out_dir))
    return forecast_stored_features(
        features, load_country_list(inputs), models, horizon
    )


def forecast_country_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast each listed country from its total, using the same feature order as training."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    histories = load_histories(inputs, COUNTRY_GRAIN)
    forecasts = build_country_total_forecast(
        histories, load_country_list(inputs), models, horizon
    )
    return Outputs(spark, out_dir).table("country_total_forecasts").replace(forecasts)


def forecast_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = ISSUE_CUTOFF,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Build a point-in-time forecast of country totals from reports issued before ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    # Pass the cutoff as a string so it is cast to TIMESTAMP_NTZ without a time zone conversion.
    is_before_cutoff = F.col("last_update") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    reports = clean_keyed_reports(inputs.observations().filter(is_before_cutoff))
    models = load_models(inputs)
    countries = load_country_list(inputs)
    histories = build_encoded_histories(reports, countries, COUNTRY_GRAIN)
    return build_country_total_forecast(histories, countries, models, horizon)


def forecast_provinces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast all three metrics per province, seeding each from its latest positive value."""
    forecasts = explode_forecast_paths(
        _forecast_province_paths(Inputs(spark, data_dir), horizon)
    )
    table = Outputs(spark, out_dir).table("province_forecasts")
    return table.replace(forecasts.select(*PROVINCE_FORECAST_COLUMNS))


def select_series_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Publish each province's forecast using its best-performing method: model, flat or trend."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    histories = load_histories(inputs, PROVINCE_GRAIN)
    table = Outputs(spark, out_dir).table("selected_forecasts")
    return table.replace(forecast_with_best_method(histories, models, horizon))


def forecast_to_target_date(
    spark: SparkSession, data_dir: str, target: datetime.date = TARGET_DATE
) -> DataFrame:
    """Forecast every province series to the ``target`` date, regardless of when it last reported."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    seeds = get_latest_seeds(load_histories(inputs, PROVINCE_GRAIN))
    return forecast_target_date(seeds, models, target).select(
        *SERIES_KEYS, "seed_date", "last_value", "n_steps", "raw", "forecast"
    )


def forecast_rollup(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Roll up province forecasts into consistent country, region and world totals."""
    return roll_up(
        explode_forecast_paths(
            _forecast_province_paths(Inputs(spark, data_dir), horizon)
        )
    )


def reconcile_forecasts(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compare each country-level forecast with the sum of its province forecasts."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    countries = load_country_list(inputs)
    province_forecasts = forecast(
        get_latest_seeds(load_histories(inputs, PROVINCE_GRAIN)), models, horizon
    )
    histories = load_histories(inputs, COUNTRY_GRAIN)
    return compare_province_sums(
        province_forecasts,
        build_country_total_forecast(histories, countries, models, horizon),
    )


def coherent_forecasts(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Reconcile forecasts with the minimal adjustment that makes provinces sum to their country.

    Each series is adjusted in proportion to its last value, with the country and its provinces
    moving in opposite directions. Dates forecast at only one level are unchanged. Adjusted values
    are neither rounded nor fed back into later forecast steps.
    """
    validate_horizon(horizon)
    inputs = Inputs(spark, data_dir)
    grains = {"country": COUNTRY_GRAIN, "province": PROVINCE_GRAIN}
    models = load_models(inputs)

    def build_forecast_paths(level: str) -> DataFrame:
        seeds = get_latest_seeds(load_histories(inputs, grains[level]))
        if level == "country":
            seeds = filter_listed_countries(seeds, load_country_list(inputs))
        paths = with_forecast_path(seeds, models, horizon).withColumn(
            "level", F.lit(level)
        )
        return materialize(
            paths.select("level", *SERIES_KEYS, "seed_date", "last_value", "path")
        )

    forecasts = explode_forecast_paths(
        union_all(run_concurrently(spark, build_forecast_paths, grains))
    )
    return with_reconciled_values(
        forecasts.select(
            "metric", "level", "country", "province", "date", "last_value", "raw"
        ),
        group=("metric", "country", "date"),
        is_total=F.col("level") == "country",
        variance=F.col("last_value"),
        spread_by=["province"],
    )


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each province's next-day forecast into the contributions of the nine features.

    ``base`` is the model's mean training prediction; adding the contributions to it gives ``raw``.
    """
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs)
    seeds = get_latest_seeds(load_histories(inputs, PROVINCE_GRAIN))
    next_day_features = seeds.withColumns(calendar_fields(F.date_add("seed_date", 1)))
    return explain_predictions(
        next_day_features, models, load_training_rows(inputs)
    ).select(*SERIES_KEYS, "slot", "input_value", "raw", "base", "contribution")


def top_forecast_growth(
    spark: SparkSession, data_dir: str, top: int = 10, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return the ``top`` provinces in each region, ranked by forecast increase."""
    return rank_fastest_growing(
        _forecast_province_paths(Inputs(spark, data_dir), horizon), top
    )


def flag_implausible_forecasts(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Find province forecasts that decrease or go negative, for review before publication."""
    return find_decreasing_paths(
        _forecast_province_paths(Inputs(spark, data_dir), horizon)
    )


def calendar_slot_impact(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Measure the effect of the shifted month and week features on each published value."""
    inputs = Inputs(spark, data_dir)
    return compare_layouts(
        _load_country_seeds(inputs), load_models(inputs), horizon
    ).select(
        "metric", "country", "step", "date", "shifted_raw", "aligned_raw", "difference"
    )


def seed_province_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seed province's share of each country's confirmed count."""
    inputs = Inputs(spark, data_dir)
    histories = load_histories(inputs, {"confirmed": PER_PROVINCE})
    return compute_seed_share(histories, load_country_list(inputs)).drop("metric")


def _load_country_seeds(inputs: Inputs) -> DataFrame:
    return select_country_seeds(
        get_latest_seeds(load_histories(inputs)), load_country_list(inputs)
    )


def _forecast_province_paths(inputs: Inputs, horizon: int) -> DataFrame:
    models = load_models(inputs)
    return with_forecast_path(
        get_latest_seeds(load_histories(inputs, PROVINCE_GRAIN)), models, horizon
    )
