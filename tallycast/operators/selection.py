"""Select the forecasting method with the lowest backtest error for each series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import N_LAGS, SERIES_KEYS
from tallycast.operators.evaluation import build_backtest_pairs, mean_absolute
from tallycast.operators.forecasting import (
    DEFAULT_HORIZON,
    explode_forecast_paths,
    with_forecast_path,
)
from tallycast.operators.histories import date_at, last_index, value_at
from tallycast.operators.scoring import Models
from tallycast.operators.seeds import get_latest_seeds, seed_at

# Listed in tie-breaking order: earlier methods take precedence.
METHODS = ("model", "flat", "trend")


def forecast_with_best_method(
    histories: DataFrame, models: Models, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each series with the ``method`` that has the lowest ``mae`` over its backtest pairs.

    ``flat`` repeats the last value, and ``trend`` extrapolates the average daily change over the
    last five rows. Series without backtest pairs (``n_pairs`` is 0) default to the model.
    """
    pairs = build_backtest_pairs(
        histories, models, horizon, lambda index: seed_at(index) | _trend_at(index)
    )
    scores = (
        F.struct(
            mean_absolute(forecast - F.col("actual")).alias("mae"),
            F.lit(rank).alias("rank"),
        )
        for rank, forecast in enumerate(_method_forecasts())
    )
    best_methods = pairs.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_pairs"), F.least(*scores).alias("best")
    )
    seeds = get_latest_seeds(histories.withColumns(_trend_at(last_index())))
    best_rank = F.coalesce("best.rank", F.lit(0))
    return explode_forecast_paths(
        with_forecast_path(
            seeds.join(best_methods, list(SERIES_KEYS), "left"), models, horizon
        )
    ).select(
        *SERIES_KEYS,
        "step",
        "date",
        F.lit(list(METHODS))[best_rank].alias("method"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        "best.mae",
        F.array(*_method_forecasts())[best_rank].alias("forecast"),
    )


def _trend_at(index: Column) -> dict[str, Column]:
    start_index = F.greatest(index - N_LAGS, F.lit(0))
    elapsed_days = F.greatest(
        F.datediff(date_at(index), date_at(start_index)), F.lit(1)
    )
    return {
        "change": value_at(index) - value_at(start_index),
        "change_days": elapsed_days,
    }


def _method_forecasts() -> list[Column]:
    """Return each method's forecast for a row's step. Dividing last keeps integer results exact."""
    trend = F.col("last_value") + F.col("step") * F.col("change") / F.col("change_days")
    return [F.col("forecast"), F.ceil("last_value"), F.ceil(trend)]
