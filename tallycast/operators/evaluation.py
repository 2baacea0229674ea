"""Error metrics, early stopping and backtesting for models and forecasts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.operators.forecasting import DEFAULT_HORIZON, with_forecast_path
from tallycast.operators.histories import date_at, explode_where
from tallycast.operators.scoring import Models
from tallycast.operators.seeds import seed_at
from tallycast.sources.scratch import materialize

EARLY_STOPPING_PATIENCE = 50

# The relative rank error of approximate quantiles is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000


def mean_absolute(error: Column) -> Column:
    """Return the mean of the absolute values."""
    return F.avg(F.abs(error))


def compute_mae_curve(df: DataFrame, models: Models) -> DataFrame:
    """Compute each model's mean absolute error on its rows using the first ``iteration`` trees."""
    return (
        models.error_sums(df)
        .select(*models.by, "n_rows", F.posexplode("errors").alias("index", "error"))
        .groupBy(*models.by, (F.col("index") + 1).alias("iteration"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("error") / F.sum("n_rows")).alias("mae"),
        )
    )


def find_best_iterations(
    mae_curve: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    by: Sequence[str] = ("metric",),
) -> DataFrame:
    """Find each curve's best iteration, stopping after ``patience`` iterations without improvement.

    Ties do not count as improvements, and iterations after the stopping point are ignored.
    """
    running_window = Window.partitionBy(*by).orderBy("iteration")
    state = F.struct("iteration", "best")
    first_stop = F.min(
        F.when(F.col("iteration") - F.col("best.iteration") >= patience, state)
    )
    return (
        mae_curve.withColumn(
            "best", F.min(F.struct("mae", "iteration")).over(running_window)
        )
        .groupBy(*by)
        .agg(
            first_stop.alias("early_stop"),
            F.coalesce(first_stop, F.max(state)).alias("stop"),
        )
        .select(
            *by,
            F.col("stop.best.iteration").alias("best_iteration"),
            F.col("stop.best.mae").alias("best_mae"),
            F.col("stop.iteration").alias("stop_iteration"),
            F.col("early_stop").isNotNull().alias("stopped_early"),
        )
    )


def truncate_to_best_iteration(
    trees: DataFrame, best_iterations: DataFrame
) -> DataFrame:
    """Keep the trees up to each metric's best iteration. Metrics without one are dropped."""
    iteration = F.row_number().over(Window.partitionBy("metric").orderBy("tree_no"))
    return (
        trees.withColumn("iteration", iteration)
        .join(best_iterations.select("metric", "best_iteration"), "metric")
        .filter(F.col("iteration") <= F.col("best_iteration"))
        .select(*trees.columns)
    )


def summarize_errors(predictions: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute error metrics for ``prediction`` per group, plus a naive last-value baseline."""
    error = F.col("prediction") - F.col("value")
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        mean_absolute(error).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        mean_absolute(F.col("lag_1") - F.col("value")).alias("naive_mae"),
    )


def build_backtest_pairs(
    histories: DataFrame,
    models: Models,
    horizon: int = DEFAULT_HORIZON,
    seed_columns: Callable[[Column], dict[str, Column]] = seed_at,
) -> DataFrame:
    """Forecast from each series' last row of every month and pair the forecasts with actuals.

    Each forecast origin includes the next ``horizon`` entries of its history, so no join is needed.
    Origins with no actuals within the horizon are skipped, as they would produce no pairs.
    """

    def is_origin(index: Column) -> Column:
        current_date = date_at(index)
        next_date = date_at(index + 1)
        return (next_date > F.last_day(current_date)) & (
            F.datediff(next_date, current_date) <= horizon
        )

    def build_origin_columns(index: Column) -> dict[str, Column]:
        future_actuals = F.arrays_zip(
            F.slice("dates", index + 2, horizon), F.slice("values", index + 2, horizon)
        )
        return {**seed_columns(index), "later": future_actuals}

    paths = with_forecast_path(
        explode_where(histories, is_origin, build_origin_columns), models, horizon
    )
    return (
        paths.select("*", F.inline("later").alias("date", "actual"))
        .withColumn("step", F.datediff("date", "seed_date"))
        .filter(F.col("step") <= horizon)
        .withColumn("forecast", F.ceil(F.get("path", F.col("step") - 1)))
        .drop("path", "later")
    )


def summarize_errors_by_step(backtest_pairs: DataFrame) -> DataFrame:
    """Summarize the errors from :func:`build_backtest_pairs` by metric and forecast step."""
    error = F.col("forecast") - F.col("actual")
    return backtest_pairs.groupBy("metric", "step").agg(
        F.count("*").alias("n_pairs"),
        mean_absolute(error).alias("mae"),
        F.avg(error).alias("bias"),
        mean_absolute(F.col("last_value") - F.col("actual")).alias("naive_mae"),
    )


def with_prediction_intervals(
    forecasts: DataFrame,
    backtest_pairs: DataFrame,
    probabilities: tuple[float, float] = (0.1, 0.9),
) -> DataFrame:
    """Add ``low`` and ``high`` bounds from quantiles of backtest errors relative to ``last_value``."""
    relative_error = (F.col("actual") - F.col("forecast")) / F.col("last_value")
    bounds = F.percentile_approx(relative_error, list(probabilities), QUANTILE_ACCURACY)
    # Safe to broadcast: one row per metric and step, regardless of input size.
    quantiles = materialize(
        backtest_pairs.groupBy("metric", "step").agg(
            bounds[0].alias("q_low"), bounds[1].alias("q_high")
        )
    )
    return forecasts.join(
        F.broadcast(quantiles), ["metric", "step"], "left"
    ).withColumns(
        {
            "low": F.col("forecast") + F.col("q_low") * F.col("last_value"),
            "high": F.col("forecast") + F.col("q_high") * F.col("last_value"),
        }
    )
