"""Recursive forecasting and the published views derived from it.

Each seed's full forecast is computed in one call and stored in the array column ``path``. The query
plan is therefore the same for any horizon, and per-series analysis needs no further grouping.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.columns import LOCATION_KEYS, SERIES_KEYS
from tallycast.operators.scoring import InputLayout, Models

DEFAULT_HORIZON = 14
WORLD = "all"

COUNTRY_FORECAST_COLUMNS = ("metric", "country", "step", "date", "raw", "forecast")
PROVINCE_FORECAST_COLUMNS = (*SERIES_KEYS, "step", "date", "raw", "forecast")


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if the horizon is negative."""
    if horizon < 0:
        raise ValueError(
            f"the number of days to forecast must not be negative, got {horizon}"
        )


def with_forecast_path(
    seeds: DataFrame,
    models: Models,
    horizon: int = DEFAULT_HORIZON,
    layout: InputLayout = InputLayout.ALIGNED,
) -> DataFrame:
    """Add ``path``: the unrounded forecast for each of the ``horizon`` days after the seed."""
    validate_horizon(horizon)
    return seeds.withColumn("path", models.path(F.lit(horizon), layout))


def explode_forecast_paths(paths: DataFrame) -> DataFrame:
    """Explode paths into one row per ``step``, with ``date``, ``raw`` and rounded-up ``forecast``."""
    return (
        paths.select("*", F.posexplode("path").alias("index", "raw"))
        .withColumn("step", F.col("index") + 1)
        .withColumns(
            {"date": F.date_add("seed_date", "step"), "forecast": F.ceil("raw")}
        )
        .drop("path", "index")
    )


def forecast(
    seeds: DataFrame,
    models: Models,
    horizon: int = DEFAULT_HORIZON,
    layout: InputLayout = InputLayout.ALIGNED,
) -> DataFrame:
    """Forecast ``horizon`` days from every seed. Forecasts may decrease or become negative."""
    return explode_forecast_paths(with_forecast_path(seeds, models, horizon, layout))


def forecast_target_date(
    seeds: DataFrame, models: Models, target_date: datetime.date
) -> DataFrame:
    """Return only the forecast for ``target_date``, from every seed dated before it."""
    return (
        seeds.withColumn("n_steps", F.datediff(F.lit(target_date), "seed_date"))
        .filter(F.col("n_steps") > 0)
        .withColumn(
            "raw", models.path(F.col("n_steps"), InputLayout.ALIGNED, only_last=True)[0]
        )
        .withColumn("forecast", F.ceil("raw"))
    )


def compare_layouts(
    seeds: DataFrame, models: Models, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast with both input layouts. ``difference`` is shifted minus aligned, each rounded up."""
    aligned = with_forecast_path(
        seeds, models, horizon, InputLayout.ALIGNED
    ).withColumnRenamed("path", "aligned")
    return (
        forecast(aligned, models, horizon, InputLayout.SHIFTED)
        .withColumnRenamed("raw", "shifted_raw")
        .withColumn("aligned_raw", F.element_at("aligned", F.col("step")))
        .withColumn("difference", F.col("forecast") - F.ceil("aligned_raw"))
    )


def find_decreasing_paths(paths: DataFrame) -> DataFrame:
    """Find series whose rounded-up forecast ever decreases, which is invalid for cumulative counts."""

    def step_if_decreasing(value: Column, index: Column) -> Column:
        previous = F.coalesce(F.get("rounded", index - 1), F.col("last_value"))
        return F.when(value < previous, index + 1)

    return (
        paths.withColumn("rounded", F.transform("path", lambda raw: F.ceil(raw)))
        .withColumn(
            "falls", F.array_compact(F.transform("rounded", step_if_decreasing))
        )
        .filter(F.size("falls") > 0)
        .select(
            *SERIES_KEYS,
            "last_value",
            F.array_min("falls").alias("first_falling_step"),
            F.size("falls").alias("n_falling"),
            F.size(F.filter("rounded", lambda value: value < 0)).alias("n_negative"),
            F.array_min("rounded").alias("min_forecast"),
        )
    )


def rank_fastest_growing(paths: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` series per metric and region, ranked by increase over the full path.

    Spark applies the window group limit to each partition before the shuffle, so a region's task
    receives few rows regardless of how many provinces the region has.
    """
    group_keys = ("metric", "region")
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("increase"), *LOCATION_KEYS
    )
    return (
        paths.filter(F.size("path") > 0)
        .withColumn("forecast", F.ceil(F.element_at("path", -1)))
        .withColumn("increase", F.col("forecast") - F.col("last_value"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            *group_keys,
            "position",
            *LOCATION_KEYS,
            "seed_date",
            "last_value",
            "forecast",
            "increase",
        )
    )


def roll_up(forecasts: DataFrame) -> DataFrame:
    """Sum the rounded-up forecasts by country, region and world, so all levels are consistent."""
    levels = (
        F.struct(F.lit(level).alias("level"), name.alias("name"))
        for level, name in (
            ("country", F.col("country")),
            ("region", F.col("region")),
            ("world", F.lit(WORLD)),
        )
    )
    return (
        forecasts.groupBy("metric", "region", "country", "date")
        .agg(F.count("*").alias("n_series"), F.sum("forecast").alias("forecast"))
        .select("*", F.inline(F.array(*levels)))
        .groupBy("metric", "level", "name", "date")
        .agg(F.sum("n_series").alias("n_series"), F.sum("forecast").alias("forecast"))
    )


def compare_province_sums(
    province_forecasts: DataFrame, country_forecasts: DataFrame
) -> DataFrame:
    """Compare each country's daily forecast with the sum of its province forecasts."""
    join_keys = ["metric", "country", "date"]
    province_sums = province_forecasts.groupBy(*join_keys).agg(
        F.count("*").alias("n_provinces"), F.sum("forecast").alias("province_sum")
    )
    return (
        country_forecasts.select(
            *join_keys, "step", F.col("forecast").alias("country_forecast")
        )
        .join(province_sums, join_keys, "left")
        .fillna(0)
        .withColumn("difference", F.col("country_forecast") - F.col("province_sum"))
    )


def diff_forecasts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two country forecasts by date, labeling each row as added, removed, changed or same."""
    join_keys = ["metric", "country", "date"]
    status = (
        F.when(F.col("old_forecast").isNull(), "added")
        .when(F.col("new_forecast").isNull(), "removed")
        .when(F.col("old_forecast") != F.col("new_forecast"), "changed")
        .otherwise("same")
    )
    return (
        old_df.select(*join_keys, F.col("forecast").alias("old_forecast"))
        .join(
            new_df.select(*join_keys, F.col("forecast").alias("new_forecast")),
            join_keys,
            "full",
        )
        .withColumn("status", status)
    )
