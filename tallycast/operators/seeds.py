"""Forecast seeds: the initial state from which a forecast starts.

A seed has a ``seed_date`` and the lags for the next day, so ``lag_1`` is the value on the seed date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import LAG_COLUMNS, N_LAGS
from tallycast.operators.countries import filter_listed_countries
from tallycast.operators.histories import ARRAY_COLUMNS, date_at, last_index, value_at
from tallycast.operators.lookups import Lookup

_SEED_STATE_COLUMNS = ("province", "seed_date", "region_enc", *LAG_COLUMNS)


def seed_at(index: Column) -> dict[str, Column]:
    """Return the seed columns for a history as of ``index``."""
    lags = {f"lag_{lag}": value_at(index - (lag - 1)) for lag in range(N_LAGS, 0, -1)}
    return {"seed_date": date_at(index), "last_value": value_at(index), **lags}


def get_latest_seeds(histories: DataFrame) -> DataFrame:
    """Return the latest seed for each series."""
    return histories.withColumns(seed_at(last_index())).drop(*ARRAY_COLUMNS)


def features_to_seeds(features: DataFrame) -> DataFrame:
    """Convert each feature row to a seed: drop the oldest lag and use ``value`` as the newest."""
    shifted_lags = (
        F.col(source).alias(target)
        for target, source in zip(LAG_COLUMNS, (*LAG_COLUMNS[1:], "value"))
    )
    return features.select(
        "metric",
        "country",
        "province",
        F.col("date").alias("seed_date"),
        "region_enc",
        *shifted_lags,
    )


def select_country_seeds(seeds: DataFrame, countries: DataFrame) -> DataFrame:
    """Select one seed per metric and listed country: the latest seed of the last province by name.

    For a metric at province grain, the seed represents one province rather than the country total.
    """
    last_seed = F.max_by(
        F.struct(*_SEED_STATE_COLUMNS), F.struct("province", "seed_date")
    )
    country_seeds = seeds.groupBy("country", "metric").agg(last_seed.alias("seed"))
    return filter_listed_countries(country_seeds, countries).select(
        "metric", "country", "seed.*"
    )


def compute_seed_share(histories: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each country seed's share of the country total on the seed date."""
    key = ("metric", "country")
    seeds = select_country_seeds(get_latest_seeds(histories), countries).select(
        *key,
        F.col("province").alias("seed_province"),
        "seed_date",
        F.col("lag_1").alias("seed_value"),
    )
    value_on_seed_date = value_at(
        F.array_position("dates", F.col("seed_date")).cast("int") - 1
    )
    return (
        Lookup.measure(seeds, key)
        .join(histories, "inner", spread_by=["province"])
        .groupBy(*seeds.columns)
        .agg(
            F.count("*").alias("n_provinces"),
            F.sum(value_on_seed_date).alias("country_value"),
        )
        .withColumn("share", F.col("seed_value") / F.col("country_value"))
    )
