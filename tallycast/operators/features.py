"""Build feature tables and select training and validation rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.columns import (
    LAG_COLUMNS,
    N_LAGS,
    SERIES_KEYS,
    SERIES_DATE_KEYS,
    lag_names,
)
from tallycast.functions.dates import calendar_fields
from tallycast.functions.numbers import (
    SCALE_BOUNDS,
    not_all_equal,
    random_flag,
    min_max_scale,
)
from tallycast.operators.histories import (
    date_at,
    build_lagged_rows,
    last_index,
    build_series_histories,
)
from tallycast.operators.labels import (
    count_history_rows,
    build_country_codes,
    with_codes,
)
from tallycast.operators.totals import Grain
from tallycast.sources.scratch import materialize

# Fraction of rows held out to choose the number of trees, and the random seed for the split.
VALIDATION_FRACTION = 0.2
SPLIT_SEED = 231451

ROLLING_WINDOW_DAYS = (7, 14, 28)


def build_encoded_histories(
    reports: DataFrame, countries: DataFrame, grain: Grain, is_summed: bool = False
) -> DataFrame:
    """Build each series' history, enriched with its country's attributes and codes.

    The codes depend on which countries have a history, so the histories are materialized and
    read twice. The join then processes one row per series instead of one per day.
    """
    histories = materialize(build_series_histories(reports, grain, is_summed))
    return with_codes(
        histories, build_country_codes(count_history_rows(histories), countries)
    )


def build_feature_rows(
    histories: DataFrame,
    n_lags: int = N_LAGS,
    bounds: tuple[float, float] = SCALE_BOUNDS,
) -> DataFrame:
    """Build one row per series and day, with calendar fields, lags and min-max scaled values.

    ``is_latest`` flags the last row of each series so that forecasting can select it with a filter.
    """
    return (
        build_lagged_rows(
            histories.withColumn("last_date", date_at(last_index())), n_lags
        )
        .withColumns(
            {
                "value_scaled": min_max_scale(F.col("value"), bounds),
                **calendar_fields("date"),
                **{
                    f"scaled_{lag}": min_max_scale(F.col(lag), bounds)
                    for lag in lag_names(n_lags)
                },
                "is_latest": F.col("date") == F.col("last_date"),
            }
        )
        .drop("previous_date", "last_date")
    )


def with_rolling_means(
    df: DataFrame, window_days: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Add the rolling count ``n_<k>`` and mean ``mean_<k>`` over each series' preceding k days.

    Unlike lags, windows span calendar days rather than rows. Missing days are skipped, and an empty
    window has a mean of 0. The current and later days are excluded. All windows share one shuffle
    and sort. A series has at most one row per day, so the date range bounds the partition size.
    """
    if min(window_days, default=1) < 1:
        raise ValueError(
            f"a rolling mean must span at least 1 day, got {min(window_days)}"
        )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_number")
    columns = {}
    for days in window_days:
        trailing_window = series_window.rangeBetween(-days, -1)
        columns[f"n_{days}"] = F.count("value").over(trailing_window).cast("int")
        columns[f"mean_{days}"] = F.coalesce(
            F.avg("value").over(trailing_window), F.lit(0.0)
        )
    with_day_number = df.withColumn("day_number", F.unix_date("date"))
    return with_day_number.withColumns(columns).drop("day_number")


def find_lag_columns(features: DataFrame, prefix: str = "lag") -> list[str]:
    """Return the names of all ``<prefix>_<number>`` columns, in schema order."""
    parts = ((name, *name.rpartition("_")) for name in features.columns)
    return [
        name for name, stem, _, suffix in parts if stem == prefix and suffix.isdigit()
    ]


def filter_trainable_rows(features: DataFrame) -> DataFrame:
    """Keep rows whose lags are not all equal, counting the zero padding before a series starts."""
    return features.filter(not_all_equal(LAG_COLUMNS))


def with_validation_flag(
    df: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_valid``, flagging a reproducible random ``fraction`` of rows as the validation set."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {fraction}"
        )
    return df.withColumn("is_valid", random_flag(SERIES_DATE_KEYS, fraction, seed))
