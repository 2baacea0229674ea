"""Series histories: one row per series, with its positive days in parallel ``dates``/``values`` arrays.

Reports are aggregated per day before they are collected into arrays, so an array holds at most one
entry per calendar day, regardless of the number of reports per location or provinces per country.
Lags, gaps, forecast seeds and backtest windows then become array lookups that need no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import N_LAGS, LOCATION_KEYS, SERIES_KEYS
from tallycast.operators.lookups import Lookup
from tallycast.operators.totals import PROVINCE_GRAIN, Grain, aggregate_to_grain
from tallycast.sources.scratch import materialize

ARRAY_COLUMNS = ("dates", "values")

# The initial lookback window starts _RECENT_DAYS before the _EARLY_FRACTION quantile of the target dates.
_RECENT_DAYS = 14
_EARLY_FRACTION = 0.1


def build_series_histories(
    reports: DataFrame, grain: Grain, is_summed: bool = False
) -> DataFrame:
    """Return one row per series with at least one positive day. Missing days are not filled in.

    Set ``is_summed`` if the input already has one report per province and day, to skip a shuffle.
    """

    def collect_positive_days(metric: str) -> Column:
        day = F.struct("date", F.col(metric).alias("value"))
        days = F.sort_array(F.collect_list(F.when(F.col(metric) > 0, day)))
        return F.struct(F.lit(metric).alias("metric"), days.alias("days"))

    partition_keys = max(grain.values(), key=len)
    # Repartition first: partial aggregation into lists would not reduce the shuffle size.
    # Spark sorts to build the lists, and sorting is much faster with a numeric leading key.
    return (
        aggregate_to_grain(reports, grain, is_summed)
        .repartition(*partition_keys)
        .groupBy(F.xxhash64(*LOCATION_KEYS), *LOCATION_KEYS)
        .agg(F.array(*map(collect_positive_days, grain)).alias("series"))
        .select(*LOCATION_KEYS, F.inline("series"))
        .filter(F.size("days") > 0)
        .select(
            *SERIES_KEYS,
            F.col("days.date").alias("dates"),
            F.col("days.value").alias("values"),
        )
    )


def build_lookback_histories(totals: DataFrame, target_days: DataFrame) -> DataFrame:
    """Return enough history to compute the lags of ``target_days`` for each province series in it.

    ``totals`` has one row per province and day. A recent window is enough for most series; only
    those with too few rows in that window fall back to their full history.
    """
    early_epoch_day = (
        target_days.agg(
            F.percentile_approx(F.unix_date("date"), _EARLY_FRACTION)
        ).first()[0]
        or 0
    )
    is_recent = F.col("date") >= F.date_from_unix_date(
        F.lit(early_epoch_day - _RECENT_DAYS)
    )
    recent_df = build_series_histories(
        totals.filter(is_recent), PROVINCE_GRAIN, is_summed=True
    )
    first_days = target_days.groupBy(*SERIES_KEYS).agg(F.min("date").alias("first_day"))
    recent_df = materialize(first_days.join(recent_df, list(SERIES_KEYS), "left"))

    has_lags = F.coalesce(date_at(N_LAGS - 1) < F.col("first_day"), F.lit(False))
    fallback_keys = recent_df.filter(~has_lags).select(*SERIES_KEYS)
    fallback_totals = Lookup.of_keys(fallback_keys, LOCATION_KEYS).keep(totals)
    full_histories = build_series_histories(
        fallback_totals, PROVINCE_GRAIN, is_summed=True
    )
    full_histories = full_histories.join(fallback_keys, list(SERIES_KEYS), "left_semi")
    return full_histories.unionByName(recent_df.filter(has_lags).drop("first_day"))


def last_index() -> Column:
    """Return the zero-based index of a history's latest entry."""
    return F.size("dates") - 1


def date_at(index: Column | int) -> Column:
    """Return the date at ``index``, or null if the index is out of bounds."""
    return F.get("dates", index)


def value_at(index: Column | int) -> Column:
    """Return the value at ``index``, or 0 if out of bounds, which zero-pads the initial lags."""
    return F.coalesce(F.get("values", index), F.lit(0.0))


def indexes_where(condition: Callable[[Column], Column]) -> Column:
    """Return the history indexes that satisfy ``condition``, in ascending order."""
    return F.filter(F.sequence(F.lit(0), last_index()), condition)


def explode_where(
    histories: DataFrame,
    condition: Callable[[Column], Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Return one row per index that satisfies ``condition``, with columns from ``build_columns``."""

    def build_struct(index: Column) -> Column:
        return F.struct(
            *(column.alias(name) for name, column in build_columns(index).items())
        )

    return histories.select(
        *_scalar_columns(histories),
        F.inline(F.transform(indexes_where(condition), build_struct)),
    )


def build_lagged_rows(histories: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Return one row per series and day, with ``value``, ``previous_date`` and the lags, oldest first.

    Lags are offsets in rows, not days, and are 0 before the start of the series.
    """
    length = F.size("dates")
    padded_dates = F.concat(F.array(F.lit(None).cast("date")), "dates")
    padded_values = F.concat(F.array_repeat(F.lit(0.0), n_lags), "values")
    days = F.arrays_zip(
        F.col("dates").alias("date"),
        F.col("values").alias("value"),
        F.slice(padded_dates, 1, length).alias("previous_date"),
        *(
            F.slice(padded_values, n_lags - lag + 1, length).alias(f"lag_{lag}")
            for lag in range(n_lags, 0, -1)
        ),
    )
    return histories.select(*_scalar_columns(histories), F.inline(days))


def _scalar_columns(histories: DataFrame) -> list[str]:
    return [name for name in histories.columns if name not in ARRAY_COLUMNS]
