"""Detect time series anomalies that can mislead a model. All checks take series histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import N_LAGS, SERIES_KEYS
from tallycast.operators.histories import (
    date_at,
    indexes_where,
    last_index,
    explode_where,
    value_at,
)
from tallycast.operators.temporal_joins import DateRangeColumns, overlap_join
from tallycast.operators.totals import PER_COUNTRY, Grain
from tallycast.sources.scratch import materialize

_GAP_COLUMNS = ("gap_metric", "gap_province", "gap_start", "gap_end")
_PLATEAU_COLUMNS = (
    "plateau_metric",
    "plateau_province",
    "plateau_start",
    "plateau_end",
)


def profile_series(histories: DataFrame) -> DataFrame:
    """Return each series' date range, length, last and max values, and days behind the newest series."""
    first_date = date_at(0)
    last_date = date_at(last_index())
    n_days = F.size("dates").cast("bigint")
    max_value = F.array_max("values")
    profile = materialize(
        histories.select(
            *SERIES_KEYS,
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            n_days.alias("n_days"),
            (F.datediff(last_date, first_date) + 1 - n_days).alias("n_missing_days"),
            value_at(last_index()).alias("last_value"),
            max_value.alias("max_value"),
            date_at(F.array_position("values", max_value).cast("int") - 1).alias(
                "max_date"
            ),
        )
    )
    global_last_date = profile.agg(F.max("last_date")).scalar()
    return profile.withColumn("days_stale", F.datediff(global_last_date, "last_date"))


def find_gaps(histories: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive rows that are more than one day apart."""

    def count_missing_days(index: Column) -> Column:
        return F.datediff(date_at(index), date_at(index - 1)) - 1

    def build_gap_columns(index: Column) -> dict[str, Column]:
        return {
            "gap_start": F.date_add(date_at(index - 1), 1),
            "gap_end": F.date_sub(date_at(index), 1),
            "n_days": count_missing_days(index),
            "value_before": value_at(index - 1),
            "value_after": value_at(index),
        }

    return explode_where(
        histories, lambda index: count_missing_days(index) > 0, build_gap_columns
    )


def find_decreases(histories: DataFrame) -> DataFrame:
    """Return the rows whose value is lower than the previous row's, with the prior running maximum."""

    def build_decrease_columns(index: Column) -> dict[str, Column]:
        return {
            "date": date_at(index),
            "value": value_at(index),
            "previous_date": date_at(index - 1),
            "previous_value": value_at(index - 1),
            "decrease": value_at(index - 1) - value_at(index),
            "peak_before": F.array_max(F.slice("values", 1, index)),
        }

    return explode_where(
        histories,
        lambda index: value_at(index) < value_at(index - 1),
        build_decrease_columns,
    )


def find_spikes(histories: DataFrame, factor: float) -> DataFrame:
    """Return the rows at least ``factor`` times as high as both neighbours, e.g. from an extra digit.

    ``n_later_rows`` counts the subsequent rows whose lags include the spike.
    """

    def get_neighbour_max(index: Column) -> Column:
        return F.greatest(value_at(index - 1), value_at(index + 1))

    def is_spike(index: Column) -> Column:
        is_interior = (index > 0) & (index < last_index())
        return is_interior & (value_at(index) >= factor * get_neighbour_max(index))

    def build_spike_columns(index: Column) -> dict[str, Column]:
        return {
            "date": date_at(index),
            "value": value_at(index),
            "value_before": value_at(index - 1),
            "value_after": value_at(index + 1),
            "n_later_rows": F.least(last_index() - index, F.lit(N_LAGS)),
        }

    return explode_where(histories, is_spike, build_spike_columns)


def find_plateaus(histories: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Return runs of at least ``n_lags`` equal values, with the number of training rows lost to each."""
    start_indexes = indexes_where(lambda index: value_at(index) != value_at(index - 1))
    end_indexes = indexes_where(lambda index: value_at(index) != value_at(index + 1))
    start, end = F.col("start"), F.col("end")
    n_rows = (end - start + 1).cast("bigint")
    has_next_row = (end < last_index()).cast("int")
    return (
        histories.select(
            "*",
            F.inline(F.arrays_zip(start_indexes, end_indexes)).alias("start", "end"),
        )
        .filter(n_rows >= n_lags)
        .select(
            *SERIES_KEYS,
            date_at(start).alias("start_date"),
            date_at(end).alias("end_date"),
            value_at(start).alias("value"),
            n_rows.alias("n_rows"),
            (n_rows - n_lags + has_next_row).alias("n_untrainable"),
        )
    )


def find_gap_plateau_overlaps(histories: DataFrame, grain: Grain) -> DataFrame:
    """Pair each gap with the plateaus of other metrics in its country that overlap it, by ``n_days``.

    Both metrics are part of the join key, which avoids cross joining a large country's provinces
    within one metric. Country-level series are few, so they are always the lookup side of the join.
    """
    histories = materialize(histories)
    series_columns = ("country", "metric", "province")
    join_key = ["country", "gap_metric", "plateau_metric"]
    gap_range = DateRangeColumns(*_GAP_COLUMNS[2:])
    plateau_range = DateRangeColumns(*_PLATEAU_COLUMNS[2:])

    def explode_other_metrics(metric_column: str) -> Column:
        return F.explode(F.array_remove(F.lit(list(grain)), F.col(metric_column)))

    gaps = (
        find_gaps(histories)
        .select(*series_columns, *gap_range)
        .toDF("country", *_GAP_COLUMNS)
    )
    gaps = gaps.withColumn("plateau_metric", explode_other_metrics("gap_metric"))
    plateaus = (
        find_plateaus(histories)
        .select(*series_columns, "start_date", "end_date")
        .toDF("country", *_PLATEAU_COLUMNS)
    )
    plateaus = plateaus.withColumn(
        "gap_metric", explode_other_metrics("plateau_metric")
    )

    is_country_level = F.col("plateau_metric").isin(
        [m for m in grain if grain[m] == PER_COUNTRY]
    )
    overlaps = overlap_join(
        gaps, plateaus.filter(is_country_level), join_key, gap_range, plateau_range
    ).unionByName(
        overlap_join(
            plateaus.filter(~is_country_level),
            gaps.filter(~is_country_level),
            join_key,
            plateau_range,
            gap_range,
        )
    )
    return overlaps.select("country", *_GAP_COLUMNS, *_PLATEAU_COLUMNS, "n_days")
