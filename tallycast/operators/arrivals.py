"""Point-in-time seeds and forecasts, based on the data available when each report arrived.

Each report needs the last few preceding days with positive counts, as of its arrival time. Nearly
all of those days were already final by then and are fetched with a single join. Only days that
were revised later require an as-of join.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import METRICS, N_LAGS, LOCATION_KEYS, LOCATION_DATE_KEYS
from tallycast.functions.generators import with_pushdown_barrier, let
from tallycast.operators.lookups import Lookup, join_skewed_keys
from tallycast.operators.scoring import InputLayout, Models
from tallycast.operators.seeds import get_latest_seeds
from tallycast.operators.temporal_joins import as_of_join
from tallycast.operators.updates import VERSION_COLUMNS
from tallycast.sources.key_filter import split_by_bloom_filter
from tallycast.sources.scratch import stored

# Per-day aggregates kept alongside the final version: earliest arrival time and maximum counts.
_DAY_SUMMARY_COLUMNS = ("first_arrival", "peak")


def build_point_in_time_seeds(totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the point-in-time seed for each cleaned delivery and metric with a positive ``actual``.

    A day's known counts come from ``totals``, unless overridden by the highest-precedence version
    among deliveries received strictly earlier. The seed is built from the latest known positive
    days before the delivery's date. If there are none, ``seed_date`` is null.
    """
    deliveries = stored(
        deliveries.select(
            *LOCATION_DATE_KEYS, *METRICS, *VERSION_COLUMNS, "received_at"
        )
    )
    totals, _ = split_by_bloom_filter(
        totals.select(*LOCATION_DATE_KEYS, *METRICS), deliveries, LOCATION_KEYS
    )
    candidate_totals, unchanged_totals = split_by_bloom_filter(
        totals, deliveries, LOCATION_DATE_KEYS
    )
    versions = deliveries.unionByName(candidate_totals, allowMissingColumns=True)
    lookback_days = _collect_lookback_days(versions, unchanged_totals)
    with_lookback = stored(
        join_skewed_keys(deliveries, lookback_days, LOCATION_DATE_KEYS, ["update_id"])
    )

    def is_final(day: Column) -> Column:
        return _is_final_before(day, F.col("received_at"))

    non_final_date = F.explode(
        F.filter("days", lambda day: ~is_final(day))["date"]
    ).alias("date")
    probes = with_lookback.select(
        "update_id", *LOCATION_KEYS, non_final_date, "received_at"
    )
    versions = Lookup.of_keys(probes, LOCATION_DATE_KEYS).join(
        versions, "left_semi", ["update_id"]
    )
    as_of_versions = (
        as_of_join(
            probes,
            versions,
            LOCATION_DATE_KEYS,
            "received_at",
            _version_struct(),
            "version",
        )
        .groupBy("update_id")
        .agg(F.collect_list(F.struct("date", "version")).alias("looked_up"))
    )

    def build_series(metric: str) -> Column:
        positive_days = F.filter("known", lambda day: day["version"][metric] > 0)
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("actual"),
            positive_days["date"].alias("dates"),
            positive_days["version"][metric].alias("values"),
        )

    known_days = F.concat(
        F.filter("days", is_final), F.coalesce("looked_up", F.array())
    )
    return get_latest_seeds(
        with_lookback.join(as_of_versions, "update_id", "left")
        .withColumn("known", F.sort_array(known_days))
        .select(
            "update_id",
            *LOCATION_DATE_KEYS,
            F.inline(F.array(*map(build_series, METRICS)))
        )
        .filter(F.col("actual") > 0)
    )


def with_forecast_error(seeds: DataFrame, models: Models) -> DataFrame:
    """Forecast from each seed to its report's ``date`` and add ``step``, ``forecast`` and ``error``.

    A report without a seed is forecast zero steps from its own date, so all three are null.
    """
    n_steps = F.coalesce("step", F.lit(0))
    return (
        seeds.withColumn("step", F.datediff("date", "seed_date"))
        .withColumn("seed_date", F.date_sub("date", n_steps))
        .withColumn(
            "raw", F.get(models.path(n_steps, InputLayout.ALIGNED, only_last=True), 0)
        )
        .withColumns(
            {"seed_date": F.date_sub("date", "step"), "forecast": F.ceil("raw")}
        )
        .withColumn("error", F.col("forecast") - F.col("actual"))
    )


def _version_struct() -> Column:
    """Pack a version's counts and arrival time into a struct that sorts by ascending precedence."""
    return F.struct(*VERSION_COLUMNS, "received_at", *METRICS)


def _is_final_before(day: Column, cutoff: Column) -> Column:
    """Return whether the day's final version was available before ``cutoff``."""
    return F.coalesce(day["version"]["received_at"] < cutoff, F.lit(True))


def _collect_lookback_days(
    versions: DataFrame, unchanged_totals: DataFrame
) -> DataFrame:
    """For each location and date with deliveries, collect the earlier ``days`` its seeds may need.

    Versions are aggregated per day before being collected, so each location's array has at most
    one entry per date. History before the first delivery is pruned to that delivery's lookback
    window, since later days never need more of it. ``unchanged_totals`` holds days with no other
    version, which skip the per-day aggregation and are shuffled without version columns.
    """
    days = F.col("days")
    n_history = (
        F.array_position(F.transform(days, _has_deliveries), True).cast("int") - 1
    )

    def prune_history(n_history: Column) -> Column:
        return F.concat(
            _lookback_days_before(days, n_history),
            F.slice(days, n_history + 1, F.size(days)),
        )

    def build_lookback_entry(current_day: Column, index: Column) -> Column:
        lookback = F.transform(
            _lookback_days_before(days, index),
            lambda day: day.dropFields(*_DAY_SUMMARY_COLUMNS),
        )
        entry = F.struct(current_day["date"].alias("date"), lookback.alias("days"))
        return F.when(_has_deliveries(current_day), entry)

    daily_summaries = versions.groupBy(
        F.xxhash64(*LOCATION_DATE_KEYS), *LOCATION_DATE_KEYS
    ).agg(
        F.max(_version_struct()).alias("version"),
        F.min("received_at").alias("first_arrival"),
        F.struct(*(F.max(metric).alias(metric) for metric in METRICS)).alias("peak"),
    )
    dtypes = dict(versions.dtypes)
    day = F.struct(
        "date",
        F.coalesce("version", _version_struct()).alias("version"),
        "first_arrival",
        F.coalesce("peak", F.struct(*METRICS)).alias("peak"),
    )
    return (
        daily_summaries.select(*LOCATION_DATE_KEYS, "version", *_DAY_SUMMARY_COLUMNS)
        .unionByName(unchanged_totals, allowMissingColumns=True)
        .repartition(*LOCATION_KEYS)
        .withColumns(
            {
                name: F.lit(None).cast(dtypes[name])
                for name in (*VERSION_COLUMNS, "received_at")
            }
        )
        .groupBy(F.xxhash64(*LOCATION_KEYS), *LOCATION_KEYS)
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
        .filter(F.exists(days, _has_deliveries))
        .withColumn("days", with_pushdown_barrier(let(n_history, prune_history)))
        .select(
            *LOCATION_KEYS,
            F.inline(F.array_compact(F.transform(days, build_lookback_entry)))
        )
    )


def _has_deliveries(day: Column) -> Column:
    return day["first_arrival"].isNotNull()


def _lookback_days_before(days: Column, index: Column) -> Column:
    """Return the days before ``index`` that were ever positive within a metric's lookback window.

    Each metric's window extends back until it covers ``N_LAGS`` days that were already final and
    positive when the first delivery for the day at ``index`` arrived.
    """
    earlier_days = F.slice(days, 1, index)
    first_arrival = days[index]["first_arrival"]

    def get_window_start(metric: str) -> Column:
        final_days = F.filter(
            earlier_days, lambda day: _is_final_before(day, first_arrival)
        )
        positive_days = F.filter(final_days, lambda day: day["version"][metric] > 0)
        return F.try_element_at(positive_days, F.lit(-N_LAGS))["date"].alias(metric)

    def is_needed(day: Column, start_dates: Column) -> Column:
        conditions = (
            (day["peak"][metric] > 0)
            & F.coalesce(day["date"] >= start_dates[metric], F.lit(True))
            for metric in METRICS
        )
        return functools.reduce(operator.or_, conditions)

    start_dates = F.struct(*map(get_window_start, METRICS))
    return let(
        start_dates,
        lambda start_dates: F.filter(
            earlier_days, lambda day: is_needed(day, start_dates)
        ),
    )
