"""Aggregate reports into daily totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import (
    METRICS,
    LOCATION_KEYS,
    LOCATION_DATE_KEYS,
    SERIES_DATE_KEYS,
)

WHOLE_COUNTRY = "all"

# A grain maps each metric to its aggregation level: the location columns it is grouped by.
Grain = Mapping[str, tuple[str, ...]]
PER_COUNTRY = ("country",)
PER_PROVINCE = LOCATION_KEYS

COUNTRY_GRAIN: Grain = dict.fromkeys(METRICS, PER_COUNTRY)
PROVINCE_GRAIN: Grain = dict.fromkeys(METRICS, PER_PROVINCE)
MIXED_GRAIN: Grain = {
    "confirmed": PER_PROVINCE,
    "deaths": PER_COUNTRY,
    "recovered": PER_COUNTRY,
}


def group_metrics_by_level(grain: Grain) -> dict[tuple[str, ...], Grain]:
    """Split a grain into one sub-grain per aggregation level."""
    return {
        level: {m: keys for m, keys in grain.items() if keys == level}
        for level in grain.values()
    }


def daily_totals(reports_df: DataFrame, location_keys: Sequence[str]) -> DataFrame:
    """Sum each metric and count reports (``n_reports``) per location and day. Supports streaming."""
    return reports_df.groupBy(*location_keys, "date").agg(
        *_sum_metrics(METRICS), F.count("*").alias("n_reports")
    )


def aggregate_to_grain(
    reports_df: DataFrame, grain: Grain, is_summed: bool = False
) -> DataFrame:
    """Return daily totals with one column per metric, null in rows at other aggregation levels.

    Country-level rows have the province ``all``. All levels share one scan and one shuffle.
    Set ``is_summed`` if the input is pre-aggregated to one row per province and day; only the
    country level then needs a shuffle.
    """
    levels = set(grain.values())
    if levels == {PER_PROVINCE} and is_summed:
        return reports_df.select(*LOCATION_DATE_KEYS, *grain)
    if levels == {PER_PROVINCE}:
        return reports_df.groupBy(*LOCATION_DATE_KEYS).agg(*_sum_metrics(grain))
    if levels == {PER_COUNTRY}:
        totals_df = reports_df.groupBy("country", "date").agg(*_sum_metrics(grain))
        return totals_df.withColumn("province", F.lit(WHOLE_COUNTRY))
    if levels != {PER_PROVINCE, PER_COUNTRY}:
        raise ValueError(
            f"a metric is summed per province or per country, not as in {grain}"
        )
    if is_summed:
        first_df, second_df = (
            aggregate_to_grain(reports_df, sub_grain, True)
            for sub_grain in group_metrics_by_level(grain).values()
        )
        return first_df.unionByName(second_df, allowMissingColumns=True)

    totals_df = reports_df.groupingSets(
        [LOCATION_DATE_KEYS, ("country", "date")], *LOCATION_DATE_KEYS
    ).agg(*_sum_metrics(grain))
    level_conditions = {
        PER_PROVINCE: F.col("province").isNotNull(),
        PER_COUNTRY: F.col("province").isNull(),
    }
    return totals_df.select(
        "country",
        F.coalesce("province", F.lit(WHOLE_COUNTRY)).alias("province"),
        "date",
        *(
            F.when(level_conditions[level], F.col(metric)).alias(metric)
            for metric, level in grain.items()
        ),
    )


def compute_series_totals(
    reports_df: DataFrame, grain: Grain, is_summed: bool = False
) -> DataFrame:
    """Return one ``value`` per series and day, including zero and negative totals."""
    return (
        aggregate_to_grain(reports_df, grain, is_summed)
        .unpivot(list(LOCATION_DATE_KEYS), list(grain), "metric", "value")
        .filter(F.col("value").isNotNull())
        .select(*SERIES_DATE_KEYS, "value")
    )


def compute_positive_totals(
    reports_df: DataFrame, grain: Grain, is_summed: bool = False
) -> DataFrame:
    """Return the values used for modelling: daily totals that are positive after aggregation."""
    return compute_series_totals(reports_df, grain, is_summed).filter(
        F.col("value") > 0
    )


def unpivot_to_series(df: DataFrame, grain: Grain) -> DataFrame:
    """Unpivot the metric columns into ``value`` rows keyed by series, without aggregating."""
    province_by_level = {
        PER_PROVINCE: F.col("province"),
        PER_COUNTRY: F.lit(WHOLE_COUNTRY),
    }
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            province_by_level[level].alias("province"),
            F.col(metric).alias("value"),
        )
        for metric, level in grain.items()
    )
    return df.select("country", "date", F.inline(F.array(*metric_structs))).select(
        *SERIES_DATE_KEYS, "value"
    )


def metric_value() -> Column:
    """Return the value of the metric column named by each row's ``metric``."""
    return F.coalesce(
        *(F.when(F.col("metric") == metric, F.col(metric)) for metric in METRICS)
    )


def _sum_metrics(metrics: Sequence[str] | Grain) -> list[Column]:
    return [F.sum(metric).alias(metric) for metric in metrics]
