"""As-of and interval overlap joins, which Spark lacks. Both avoid a per-key Cartesian product."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.operators.lookups import Lookup
from tallycast.sources.scratch import materialize

BIN_DAYS = 32


class DateRangeColumns(NamedTuple):
    """Names of the start and end columns of an inclusive date range."""

    first: str
    last: str


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the maximum ``value`` among each row's strictly earlier versions.

    If ``value`` is a struct that starts with the timestamp, this selects the latest version; other
    orderings work the same way. A version with a null timestamp precedes all others. The result is
    null for rows with a null timestamp or no earlier version. Join keys are compared null-safely.

    Both sides are unioned and range-partitioned evenly by key and time, so a hot key spans many
    tasks even when its rows share a timestamp. Each partition computes a running maximum, seeded
    with the maximum for its first key from the preceding partitions.
    """
    key_time_cols = (F.struct(*on).alias("key"), F.col(time_col).alias("time"))
    combined_df = df.select(*key_time_cols, F.struct("*").alias("row")).unionByName(
        versions_df.select(*key_time_cols, value.alias("value")),
        allowMissingColumns=True,
    )
    sort_cols = ("time", F.isnull("row"))
    partitioned_df = combined_df.repartitionByRange(
        "key", *sort_cols, F.xxhash64("row", "value")
    )
    # Materialize to pin the partition boundaries, which Spark would resample on a stage retry.
    partitioned_df = materialize(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )

    # One row per partition, regardless of data volume.
    partition_ends_df = partitioned_df.groupBy("range").agg(
        F.max(F.struct("key", "value")).alias("end")
    )
    carryover_df = partition_ends_df.select(
        F.lead("range").over(Window.orderBy("range")).alias("range"),
        "end.key",
        F.max("end.value")
        .over(Window.partitionBy("end.key").orderBy("range"))
        .alias("value"),
        F.lit(True).alias("is_carried"),
    )
    running_window = (
        Window.partitionBy("range", "key")
        .orderBy(F.isnull("is_carried"), *sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn("value", F.max("value").over(running_window))
        .filter(F.isnotnull("row"))
        .select("row.*", F.col("value").alias(output_col))
    )


def overlap_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_range: DateRangeColumns,
    right_range: DateRangeColumns,
    bin_days: int = BIN_DAYS,
) -> DataFrame:
    """Join rows with equal ``on`` keys and overlapping date ranges; ``n_days`` is the overlap.

    Each range is exploded into the ``bin_days``-wide bins it covers, giving an equi-join that only
    compares nearby ranges. To avoid duplicates, a pair is kept only in the bin where its overlap
    starts. ``right_df`` should be the smaller side: it is broadcast if its measured size allows;
    otherwise the left side is salted. Ranges with a null bound or an end before their start never
    match.
    """

    def get_bin_index(date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / bin_days)

    def explode_bins(df: DataFrame, date_range: DateRangeColumns) -> DataFrame:
        bins = F.explode(F.sequence(*map(get_bin_index, date_range)))
        return df.filter(F.col(date_range.first) <= F.col(date_range.last)).withColumn(
            "_bin", bins
        )

    overlap_start = F.greatest(left_range.first, right_range.first)
    overlap_end = F.least(left_range.last, right_range.last)
    return (
        Lookup.measure(explode_bins(right_df, right_range), [*on, "_bin"])
        .join(explode_bins(left_df, left_range), "inner", spread_by=left_df.columns)
        .filter(
            (overlap_start <= overlap_end)
            & (get_bin_index(overlap_start) == F.col("_bin"))
        )
        .withColumn("n_days", F.datediff(overlap_end, overlap_start) + 1)
        .drop("_bin")
    )
