"""Repair reported cumulative totals into non-decreasing daily histories without gaps."""

import heapq
import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.columns import SERIES_KEYS
from tallycast.sources.workers import configure_executors


def lowest_rising_fit(values: list[float]) -> list[float]:
    """Return the L1 isotonic regression of ``values``, choosing the pointwise lowest optimal fit.

    The heap holds the breakpoints of a prefix's cost as a function of its last value. The top of
    the heap is the lowest optimal last value for that prefix (Rote, 2019).
    """
    max_heap, prefix_optima = [], []
    for value in values:
        heapq.heappush(max_heap, -value)
        heapq.heappushpop(max_heap, -value)
        prefix_optima.append(-max_heap[0])
    return list(itertools.accumulate(reversed(prefix_optima), min))[::-1]


def repair_histories(histories: DataFrame) -> DataFrame:
    """Return one row per series and day in its date range, with ``repaired`` and any reported ``value``.

    Reported days are fitted with :func:`lowest_rising_fit`, and missing days are linearly
    interpolated. Each history is one row with at most one entry per day, so no shuffle is needed.
    """
    configure_executors(histories.sparkSession)

    @F.arrow_udf("array<double>")
    def fit_isotonic(values: pa.Array) -> pa.Array:
        return pa.array(
            map(lowest_rising_fit, values.to_pylist()), pa.list_(pa.float64())
        )

    length = F.size("dates")
    segments = F.arrays_zip(
        F.col("dates").alias("start"),
        F.col("values").alias("value"),
        F.col("fit").alias("low"),
        F.slice("dates", 2, length).alias("end"),
        F.slice("fit", 2, length).alias("high"),
    )
    segment_days = F.coalesce(F.datediff("end", "start"), F.lit(1))
    offset = F.col("offset")
    increment = F.coalesce(
        (F.col("high") - F.col("low")) * offset / segment_days, F.lit(0.0)
    )
    return (
        histories.withColumn("fit", fit_isotonic.asNondeterministic()("values"))
        .select(*SERIES_KEYS, F.inline(segments))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), segment_days - 1)))
        .select(
            *SERIES_KEYS,
            F.date_add("start", offset).alias("date"),
            F.when(offset == 0, F.col("value")).alias("value"),
            (F.col("low") + increment).alias("repaired"),
        )
    )
