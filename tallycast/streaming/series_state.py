"""Incrementally maintain each series' latest value and lags from out-of-order reports.

A late report can cancel out any day's total, which moves an older day back into the lags. The state
of a series therefore holds every daily total, bounded by the number of calendar days. Across all
series that is the full history, so it is stored in the output table instead of the executors' state
stores. This also allows pre-shuffle aggregation, which a custom stateful operator does not support.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallycast.columns import N_LAGS, LOCATION_KEYS, SERIES_KEYS
from tallycast.operators.cleaning import clean_keyed_reports
from tallycast.operators.histories import date_at, last_index, value_at
from tallycast.operators.lookups import Lookup
from tallycast.operators.totals import MIXED_GRAIN, Grain, compute_series_totals
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer


def maintain_series_state(
    raw_df: DataFrame, outputs: Outputs, grain: Grain = MIXED_GRAIN
) -> DataStreamWriter:
    """Upsert each micro-batch into ``series_state`` exactly once, writing only affected series."""
    state_table = outputs.table("series_state")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        totals_df = materialize(
            _aggregate_totals_by_day(clean_keyed_reports(batch_df), grain)
        )
        if state_table.exists():
            totals_df = _merge_totals(
                Lookup.of_keys(totals_df, SERIES_KEYS).join(
                    state_table.read(), "left_semi"
                ),
                totals_df,
            )
        state_table.merge(_compute_series_state(totals_df), SERIES_KEYS, stamp=batch_id)

    return batch_writer(raw_df, outputs, "series_state", upsert_batch)


def read_series_state(outputs: Outputs) -> DataFrame:
    """Return the current state of every series with at least one positive daily total."""
    return (
        outputs.table("series_state").read().filter(F.col("n_days") > 0).drop("totals")
    )


def stream_series_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain each series' latest value and five lags for use in forecasting."""
    outputs = Outputs(spark, out_dir)
    replay(
        Inputs(spark, data_dir).observations(),
        lambda raw_df: maintain_series_state(raw_df, outputs),
        outputs.landing("series_state"),
        batches,
    )
    return read_series_state(outputs)


def _aggregate_totals_by_day(reports_df: DataFrame, grain: Grain) -> DataFrame:
    """Return one row per series with a map of date to non-zero total, including negative totals."""
    return (
        compute_series_totals(reports_df, grain)
        .filter(F.col("value") != 0)
        .repartition(*LOCATION_KEYS)
        .groupBy(F.xxhash64(*SERIES_KEYS), *SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias(
                "totals"
            )
        )
        .select(*SERIES_KEYS, "totals")
    )


def _merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    def null_safe_add(_: Column, old: Column, new: Column) -> Column:
        return F.coalesce(old + new, old, new)

    merged_totals = F.coalesce(
        F.map_zip_with("totals", "added", null_safe_add), "totals", "added"
    )
    joined_df = existing_df.join(
        updates_df.withColumnRenamed("totals", "added"), list(SERIES_KEYS), "right"
    )
    return joined_df.select(*SERIES_KEYS, merged_totals.alias("totals"))


def _compute_series_state(totals_df: DataFrame) -> DataFrame:
    positive_entries = F.sort_array(
        F.map_entries(F.map_filter("totals", lambda _, total: total > 0))
    )
    last_idx = last_index()
    return (
        totals_df.withColumn("positive", positive_entries)
        .withColumns(
            {"dates": F.col("positive.key"), "values": F.col("positive.value")}
        )
        .select(
            *SERIES_KEYS,
            date_at(last_idx).alias("last_date"),
            value_at(last_idx).alias("value"),
            *(
                value_at(last_idx - lag).alias(f"lag_{lag}")
                for lag in range(N_LAGS, 0, -1)
            ),
            F.size("dates").cast("bigint").alias("n_days"),
            "totals",
        )
    )
