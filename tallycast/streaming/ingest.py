"""Streaming ingestion of delivered files and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallycast.operators.cleaning import (
    CLEAN_COLUMNS,
    clean_reports,
    unreadable_reports,
)
from tallycast.operators.deliveries import (
    LINE_KEY,
    get_accepted_records,
    parse_deliveries,
    refused_lines,
)
from tallycast.operators.updates import TOTALS_COLUMNS
from tallycast.plans.steps import merge_update_feed, open_totals
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import cached
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer


def maintain_clean_records(files_df: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append each file's cleaned and quarantined records to their tables exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_deliveries(batch_df)) as parsed_df:
            records_df = get_accepted_records(parsed_df)
            dfs_by_table = {
                "clean_records": clean_reports(records_df).select(
                    *LINE_KEY, *CLEAN_COLUMNS
                ),
                "streamed_refused_lines": refused_lines(parsed_df),
                "streamed_unreadable_reports": unreadable_reports(records_df),
            }
            for table_name, df in dfs_by_table.items():
                outputs.table(table_name).append_batch(df, batch_id)

    return batch_writer(files_df, outputs, "clean_records", append_batch)


def maintain_daily_totals(updates_df: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert each micro-batch of updates into the daily totals table.

    The table stores each row's version, so stale updates are rejected without streaming state.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_update_feed(batch_df, outputs)

    return batch_writer(updates_df, outputs, "daily_totals", upsert_batch)


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Parse and clean CSV deliveries as they arrive, appending them to ``clean_records``."""
    outputs = Outputs(spark, out_dir)
    replay(
        Inputs(spark, data_dir).deliveries(),
        lambda files_df: maintain_clean_records(files_df, outputs),
        outputs.landing("clean_records"),
        batches,
    )
    return outputs.table("clean_records").read()


def stream_upsert_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Apply a stream of redelivered and out-of-order corrections to ``daily_totals``."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    totals_table = open_totals(inputs, outputs)
    replay(
        inputs.updates(),
        lambda updates_df: maintain_daily_totals(updates_df, outputs),
        outputs.landing("daily_totals"),
        batches,
    )
    return totals_table.read().select(*TOTALS_COLUMNS)
