"""Daily bulletins: each day's country totals, published once and never revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallycast.columns import METRICS, LOCATION_DATE_KEYS
from tallycast.operators.cleaning import clean_all_reports
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize
from tallycast.streaming.event_time import (
    ALLOWED_LATENESS_DAYS,
    deduplicate_on_time_reports,
)
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer


def maintain_bulletins(
    feed: DataFrame, outputs: Outputs, days_open: int = ALLOWED_LATENESS_DAYS
) -> DataStreamWriter:
    """Append a day's totals to ``bulletins`` once the watermark reaches the end of its window.

    All reports for a day are emitted in the same micro-batch, so summing them needs no extra state.
    """

    def publish_batch(finalized_df: DataFrame, batch_id: int) -> None:
        # Evaluate retried batches too, because Spark only updates its state when the batch runs.
        bulletins_df = materialize(_aggregate_country_totals(finalized_df))
        outputs.table("bulletins").append_batch(bulletins_df, batch_id)

    reports_df = deduplicate_on_time_reports(clean_all_reports(feed), days_open)
    return batch_writer(reports_df, outputs, "bulletins", publish_batch, mode="append")


def stream_daily_bulletins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
    days_open: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Publish each day's country totals from the live feed once, when its reporting window closes.

    Totals use each province's latest on-time report, and ``n_accepted`` counts on-time reports
    after deduplication. Days whose window is still open when the feed ends are not published.
    """
    outputs = Outputs(spark, out_dir)
    replay(
        Inputs(spark, data_dir).live_updates(),
        lambda feed: maintain_bulletins(feed, outputs, days_open),
        outputs.landing("bulletins"),
        batches,
        in_order_of="received_at",
    )
    return outputs.table("bulletins").read()


def _aggregate_country_totals(reports_df: DataFrame) -> DataFrame:
    latest_metrics = F.max_by(
        F.struct(*METRICS), F.struct("last_update", "first.update_id")
    )
    return (
        reports_df.groupBy(*LOCATION_DATE_KEYS)
        .agg(latest_metrics.alias("winner"), F.count("*").alias("n_reports"))
        .groupBy("country", "date")
        .agg(
            *(F.sum(f"winner.{metric}").alias(metric) for metric in METRICS),
            F.count("*").alias("n_provinces"),
            F.sum("n_reports").alias("n_accepted"),
        )
    )
