"""Classify and record every delivery of the live feed exactly once.

Each micro-batch is a union of two row types: the batch's deliveries and, from the state store, the
first arrival of each report they contain. As a result, duplicates and late rows are never silently
dropped, and each duplicate can reference its original delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallycast.columns import METRICS, LOCATION_DATE_KEYS
from tallycast.operators.cleaning import clean_all_reports
from tallycast.operators.concurrency import run_concurrently
from tallycast.operators.lookups import Lookup
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize
from tallycast.streaming.event_time import (
    ARRIVAL_ORDER_COLUMNS,
    ALLOWED_LATENESS_DAYS,
    REPORT_KEYS,
    is_valid_and_on_time,
    is_usable,
    deduplicate_on_time_reports,
)
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer

ACCEPTED = "accepted"
RESENT = "resent"
LATE = "late"
UNUSABLE = "unusable"
LEDGER_COLUMNS = ("update_id", *LOCATION_DATE_KEYS, "status", "original_id")


def maintain_triage(
    feed: DataFrame, outputs: Outputs, days_open: int = ALLOWED_LATENESS_DAYS
) -> DataStreamWriter:
    """Append every delivery to ``delivery_ledger`` and route all but resends to per-status tables.

    ``accepted_deliveries`` has cleaned values; ``late_deliveries`` and ``unusable_deliveries`` keep
    the raw ones. An out-of-order delivery processed after the watermark has closed its day is late
    regardless of its own timestamp, because that day's bulletin was already published without it.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        is_delivery = F.isnull("first")
        if batch_id > 0 and materialized_df.isEmpty():
            return
        deliveries_df = materialized_df.filter(is_delivery).drop(
            "first", "n_deliveries"
        )
        classified_df = materialize(
            _classify_deliveries(
                deliveries_df, materialized_df.filter(~is_delivery), days_open
            )
        )
        status = F.col("status")
        dfs_by_table = {
            "delivery_ledger": classified_df.select(*LEDGER_COLUMNS),
            "accepted_deliveries": classified_df.filter(status == ACCEPTED).select(
                *ARRIVAL_ORDER_COLUMNS, *REPORT_KEYS
            ),
            "late_deliveries": classified_df.filter(status == LATE).select("raw.*"),
            "unusable_deliveries": classified_df.filter(status == UNUSABLE).select(
                "raw.*"
            ),
        }

        def append_to_table(table_name: str) -> None:
            outputs.table(table_name).append_batch(dfs_by_table[table_name], batch_id)

        run_concurrently(batch_df.sparkSession, append_to_table, dfs_by_table)

    cleaned_df = clean_all_reports(feed.withColumn("raw", F.struct("*"))).select(
        *ARRIVAL_ORDER_COLUMNS, *REPORT_KEYS, "raw"
    )
    combined_df = cleaned_df.unionByName(
        deduplicate_on_time_reports(cleaned_df, days_open), allowMissingColumns=True
    )
    return batch_writer(combined_df, outputs, "triage", route_batch)


def stream_triage_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
    days_open: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Classify every delivery of the live feed as accepted, resent, late or unusable.

    A delivery is unusable if it has no country or its date is missing or in the future, and late if
    its day has closed. Otherwise the first delivery of a report is accepted, and its duplicates
    reference it through ``original_id``.
    """
    outputs = Outputs(spark, out_dir)
    replay(
        Inputs(spark, data_dir).live_updates(),
        lambda feed: maintain_triage(feed, outputs, days_open),
        outputs.landing("triage"),
        batches,
        in_order_of="received_at",
    )
    return outputs.table("delivery_ledger").read()


def _classify_deliveries(
    deliveries_df: DataFrame, reports_df: DataFrame, days_open: int
) -> DataFrame:
    """Add ``status`` and ``original_id`` to each delivery.

    First deliveries are joined on their ID, so only resent reports can be hot keys.
    """
    first_deliveries_df = reports_df.select(
        "first.update_id", F.lit(True).alias("is_first")
    )
    # Make the join key null-safe: null issue timestamps become empty strings, which compare equal.
    issued_key = F.concat_ws("", F.col("last_update").cast("string"))
    join_keys = (*LOCATION_DATE_KEYS, "issued", *METRICS)
    resent_reports_df = reports_df.filter("n_deliveries > 1").withColumn(
        "issued", issued_key
    )
    originals_lookup = Lookup.measure(
        resent_reports_df.selectExpr(*join_keys, "first.update_id AS original_id"),
        join_keys,
    )
    status = (
        F.when(~is_usable(), UNUSABLE)
        .when(F.col("is_first"), ACCEPTED)
        .when(is_valid_and_on_time(days_open) & F.isnotnull("original_id"), RESENT)
        .otherwise(LATE)
    )
    return (
        originals_lookup.join(
            deliveries_df.withColumn("issued", issued_key),
            "left",
            spread_by=["update_id"],
        )
        .join(first_deliveries_df, "update_id", "left")
        .withColumn("status", status)
        .withColumn(
            "original_id", F.when(F.col("status") == RESENT, F.col("original_id"))
        )
    )
