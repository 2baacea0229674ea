"""Event-time watermarking and daily reporting windows for the live feed.

The watermark is the latest ``received_at`` of any delivery, valid or not. Processing time is never
used, so a replay reproduces the live run. Batches must be ordered by ``ARRIVAL_ORDER_COLUMNS``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import METRICS, LOCATION_DATE_KEYS
from tallycast.functions.dates import epoch_micros
from tallycast.functions.generators import with_pushdown_barrier
from tallycast.operators.cleaning import has_valid_key

# Number of days that reports are accepted for, counted from the start of the report date.
ALLOWED_LATENESS_DAYS = 3

# Sort key that defines the arrival order of deliveries.
ARRIVAL_ORDER_COLUMNS = ("received_at", "update_id")
# Deduplication key: deliveries that match on these cleaned columns are the same report.
REPORT_KEYS = (*LOCATION_DATE_KEYS, "last_update", *METRICS)


def is_usable() -> Column:
    """Check that a cleaned delivery has a country and a report date no later than its arrival."""
    return has_valid_key() & (_arrival_delay_days() >= 0)


def is_valid_and_on_time(days_open: int) -> Column:
    """Check that a cleaned delivery is usable and arrived before its reporting window closed."""
    return is_usable() & (_arrival_delay_days() < days_open)


def filter_after_watermark(stream_df: DataFrame, condition: Column) -> DataFrame:
    """Filter a stream while letting the dropped rows advance its watermark.

    Spark would push a plain filter below the watermark operator, hiding those rows from it.
    """
    return (
        stream_df.withColumn("_passes", with_pushdown_barrier(condition))
        .filter("_passes")
        .drop("_passes")
    )


def deduplicate_on_time_reports(deliveries_df: DataFrame, days_open: int) -> DataFrame:
    """Deduplicate cleaned, on-time deliveries by ``REPORT_KEYS``.

    Each output row has the report's earliest arrival (``first``) and count (``n_deliveries``).

    Each report date has an event-time window whose state is evicted when it closes, so state size
    depends on the volume in open windows rather than the age of the stream. Aggregating counts
    duplicates before the shuffle and keeps the earliest arrival, whereas Spark's built-in streaming
    deduplication would send all duplicates to one task and keep an arbitrary one.
    """
    if days_open < 1:
        raise ValueError(f"a day must stay open for at least 1 day, not {days_open}")
    windowed_df = (
        deliveries_df.withColumn("clock", _to_utc_timestamp("received_at"))
        .withWatermark("clock", "0 days")
        .select(
            F.window("clock", f"{days_open} days", "1 day"),
            *REPORT_KEYS,
            *ARRIVAL_ORDER_COLUMNS,
        )
    )
    is_report_date_window = has_valid_key() & (
        F.col("window.start") == _to_utc_timestamp("date")
    )
    return (
        filter_after_watermark(windowed_df, is_report_date_window)
        .groupBy("window", *REPORT_KEYS)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("first"),
            F.count("*").alias("n_deliveries"),
        )
        .drop("window")
    )


def _arrival_delay_days() -> Column:
    return F.datediff(F.col("received_at").cast("date"), "date")


def _to_utc_timestamp(column_name: str) -> Column:
    """Interpret a timezone-naive timestamp or date as UTC, which Spark aligns its windows to."""
    return F.timestamp_micros(epoch_micros(F.col(column_name)))
