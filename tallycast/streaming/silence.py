"""Inactivity alerts for locations that stop reporting on the live feed.

The state of a location is its current session window, which every delivery extends and which
expires in event time. An expired session raises an alert and is evicted from the state store, so
locations that never report again hold no state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallycast.columns import LOCATION_KEYS
from tallycast.functions.dates import epoch_micros
from tallycast.operators.cleaning import clean_all_reports
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize
from tallycast.streaming.event_time import ARRIVAL_ORDER_COLUMNS, filter_after_watermark
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer

SILENCE_THRESHOLD_HOURS = 96

_MICROS_PER_HOUR = 3_600_000_000
_ALERT_COLUMNS = ("update_id", *LOCATION_KEYS, "deadline")
_MERGE_SESSIONS_LOCALLY_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def get_closed_sessions(deliveries_df: DataFrame, silent_hours: int) -> DataFrame:
    """Return each session's last delivery once event time is strictly past its ``deadline``.

    Watermarks have only millisecond precision, so event time is scaled by 1,000 to preserve the
    feed's microseconds. This supports arrival times from 1970 to 2262.
    """
    scaled_event_time = F.timestamp_millis(epoch_micros(F.col("received_at")))
    watermarked_df = deliveries_df.withColumn("clock", scaled_event_time).withWatermark(
        "clock", "1 millisecond"
    )
    deadline = F.col("last.received_at") + F.make_dt_interval(hours=F.lit(silent_hours))
    return (
        filter_after_watermark(watermarked_df, F.isnotnull("country"))
        .groupBy(
            *LOCATION_KEYS, F.session_window("clock", f"{1_000 * silent_hours} hours")
        )
        .agg(F.max(F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("last"))
        .select("last.update_id", *LOCATION_KEYS, deadline.alias("deadline"))
    )


def maintain_silence_alerts(
    feed: DataFrame, outputs: Outputs, silent_hours: int = SILENCE_THRESHOLD_HOURS
) -> DataStreamWriter:
    """Insert into ``silence_alerts`` when a deadline passes; update the row when reporting resumes.

    A session is emitted one micro-batch after its deadline passes, and the location may have resumed
    in that earlier batch. Each batch therefore saves its ``possible_returns`` for the next one.
    """
    if silent_hours < 1:
        raise ValueError(f"a silence must last at least 1 hour, not {silent_hours}")
    alerts_table = outputs.table("silence_alerts")
    candidates_table = outputs.table("possible_returns")
    # Merge sessions before the shuffle so each task emits one row per session, even for hot keys.
    feed.sparkSession.conf.set(_MERGE_SESSIONS_LOCALLY_KEY, True)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        is_delivery = F.isnull("deadline")
        batch_candidates_df = _get_resumption_candidates(
            materialized_df.filter(is_delivery), silent_hours
        )
        if not alerts_table.has_batch(batch_id):
            pending_df = materialized_df.filter(~is_delivery).select(
                *_ALERT_COLUMNS, F.lit(True).alias("is_new")
            )
            candidates_df = batch_candidates_df
            if candidates_table.exists():
                open_alerts_df = alerts_table.read().filter(F.isnull("next_update_id"))
                pending_df = pending_df.union(
                    open_alerts_df.select(*_ALERT_COLUMNS, F.lit(False))
                )
                candidates_df = candidates_df.union(candidates_table.read())
            alerts_table.merge(
                _get_changed_alerts(pending_df, candidates_df),
                ["update_id"],
                stamp=batch_id,
            )
        candidates_table.replace(batch_candidates_df)

    deliveries_df = clean_all_reports(feed).select(
        *LOCATION_KEYS, *ARRIVAL_ORDER_COLUMNS
    )
    combined_df = deliveries_df.unionByName(
        get_closed_sessions(deliveries_df, silent_hours), allowMissingColumns=True
    )
    return batch_writer(
        combined_df, outputs, "silence_alerts", upsert_alerts, mode="append"
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
    silent_hours: int = SILENCE_THRESHOLD_HOURS,
) -> DataFrame:
    """Raise one alert each time a location stops reporting, since its forecast becomes stale.

    Any delivery counts as activity. An alert holds the last delivery before the gap, the date on
    which the gap exceeded the threshold, and the delivery that ended the gap, if any.
    """
    outputs = Outputs(spark, out_dir)
    replay(
        Inputs(spark, data_dir).live_updates(),
        lambda feed: maintain_silence_alerts(feed, outputs, silent_hours),
        outputs.landing("silence_alerts"),
        batches,
        in_order_of="received_at",
    )
    alerts_df = outputs.table("silence_alerts").read()
    alert_date = F.col("deadline").cast("date")
    return alerts_df.select(
        "update_id", *LOCATION_KEYS, alert_date.alias("alert_date"), "next_update_id"
    )


def _get_resumption_candidates(
    deliveries_df: DataFrame, silent_hours: int
) -> DataFrame:
    """Return each location's ``first`` arrival per tumbling window of ``silent_hours``.

    Only the first arrival in a window can end a gap of that length.
    """
    received_micros = epoch_micros(F.col("received_at"))
    window_start = received_micros - F.pmod(
        received_micros, F.lit(silent_hours * _MICROS_PER_HOUR)
    )
    first_arrivals_df = deliveries_df.groupBy(*LOCATION_KEYS, window_start).agg(
        F.min(F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("first")
    )
    return first_arrivals_df.select(*LOCATION_KEYS, "first")


def _get_changed_alerts(pending_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the alerts that are new or resolved.

    On both sides of the join, the number of rows per location is bounded by the date range.
    """
    resuming_delivery = F.min(
        F.when(F.col("first.received_at") > F.col("deadline"), F.col("first"))
    )
    return (
        pending_df.join(candidates_df, list(LOCATION_KEYS), "left")
        .groupBy(*_ALERT_COLUMNS, "is_new")
        .agg(resuming_delivery["update_id"].alias("next_update_id"))
        .filter(F.col("is_new") | F.isnotnull("next_update_id"))
        .drop("is_new")
    )
