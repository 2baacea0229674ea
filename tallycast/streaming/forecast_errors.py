"""Streaming evaluation of published forecasts as actuals arrive and are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallycast.columns import LOCATION_DATE_KEYS, SERIES_DATE_KEYS
from tallycast.operators.cleaning import clean_keyed_reports
from tallycast.operators.lookups import Lookup
from tallycast.operators.totals import metric_value
from tallycast.operators.updates import replace_by_key, get_latest_versions
from tallycast.plans.forecasts import forecast_provinces
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer


def maintain_forecast_errors(
    updates_df: DataFrame, outputs: Outputs, forecasts_df: DataFrame
) -> DataStreamWriter:
    """Maintain one row in ``forecast_errors`` for each forecast whose latest actual is positive.

    State holds the latest update for each location and date that has a forecast. It is retained
    after an error row is deleted, so a late-arriving older version cannot restore the row.
    """

    def update_errors(changed_df: DataFrame, _: int) -> None:
        latest_actuals = Lookup.measure(changed_df, LOCATION_DATE_KEYS)
        errors_df = (
            latest_actuals.join(forecasts_df, "inner")
            .select(
                *SERIES_DATE_KEYS, "step", "forecast", metric_value().alias("actual")
            )
            .filter(F.col("actual") > 0)
            .withColumn("error", F.col("forecast") - F.col("actual"))
        )
        replace_by_key(outputs.per_month("forecast_errors"), latest_actuals, errors_df)

    actuals_df = Lookup.of_keys(forecasts_df, LOCATION_DATE_KEYS).join(
        clean_keyed_reports(updates_df), "left_semi"
    )
    return batch_writer(
        get_latest_versions(actuals_df), outputs, "forecast_errors", update_errors
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Evaluate province forecasts against a stream of actuals and their corrections."""
    outputs = Outputs(spark, out_dir)
    forecasts_df = forecast_provinces(spark, data_dir, outputs.folder.path)
    replay(
        Inputs(spark, data_dir).updates(),
        lambda updates_df: maintain_forecast_errors(updates_df, outputs, forecasts_df),
        outputs.landing("forecast_errors"),
        batches,
    )
    return outputs.per_month("forecast_errors").read()
