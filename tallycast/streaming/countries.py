"""Country totals and forecasts, updated incrementally as reports arrive.

State holds one aggregate row per country and day, so it does not grow with the number of reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallycast.operators.cleaning import clean_keyed_reports
from tallycast.operators.countries import UNMATCHED_DEFAULTS, select_country_attributes
from tallycast.operators.forecasting import (
    COUNTRY_FORECAST_COLUMNS,
    DEFAULT_HORIZON,
    forecast,
)
from tallycast.operators.histories import build_series_histories
from tallycast.operators.labels import CODE_KEY, count_value_rows, build_country_codes
from tallycast.operators.lookups import Lookup
from tallycast.operators.scoring import Models
from tallycast.operators.seeds import get_latest_seeds
from tallycast.operators.totals import (
    COUNTRY_GRAIN,
    PER_COUNTRY,
    daily_totals,
    compute_positive_totals,
)
from tallycast.operators.updates import replace_by_key, upsert
from tallycast.plans.steps import load_country_list, load_models, load_reports
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.streaming.replay import NUM_BATCHES, replay
from tallycast.streaming.sinks import batch_writer

_COUNTRY_DAY_KEYS = ("country", "date")


def maintain_country_totals(raw_df: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert the daily sums of all reports received so far into ``country_totals``."""

    def upsert_batch(changed_df: DataFrame, _: int) -> None:
        outputs.table("country_totals").merge(changed_df, _COUNTRY_DAY_KEYS)

    totals_df = daily_totals(clean_keyed_reports(raw_df), PER_COUNTRY)
    return batch_writer(totals_df, outputs, "country_totals", upsert_batch)


def build_static_region_codes(reports_df: DataFrame, countries_df: DataFrame) -> Lookup:
    """Build a ``region_enc`` lookup by metric and listed country, for regions in ``reports_df``.

    The encoding must stay fixed while the stream runs, or the models would misread the codes.
    """
    codes = build_country_codes(
        count_value_rows(compute_positive_totals(reports_df, COUNTRY_GRAIN)),
        countries_df,
    )
    region_codes_df = codes.rows.groupBy("region").agg(
        F.collect_set(F.struct("metric", "region_enc")).alias("per_metric")
    )
    attributes_df = select_country_attributes(countries_df).fillna(UNMATCHED_DEFAULTS)
    encoded_df = attributes_df.join(region_codes_df, "region").select(
        "country", F.inline("per_metric")
    )
    return Lookup.measure(encoded_df, CODE_KEY)


def maintain_country_forecasts(
    raw_df: DataFrame,
    outputs: Outputs,
    region_codes: Lookup,
    models: Models,
    horizon: int = DEFAULT_HORIZON,
) -> DataStreamWriter:
    """Replace the forecasts of countries whose totals changed in each micro-batch."""
    totals_table = outputs.table("live_totals")
    forecasts_table = outputs.table("live_forecasts")

    def refresh_forecasts(changed_df: DataFrame, _: int) -> None:
        changed_countries = Lookup.of_keys(
            upsert(totals_table, changed_df, _COUNTRY_DAY_KEYS), ["country"]
        )
        histories_df = build_series_histories(
            changed_countries.join(totals_table.read(), "left_semi"), COUNTRY_GRAIN
        )
        forecasts_df = forecast(
            region_codes.join(get_latest_seeds(histories_df), "inner"), models, horizon
        )
        replace_by_key(
            forecasts_table,
            changed_countries,
            forecasts_df.select(*COUNTRY_FORECAST_COLUMNS),
        )

    totals_df = daily_totals(clean_keyed_reports(raw_df), PER_COUNTRY)
    return batch_writer(totals_df, outputs, "live_forecasts", refresh_forecasts)


def stream_country_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Update daily country totals from a stream of reports, including arbitrarily late ones."""
    outputs = Outputs(spark, out_dir)
    replay(
        Inputs(spark, data_dir).observations(),
        lambda raw_df: maintain_country_totals(raw_df, outputs),
        outputs.landing("country_totals"),
        batches,
    )
    return outputs.table("country_totals").read()


def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Refresh a country's forecast in ``live_forecasts`` whenever reports change its totals."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    models = load_models(inputs)
    region_codes = build_static_region_codes(
        load_reports(inputs), load_country_list(inputs)
    )
    replay(
        inputs.observations(),
        lambda raw_df: maintain_country_forecasts(
            raw_df, outputs, region_codes, models
        ),
        outputs.landing("live_forecasts"),
        batches,
    )
    return outputs.table("live_forecasts").read()
