"""Jobs that refresh stored results after late-arriving reports and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import FEATURE_COLUMNS
from tallycast.operators.features import build_encoded_histories
from tallycast.operators.forecasting import DEFAULT_HORIZON, diff_forecasts
from tallycast.operators.labels import (
    diff_label_codes,
    count_value_rows,
    build_country_codes,
    build_label_dictionaries,
)
from tallycast.operators.lookups import Lookup
from tallycast.operators.seeds import get_latest_seeds
from tallycast.operators.totals import MIXED_GRAIN, compute_positive_totals
from tallycast.operators.updates import TOTALS_COLUMNS, replace_by_key
from tallycast.plans.steps import (
    load_country_list,
    load_models,
    load_reports,
    merge_update_feed,
    open_features,
    open_totals,
    build_published_forecast,
    load_updated_totals,
)
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize


def upsert_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new days, late reports and corrections into the stored ``daily_totals``.

    The latest update for each place and date overwrites its counts. Updates without a valid
    country or date are quarantined in ``unkeyed_updates``. The merge is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    totals = open_totals(inputs, outputs)
    merge_update_feed(inputs.updates(), outputs)
    return totals.read().select(*TOTALS_COLUMNS)


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored feature tables, including affected downstream lags and label codes."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    open_totals(inputs, outputs)
    if not outputs.features().exists():
        open_features(inputs, outputs)
    merge_update_feed(inputs.updates(), outputs)
    return open_features(inputs, outputs).read().select(*FEATURE_COLUMNS)


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Refresh the published ``forecasts`` after updates and return a diff of old and new values."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    models = load_models(inputs)
    countries = load_country_list(inputs)
    table = outputs.forecasts()

    def build_forecast(df: DataFrame) -> DataFrame:
        seeds = get_latest_seeds(build_encoded_histories(df, countries, MIXED_GRAIN))
        return build_published_forecast(seeds, countries, models, horizon)

    old_df = (
        table.read()
        if table.exists()
        else table.replace(build_forecast(load_reports(inputs)))
    )
    old_df = materialize(old_df)
    new_df = materialize(build_forecast(load_updated_totals(inputs, outputs)))
    changed_keys = Lookup.of_keys(
        old_df.exceptAll(new_df).union(new_df.exceptAll(old_df)), ["metric", "country"]
    )
    replace_by_key(table, changed_keys, changed_keys.join(new_df, "left_semi"))
    # Compact the table because external tools read the published files directly.
    table.compact()
    return diff_forecasts(old_df, table.read())


def label_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect label codes that the updates renumber, which saved models would misinterpret."""
    inputs = Inputs(spark, data_dir)
    countries = load_country_list(inputs)

    def build_dictionaries(df: DataFrame) -> DataFrame:
        codes = build_country_codes(
            count_value_rows(compute_positive_totals(df, MIXED_GRAIN)), countries
        )
        return build_label_dictionaries(codes.rows).filter(F.col("field") != "outbreak")

    before_df = load_reports(inputs)
    after_df = load_updated_totals(inputs)
    return diff_label_codes(build_dictionaries(before_df), build_dictionaries(after_df))
