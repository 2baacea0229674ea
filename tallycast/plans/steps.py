"""Pipeline steps shared by several jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.columns import FEATURE_COLUMNS, METRICS
from tallycast.operators.cleaning import clean_keyed_reports
from tallycast.operators.countries import deduplicate_countries, filter_listed_countries
from tallycast.operators.features import (
    build_encoded_histories,
    build_feature_rows,
    filter_trainable_rows,
)
from tallycast.operators.forecasting import COUNTRY_FORECAST_COLUMNS, forecast
from tallycast.operators.labels import (
    count_value_rows,
    build_country_codes,
    build_label_dictionaries,
)
from tallycast.operators.lookups import Lookup
from tallycast.operators.scoring import InputLayout, Models
from tallycast.operators.seeds import (
    select_country_seeds,
    features_to_seeds,
    get_latest_seeds,
)
from tallycast.operators.totals import MIXED_GRAIN, Grain, compute_positive_totals
from tallycast.operators.updates import (
    apply_updates,
    compute_feature_changes,
    merge_updates,
    quarantine_updates,
    build_initial_totals,
    deduplicate_updates,
)
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.registry import ModelRegistry
from tallycast.sources.scratch import stored
from tallycast.sources.table import Stamp, Table

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Later stages are not run."""


@contextmanager
def stage(outputs: Outputs, name: str) -> Iterator[None]:
    """Record a stage's status in the output folder, and wrap any error in ``StageFailed``."""
    log.info("stage %s started", name)
    try:
        yield
    except Exception as error:
        outputs.status().add({"stage": name, "success": False, "error": str(error)})
        raise StageFailed(f"stage {name!r} failed: {error}") from error
    outputs.status().add({"stage": name, "success": True})


def load_reports(inputs: Inputs) -> DataFrame:
    """Load the cleaned observations that have a country and a date."""
    return clean_keyed_reports(inputs.observations())


def load_country_list(inputs: Inputs) -> DataFrame:
    """Load the country list, deduplicated by name."""
    return deduplicate_countries(inputs.countries())


def load_histories(inputs: Inputs, grain: Grain = MIXED_GRAIN) -> DataFrame:
    """Load one row per series, with its history, country attributes and label codes."""
    return build_encoded_histories(
        load_reports(inputs), load_country_list(inputs), grain
    )


def load_training_rows(inputs: Inputs) -> DataFrame:
    """Load the feature rows used to train the pooled models."""
    return filter_trainable_rows(build_feature_rows(load_histories(inputs)))


def load_dictionaries(inputs: Inputs) -> DataFrame:
    """Load the label dictionaries for the outbreaks, countries and regions in the observations."""
    return build_report_dictionaries(
        load_reports(inputs), load_country_list(inputs), MIXED_GRAIN
    )


def build_report_dictionaries(
    reports: DataFrame, countries: DataFrame, grain: Grain, is_summed: bool = False
) -> DataFrame:
    """Build the label dictionaries for these reports without building their feature tables."""
    counts = count_value_rows(compute_positive_totals(reports, grain, is_summed))
    return build_label_dictionaries(build_country_codes(counts, countries).rows)


def load_models(inputs: Inputs) -> Models:
    """Load the saved models. Raises ``LookupError`` naming any metric without a model."""
    return Models(inputs.model_trees()).require(METRICS)


def write_features(
    table: Table, histories: DataFrame, stamp: Stamp = None
) -> DataFrame:
    """Overwrite the stored feature tables, including any extra columns from the country list."""
    features = build_feature_rows(histories)
    extra_columns = (name for name in features.columns if name not in FEATURE_COLUMNS)
    return table.replace(features.select(*FEATURE_COLUMNS, *extra_columns), stamp)


def build_features_stamp(inputs: Inputs, revision: int = 0) -> dict:
    """Build the feature tables' stamp from the input fingerprint and last merged ``revision``."""
    return {
        "inputs": inputs.fingerprint("observations", "countries"),
        "revision": revision,
    }


def open_totals(inputs: Inputs, outputs: Outputs) -> Table:
    """Return the daily totals table, rebuilding it if the observations have changed.

    Previously merged updates are reapplied on top of the rebuilt totals.
    """
    totals = outputs.daily_totals()
    fingerprint = inputs.fingerprint("observations")
    stamp = totals.stamp() or {}
    if stamp.get("inputs") != fingerprint:
        df = build_initial_totals(load_reports(inputs))
        revision = 0
        if totals.exists():
            revision = stamp.get("revision", 0) + 1
            merged_updates = totals.read().filter(F.isnotnull("update_id"))
            df = apply_updates(
                df,
                deduplicate_updates(
                    merged_updates.withColumn("revision", F.lit(revision))
                ),
            )
        totals.replace(df, {"inputs": fingerprint, "revision": revision})
    return totals


def load_updated_totals(inputs: Inputs, outputs: Outputs | None = None) -> DataFrame:
    """Return the daily totals with the updates applied, without persisting the updates.

    Starts from the stored totals if they exist, and from the observations otherwise.
    """
    if outputs is not None and outputs.daily_totals().exists():
        totals = open_totals(inputs, outputs).read()
    else:
        totals = build_initial_totals(load_reports(inputs))
    return apply_updates(
        totals, deduplicate_updates(clean_keyed_reports(inputs.updates()))
    )


def merge_update_feed(raw_updates: DataFrame, outputs: Outputs) -> Lookup:
    """Upsert updates into the stored totals, quarantine invalid ones, return the latest per key."""
    latest_updates = deduplicate_updates(clean_keyed_reports(raw_updates))
    quarantine_updates(outputs.table("unkeyed_updates"), raw_updates)
    merge_updates(outputs.daily_totals(), latest_updates)
    return latest_updates


def open_features(inputs: Inputs, outputs: Outputs) -> Table:
    """Return the stored feature tables, refreshed to reflect the inputs and all merged updates.

    The tables are fully rebuilt if the input files have changed, and updated incrementally if they
    are only behind the revision of the stored totals.
    """
    features = outputs.features()
    totals = open_totals(inputs, outputs) if outputs.daily_totals().exists() else None
    revision = totals.stamp()["revision"] if totals else 0
    current_stamp = features.stamp()
    target_stamp = build_features_stamp(inputs, revision)
    if current_stamp == target_stamp:
        return features
    source_df = totals.read() if totals else load_reports(inputs)
    countries = load_country_list(inputs)
    same_inputs = (
        isinstance(current_stamp, dict)
        and current_stamp["inputs"] == target_stamp["inputs"]
    )
    if same_inputs and current_stamp["revision"] < target_stamp["revision"]:
        changed_df = stored(
            source_df.filter(F.col("revision") > current_stamp["revision"])
        )
        compute_feature_changes(
            features.read(), source_df, changed_df, countries, MIXED_GRAIN
        ).apply(features, target_stamp)
    else:
        histories = build_encoded_histories(
            source_df, countries, MIXED_GRAIN, is_summed=totals is not None
        )
        write_features(features, histories, target_stamp)
    return features


def open_model_registry(
    inputs: Inputs, outputs: Outputs, name: str = "models"
) -> ModelRegistry:
    """Return a model registry, registering and promoting the saved models if it is empty."""
    registry = outputs.models(name)
    if not registry.current():
        release = registry.save(
            inputs.model_trees(), labels=_load_initial_dictionaries(inputs, outputs)
        )
        registry.promote(release, METRICS)
    return registry


def _load_initial_dictionaries(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Like :func:`load_dictionaries`, but reuse the stored totals if current and at revision 0."""
    totals = outputs.daily_totals()
    stamp = totals.stamp()
    if not stamp or stamp != {
        "inputs": inputs.fingerprint("observations"),
        "revision": 0,
    }:
        return load_dictionaries(inputs)
    countries = load_country_list(inputs)
    return build_report_dictionaries(
        totals.read(), countries, MIXED_GRAIN, is_summed=True
    )


def build_published_forecast(
    seeds: DataFrame, countries: DataFrame, models: Models, horizon: int
) -> DataFrame:
    """Build the published forecast from each country's last province, using the shifted layout."""
    forecast_df = forecast(
        select_country_seeds(seeds, countries), models, horizon, InputLayout.SHIFTED
    )
    return forecast_df.select(*COUNTRY_FORECAST_COLUMNS)


def forecast_stored_features(
    features: Table, countries: DataFrame, models: Models, horizon: int
) -> DataFrame:
    """Build the published forecast from the stored feature tables."""
    seeds = features_to_seeds(features.read().filter("is_latest"))
    return build_published_forecast(seeds, countries, models, horizon)


def build_country_total_forecast(
    histories: DataFrame, countries: DataFrame, models: Models, horizon: int
) -> DataFrame:
    """Forecast each listed country's total, with the model inputs in training order."""
    seeds = filter_listed_countries(get_latest_seeds(histories), countries)
    return forecast(seeds, models, horizon).select(*COUNTRY_FORECAST_COLUMNS)
