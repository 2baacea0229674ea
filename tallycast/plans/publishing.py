"""Jobs that publish the country forecast as JSON and report failures to downstream consumers."""

import functools
import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import METRICS
from tallycast.operators.boosting import FULL_FIT, Boosting
from tallycast.operators.concurrency import union_all
from tallycast.operators.features import build_feature_rows, filter_trainable_rows
from tallycast.operators.forecasting import (
    DEFAULT_HORIZON,
    validate_horizon,
    compare_layouts,
)
from tallycast.operators.labels import extract_history_dictionaries, with_stored_codes
from tallycast.operators.reports import (
    STATUS_KEY,
    build_document_lines,
    build_failure_lines,
    flatten_reports,
    nest_forecasts,
    parse_document,
)
from tallycast.operators.scoring import Models
from tallycast.operators.seeds import select_country_seeds, features_to_seeds
from tallycast.operators.training import train_per_metric
from tallycast.plans.steps import (
    StageFailed,
    load_country_list,
    load_histories,
    merge_update_feed,
    open_features,
    open_totals,
    build_published_forecast,
    stage,
)
from tallycast.sources.formats import JSON_LINES, TEXT
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize
from tallycast.sources.table import Table

RELEASE_COLUMNS = (
    *("metric", "country", "step", "date"),
    *("region_enc", "last_value", "shifted_raw", "aligned_raw", "forecast"),
)


class _ReportedFailure(RuntimeError):
    """A failure that is already recorded in the current report document."""


@contextmanager
def publishing_failure(outputs: Outputs) -> Iterator[None]:
    """On stage failure, overwrite the previous run's document with the error and re-raise."""
    try:
        yield
    except StageFailed as exc:
        if not isinstance(exc.__cause__, _ReportedFailure):
            _document_table(outputs).replace(
                build_failure_lines(outputs.folder.spark, str(exc))
            )
        raise


def write_report(
    forecasts: DataFrame,
    countries: DataFrame,
    outputs: Outputs,
    error: str | None = None,
) -> DataFrame:
    """Write ``report`` (one JSON record per country) and ``report_document``; return the records.

    If ``error`` is given, it is written to the document with the partial forecasts, then raised.
    A country name that collides with the status key also raises, but only after the records are
    written.
    """
    report_table = outputs.table("report", file_format=JSON_LINES)
    reports = report_table.replace(nest_forecasts(forecasts, countries))
    if error is None and not reports.filter(F.col("country") == STATUS_KEY).isEmpty():
        raise ValueError(
            f"a country named {STATUS_KEY!r} would collide with the status key"
        )
    _document_table(outputs).replace(build_document_lines(reports, error))
    if error is not None:
        raise _ReportedFailure(error)
    return reports


def read_document(outputs: Outputs, countries: DataFrame) -> DataFrame:
    """Parse the current document into ``report``, ``success`` and ``error`` per listed country."""
    return parse_document(_document_table(outputs).read(), countries)


def read_published_forecasts(outputs: Outputs, countries: DataFrame) -> DataFrame:
    """Flatten the current document into one ``forecast`` per metric, listed country and date."""
    return flatten_reports(read_document(outputs, countries))


def publish_forecast(
    inputs: Inputs, outputs: Outputs, horizon: int, trees: DataFrame | None = None
) -> DataFrame:
    """Publish a forecast using ``trees`` (default: the saved models) and return the records."""
    validate_horizon(horizon)
    with publishing_failure(outputs):
        with stage(outputs, "read"):
            models = Models(inputs.model_trees() if trees is None else trees)
            countries = load_country_list(inputs)
        with stage(outputs, "features"):
            seeds = features_to_seeds(
                open_features(inputs, outputs).read().filter("is_latest")
            )
        with stage(outputs, "report"):
            seeds, error = _filter_seeds_before_missing_model(seeds, models)
            forecasts = build_published_forecast(seeds, countries, models, horizon)
            return write_report(forecasts, countries, outputs, error)


def export_forecast_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Publish the country forecast as nested JSON, with counts keyed by country, metric and date.

    Every run overwrites the document. A failed run raises ``StageFailed`` and writes a
    document with ``"success": false``, the error, and the metrics completed before the failure.
    """
    return publish_forecast(
        Inputs(spark, data_dir), Outputs(spark, out_dir), horizon
    ).select(
        "country",
        F.size("report").alias("n_metrics"),
        F.to_json("report").alias("report"),
    )


def forecast_current_release(
    spark: SparkSession, data_dir: str, out_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Publish a forecast using the current model releases in ``out_dir``, without retraining.

    The stored features are refreshed first. Regions use each release's training-time label
    encoding, with -1 for unseen regions, so a new region does not change existing codes.
    """
    validate_horizon(horizon)
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    with publishing_failure(outputs):
        with stage(outputs, "read"):
            current_releases = outputs.models().current()
            if not current_releases:
                raise LookupError(f"no model for {METRICS[0]}")
            read_artifact = functools.partial(
                outputs.models().read_releases, current_releases
            )
            models = Models(read_artifact("trees"))
            labels = read_artifact("labels")
            countries = load_country_list(inputs)
        with stage(outputs, "features"):
            latest_features = (
                open_features(inputs, outputs)
                .read()
                .filter("is_latest")
                .drop("region_enc")
            )
        with stage(outputs, "forecast"):
            seeds = select_country_seeds(
                features_to_seeds(with_stored_codes(latest_features, labels)), countries
            )
            seeds, error = _filter_seeds_before_missing_model(seeds, models)
            forecasts = compare_layouts(seeds, models, horizon).withColumn(
                "last_value", F.col("lag_1")
            )
            forecasts = outputs.table("release_forecasts").replace(
                forecasts.select(*RELEASE_COLUMNS)
            )
        with stage(outputs, "report"):
            write_report(forecasts, countries, outputs, error)
    return forecasts


def forecast_from_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    boosting: Boosting = FULL_FIT,
) -> DataFrame:
    """Forecast the updated data with the saved models, then with newly trained models.

    Both releases use the label encodings of the pre-update history. Each is promoted in turn, and
    :func:`forecast_current_release` runs after each promotion.
    """
    validate_horizon(horizon)
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    registry = outputs.models()
    with publishing_failure(outputs):
        with stage(outputs, "train"):
            histories = load_histories(inputs)
            labels = extract_history_dictionaries(histories)
            saved_release = registry.save(inputs.model_trees(), labels=labels)
            trained_models = train_per_metric(
                filter_trainable_rows(build_feature_rows(histories)), boosting
            )
            releases = (saved_release, trained_models.save(registry, labels))
        with stage(outputs, "merge"):
            open_totals(inputs, outputs)
            merge_update_feed(inputs.updates(), outputs)
    release_forecasts = []
    for release_number, release in enumerate(releases, 1):
        registry.promote(release, METRICS)
        forecasts = forecast_current_release(
            spark, data_dir, outputs.folder.path, horizon
        )
        release_forecasts.append(
            materialize(forecasts.select(F.lit(release_number).alias("release"), "*"))
        )
    return union_all(release_forecasts)


def _filter_seeds_before_missing_model(
    seeds: DataFrame, models: Models
) -> tuple[DataFrame, str | None]:
    """Return the seeds for metrics before the first missing model, and an error message or None."""
    covered_metrics = list(
        itertools.takewhile(lambda metric: metric in models.names, METRICS)
    )
    error = (
        f"no model for {METRICS[len(covered_metrics)]}"
        if len(covered_metrics) < len(METRICS)
        else None
    )
    return seeds.filter(F.col("metric").isin(covered_metrics)), error


def _document_table(outputs: Outputs) -> Table:
    return outputs.table("report_document", file_format=TEXT)
