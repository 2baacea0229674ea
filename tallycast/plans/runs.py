"""End-to-end pipelines, from raw files to a stored forecast."""

import hashlib
import itertools
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import METRICS
from tallycast.operators.boosting import FULL_FIT, Boosting
from tallycast.operators.cleaning import (
    COUNTRY_ALIASES,
    clean_keyed_reports,
    unreadable_reports,
)
from tallycast.operators.countries import deduplicate_countries
from tallycast.operators.features import build_encoded_histories
from tallycast.operators.forecasting import (
    COUNTRY_FORECAST_COLUMNS,
    DEFAULT_HORIZON,
    validate_horizon,
)
from tallycast.operators.labels import with_stored_codes
from tallycast.operators.scoring import Models
from tallycast.operators.seeds import features_to_seeds
from tallycast.operators.totals import MIXED_GRAIN, Grain
from tallycast.plans.ingest import ingest_deliveries
from tallycast.plans.publishing import (
    publishing_failure,
    read_published_forecasts,
    write_report,
)
from tallycast.plans.steps import (
    forecast_stored_features,
    load_country_list,
    load_models,
    build_published_forecast,
    stage,
    write_features,
)
from tallycast.plans.training import train_and_publish
from tallycast.sources.csv_files import (
    read_countries_csv,
    read_reports_csv,
    write_countries_csv,
    write_reports_csv,
)
from tallycast.sources.formats import LOSSLESS_CSV, PLAIN_CSV, FileFormat
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import materialize
from tallycast.sources.table import Table

RERUN_HORIZON = 30


def run_from_csv(
    spark: SparkSession,
    reports_csv: str,
    countries_csv: str,
    out_dir: str,
    horizon: int = DEFAULT_HORIZON,
    boosting: Boosting = FULL_FIT,
    csv_format: FileFormat = PLAIN_CSV,
) -> DataFrame:
    """Build feature tables, three models and a JSON forecast from raw report and country CSVs.

    Each stage reads the stored output of the previous one. A failed stage raises
    ``StageFailed`` and aborts the run, and the error is written to the JSON report. The
    forecast always uses the model release trained by this run.
    """
    validate_horizon(horizon)
    outputs = Outputs(spark, out_dir)
    with publishing_failure(outputs):
        with stage(outputs, "read"):
            raw_reports = read_reports_csv(spark, reports_csv, csv_format)
            countries = deduplicate_countries(
                read_countries_csv(spark, countries_csv, csv_format)
            )
            outputs.table("unreadable_reports").replace(unreadable_reports(raw_reports))
        with stage(outputs, "features"):
            histories = build_encoded_histories(
                clean_keyed_reports(raw_reports), countries, MIXED_GRAIN
            )
            features = write_features(outputs.features(), histories)
        release = train_and_publish(features, outputs, boosting)
        with stage(outputs, "forecast"):
            models = Models(outputs.models().read_release(release)).require(METRICS)
            forecast_df = forecast_stored_features(
                outputs.features(), countries, models, horizon
            )
            forecasts = outputs.forecasts().replace(forecast_df)
        with stage(outputs, "report"):
            write_report(forecasts, countries, outputs)
    return forecasts


def forecast_from_folder(
    spark: SparkSession,
    countries_csv: str,
    out_dir: str,
    horizon: int = DEFAULT_HORIZON,
    csv_format: FileFormat = PLAIN_CSV,
) -> DataFrame:
    """Rerun the forecast from the features and models :func:`run_from_csv` wrote to ``out_dir``.

    Only the forecast table and the JSON report are overwritten. Regions use the label codes that
    the models were trained with, even if a later run wrote new features and then failed to train.

    Raises ``StageFailed`` naming the first metric whose features or model are missing. The
    JSON report then contains that error and the forecasts for the preceding metrics.
    """
    validate_horizon(horizon)
    outputs = Outputs(spark, out_dir)
    with publishing_failure(outputs):
        with stage(outputs, "read"):
            countries = deduplicate_countries(
                read_countries_csv(spark, countries_csv, csv_format)
            )
            releases, error = _find_complete_releases(outputs)
            if not releases:
                raise LookupError(error)
            models = Models(outputs.models().read_releases(releases))
            labels = outputs.models().read_releases(releases, "labels")
        with stage(outputs, "forecast"):
            latest_features = (
                outputs.features().read(releases).filter("is_latest").drop("region_enc")
            )
            seeds = features_to_seeds(with_stored_codes(latest_features, labels))
            forecast_df = build_published_forecast(seeds, countries, models, horizon)
            forecasts = outputs.forecasts().replace(forecast_df)
        with stage(outputs, "report"):
            write_report(forecasts, countries, outputs, error)
    return forecasts


def run_forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    boosting: Boosting = FULL_FIT,
) -> DataFrame:
    """Export the observations and countries to CSV, then run the full pipeline on those files."""
    validate_horizon(horizon)
    outputs = Outputs(spark, out_dir)
    csv_paths = _export_inputs(Inputs(spark, data_dir), outputs)
    return run_from_csv(
        spark, *csv_paths, outputs.folder.path, horizon, boosting, LOSSLESS_CSV
    )


def forecast_from_run_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = RERUN_HORIZON,
    boosting: Boosting = FULL_FIT,
) -> DataFrame:
    """Run the full pipeline from CSV, then forecast another horizon from its output folder alone.

    Returns the daily rows of ``run`` 1 and 2, with ``forecast`` taken from each run's JSON report.
    """
    validate_horizon(horizon)
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    (reports_csv, countries_csv), run_dir = (
        _export_inputs(inputs, outputs),
        outputs.folder.path,
    )

    def join_published_forecast(run_number: int, df: DataFrame) -> DataFrame:
        published = read_published_forecasts(outputs, load_country_list(inputs))
        df = df.drop("forecast").join(published, ["metric", "country", "date"], "left")
        return materialize(
            df.select(F.lit(run_number).alias("run"), *COUNTRY_FORECAST_COLUMNS)
        )

    forecasts = run_from_csv(
        spark,
        reports_csv,
        countries_csv,
        run_dir,
        DEFAULT_HORIZON,
        boosting,
        LOSSLESS_CSV,
    )
    first_run_df = join_published_forecast(1, forecasts)
    forecasts = forecast_from_folder(
        spark, countries_csv, run_dir, horizon, LOSSLESS_CSV
    )
    return first_run_df.union(join_published_forecast(2, forecasts))


def run_delivery_stages(
    inputs: Inputs,
    outputs: Outputs,
    horizon: int = DEFAULT_HORIZON,
    grain: Grain = MIXED_GRAIN,
) -> Iterator[tuple[str, bool]]:
    """Run the stages from delivered files to a stored forecast, yielding ``(name, did_run)``.

    Each stage stamps its table with a hash of its input files and settings. The stamp is committed
    with the rows, so a stage is skipped if and only if it already completed on the same input.
    """
    validate_horizon(horizon)
    records = outputs.table("records")
    features = outputs.features()
    forecasts = outputs.forecasts()
    countries = load_country_list(inputs)

    def ingest_records(stamp: str) -> None:
        ingest_deliveries(inputs.deliveries(), outputs, stamp)

    def build_features(stamp: str) -> None:
        raw_reports = records.read()
        outputs.table("unreadable_reports").replace(unreadable_reports(raw_reports))
        write_features(
            features,
            build_encoded_histories(clean_keyed_reports(raw_reports), countries, grain),
            stamp,
        )

    def build_forecast(stamp: str) -> None:
        forecast_df = forecast_stored_features(
            features, countries, load_models(inputs), horizon
        )
        forecasts.replace(forecast_df, stamp)

    def run_if_stale(
        name: str, table: Table, build: Callable, *dependencies: object
    ) -> tuple[str, bool]:
        stamp = hashlib.sha256(repr(dependencies).encode()).hexdigest()
        is_stale = table.stamp() != stamp
        if is_stale:
            with stage(outputs, name):
                build(stamp)
        return name, is_stale

    yield run_if_stale(
        "records", records, ingest_records, inputs.fingerprint("observation_files")
    )
    countries_fingerprint = inputs.fingerprint("countries")
    settings = (grain, COUNTRY_ALIASES)
    yield run_if_stale(
        "features",
        features,
        build_features,
        records.stamp(),
        countries_fingerprint,
        settings,
    )
    models_fingerprint = inputs.fingerprint("model_trees")
    yield run_if_stale(
        "forecast",
        forecasts,
        build_forecast,
        features.stamp(),
        models_fingerprint,
        horizon,
    )


def resume_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    stop_after: int = 2,
) -> DataFrame:
    """Run the staged pipeline on delivered files, interrupt it, and resume it to completion.

    The first attempt stops after ``stop_after`` stages, by default once the features are written.
    The second recovers its progress from the output folder alone, as it would after a crash.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    list(itertools.islice(run_delivery_stages(inputs, outputs, horizon), stop_after))
    list(run_delivery_stages(inputs, outputs, horizon))
    return outputs.forecasts().read()


def _export_inputs(inputs: Inputs, outputs: Outputs) -> tuple[str, str]:
    reports_csv = outputs.new_export("daily reports.csv")
    countries_csv = outputs.new_export("country list.csv")
    write_reports_csv(inputs.observations(), reports_csv)
    write_countries_csv(inputs.countries(), countries_csv)
    return reports_csv, countries_csv


def _find_complete_releases(outputs: Outputs) -> tuple[dict[str, str], str | None]:
    """Return the current release per metric and an error message, or ``None`` if all are complete.

    Stops at the first metric whose features or model are missing.
    """
    registry, releases = outputs.models(), {}
    current_releases = registry.current()
    for metric in METRICS:
        if not _has_rows(outputs.features().read, [metric]):
            return releases, f"no stored features for {metric}"
        if not (
            metric in current_releases
            and _has_rows(registry.read_releases, {metric: current_releases[metric]})
        ):
            return releases, f"no model for {metric}"
        releases[metric] = current_releases[metric]
    return releases, None


def _has_rows(read_fn: Callable[..., DataFrame], partitions: object) -> bool:
    try:
        return not read_fn(partitions).isEmpty()
    except (FileNotFoundError, AnalysisException):
        return False
