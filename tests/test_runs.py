"""Tests for end-to-end runs, restarts and the CLI."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallycast import cli
from tallycast.operators.scoring import Models
from tallycast.operators.totals import COUNTRY_GRAIN
from tallycast.plans import runs
from tallycast.plans.features_sql import (
    BUILD_FEATURES_SQL,
    SUM_BY_COUNTRY_SQL,
    TRAINING_ROWS_SQL,
)
from tallycast.plans.forecasts_sql import FORECAST_COUNTRIES_SQL, FORECAST_SEEDS_SQL
from tallycast.plans.runs_sql import DELIVERY_FORECAST_SQL
from tallycast.plans.steps import (
    StageFailed,
    forecast_stored_features,
    load_country_list,
    open_features,
    open_model_registry,
)
from tallycast.sources.inputs import Inputs
from tallycast.sources.journal import Journal
from tallycast.sources.outputs import Outputs
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.samples import HEADER, make_arrow_table, files, make_country_rows, reports

DELIVERY_FILES = files(
    f"{HEADER}\n1/1/21,,US,1,2,3\n1/2/21,,US,5,2,3\n1/2/21,a,China,7,0,0"
)


def test_end_to_end_run_stores_features_models_and_report(spark, data_dir, out_dir):
    forecasts = runs.run_forecast_end_to_end(spark, data_dir, out_dir).toArrow()
    keys = ["metric", "country", "step", "date"]
    assert_same_rows(
        forecasts.select(keys), run_sql(FORECAST_COUNTRIES_SQL, data_dir).select(keys)
    )

    outputs = Outputs(spark, out_dir)
    features = run_sql(BUILD_FEATURES_SQL, data_dir)
    assert_same_rows(outputs.features().read().select(*features.column_names), features)
    assert outputs.table("unreadable_reports").read().count() > 0
    countries = load_country_list(Inputs(spark, data_dir))
    models = Models(outputs.models().read_current())
    assert_same_rows(
        forecast_stored_features(outputs.features(), countries, models, 14), forecasts
    )

    [document_path] = Path(outputs.table("report_document").paths()[0]).glob("part-*")
    report = json.loads(document_path.read_text())
    for row in forecasts.to_pylist():
        counts = report[row["country"]][row["metric"].capitalize()]
        assert counts[f"{row['date']} 00:00:00"] == row["forecast"]

    means = (
        run_sql(TRAINING_ROWS_SQL, data_dir).to_pandas().groupby("metric").value.mean()
    )
    seeds = run_sql(FORECAST_SEEDS_SQL, data_dir).to_pandas()
    for metric, group in (
        forecasts.to_pandas().query("step == 1").merge(seeds).groupby("metric")
    ):
        assert (group.raw - group.lag_1).abs().mean() < (
            means[metric] - group.lag_1
        ).abs().mean()


def test_failed_training_does_not_fall_back_to_stale_models(spark, tables, out_dir):
    input_dir = tables(observations=[])
    outputs = Outputs(spark, out_dir)
    stale_releases = open_model_registry(Inputs(spark, input_dir), outputs).current()
    with pytest.raises(StageFailed, match="train"):
        runs.run_forecast_end_to_end(spark, input_dir, out_dir)
    assert outputs.status().latest()["stage"] == "train"
    assert outputs.models().current() == stale_releases
    assert not outputs.forecasts().exists()
    [document_path] = Path(outputs.table("report_document").paths()[0]).glob("part-*")
    assert json.loads(document_path.read_text())["success"] is False


def test_negative_horizon_is_rejected_before_writing_output(spark, worked_dir, out_dir):
    with pytest.raises(ValueError, match="negative"):
        runs.run_forecast_end_to_end(spark, worked_dir, out_dir, horizon=-1)
    assert not Path(out_dir).exists()


def test_longer_horizon_matches_first_run_on_overlapping_days(spark, tables):
    history = [
        (f"1/{n}/20", "a", name, n * n, n, n)
        for n in range(1, 32)
        for name in ("US", "UK")
    ]
    forecasts_df = runs.forecast_from_run_folder(
        spark, tables(observations=reports(*history))
    )
    first_df, second_df = (
        forecasts_df.where(f"run = {run_number}").drop("run") for run_number in (1, 2)
    )
    assert (first_df.count(), second_df.count()) == (3 * 14, 3 * 30)
    assert rows_of(second_df.where("step <= 14")) == rows_of(first_df)
    assert all(
        forecast == math.ceil(raw)
        for raw, forecast in rows_of(forecasts_df, "raw", "forecast")
    )


def test_reforecast_command_uses_stored_artifacts_and_reports_missing_ones(
    spark, worked_dir, tmp_path, out_dir, outputs, capsys
):
    features = open_features(Inputs(spark, worked_dir), outputs)
    (tmp_path / "list.csv").write_text("Region,Country\nASIA,China \n")
    command = [
        "reforecast",
        "--countries",
        str(tmp_path / "list.csv"),
        "--out",
        out_dir,
    ]

    def read_report() -> dict:
        [document_path] = Path(outputs.table("report_document").paths()[0]).glob(
            "part-*"
        )
        return json.loads(document_path.read_text())

    def get_file_mtimes() -> dict[Path, int]:
        paths = (
            path
            for name in ("features", "models")
            for path in Path(out_dir, name).rglob("*")
        )
        return {path: path.stat().st_mtime_ns for path in paths}

    assert cli.main(command) == 1 and "no model for confirmed" in read_report()["error"]

    open_model_registry(Inputs(spark, worked_dir), outputs)
    mtimes_before = get_file_mtimes()
    assert cli.main([*command, "--days", "3"]) == 0
    assert (
        capsys.readouterr().out.splitlines() == outputs.table("report_document").paths()
    )
    assert [len(forecasts) for forecasts in read_report()["China"].values()] == [
        3,
        3,
        3,
    ]
    assert (
        list(read_report()) == ["China", "success"]
        and get_file_mtimes() == mtimes_before
    )

    features.replace(features.read(["confirmed", "recovered"]))
    assert cli.main(command) == 1
    assert read_report()["error"] == "no stored features for deaths"
    assert list(read_report()["China"]) == ["Confirmed"]
    with pytest.raises(ValueError, match="negative"):
        runs.forecast_from_folder(spark, command[2], out_dir, -1)


def run_pending_stages(inputs: Inputs, outputs: Outputs, **settings) -> list[str]:
    stages = runs.run_delivery_stages(inputs, outputs, **settings)
    return [name for name, executed in stages if executed]


def test_restart_reruns_only_unfinished_stage(spark, tables, out_dir, monkeypatch):
    inputs = Inputs(spark, tables(observation_files=DELIVERY_FILES))
    outputs = Outputs(spark, out_dir)
    stages = runs.run_delivery_stages(inputs, outputs)
    assert [next(stages), next(stages)] == [("records", True), ("features", True)]

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Journal, "add", simulate_crash)
        next(stages)
    assert outputs.forecasts().unused_paths() and not outputs.forecasts().exists()

    assert run_pending_stages(inputs, outputs) == ["forecast"]
    assert run_pending_stages(inputs, outputs) == []
    assert_same_rows(
        outputs.forecasts().read(), run_sql(DELIVERY_FORECAST_SQL, inputs.data_dir)
    )


def test_stage_reruns_when_input_or_settings_change(spark, tables, out_dir):
    inputs = Inputs(spark, tables(observation_files=DELIVERY_FILES))
    outputs = Outputs(spark, out_dir)

    def overwrite_input(name: str, rows: list[tuple]) -> None:
        pq.write_table(
            make_arrow_table(name, rows), Path(inputs.data_dir, f"{name}.parquet")
        )

    run_pending_stages(inputs, outputs, horizon=2, grain=COUNTRY_GRAIN)
    assert run_pending_stages(inputs, outputs, grain=COUNTRY_GRAIN) == ["forecast"]
    assert run_pending_stages(inputs, outputs) == ["features", "forecast"]
    overwrite_input("countries", make_country_rows(("China", "EAST")))
    assert run_pending_stages(inputs, outputs) == ["features", "forecast"]
    overwrite_input(
        "observation_files",
        DELIVERY_FILES + files(f"{HEADER}\n1/9/21,a,China,1,1,1", first_id=2),
    )
    assert run_pending_stages(inputs, outputs) == ["records", "features", "forecast"]
    assert_same_rows(
        outputs.forecasts().read(), run_sql(DELIVERY_FORECAST_SQL, inputs.data_dir)
    )


def test_cli_runs_job_and_prints_output_paths(spark, worked_dir, out_dir, capsys):
    assert (
        cli.main(["run", "sum_by_country", "--data", worked_dir, "--out", out_dir]) == 0
    )
    result_df = spark.read.parquet(*capsys.readouterr().out.splitlines())
    assert_same_rows(result_df, run_sql(SUM_BY_COUNTRY_SQL, worked_dir))


def test_cli_reports_failures_in_exit_status(spark, tmp_path, out_dir):
    missing_path = str(tmp_path / "missing.csv")
    command = [
        "forecast",
        "--reports",
        missing_path,
        "--countries",
        missing_path,
        "--out",
        out_dir,
    ]
    assert cli.main(command) == 1
    assert Outputs(spark, out_dir).status().latest()["stage"] == "read"
    with pytest.raises(SystemExit):
        cli.main([*command, "--days", "-3"])


def test_readme_documents_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
