"""Tests for publishing the JSON forecast from saved models or a release, including failures."""

import json
from pathlib import Path

import pytest

from tallycast import cli
from tallycast.plans import publishing, runs
from tallycast.plans.steps import StageFailed, load_country_list
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tests.compare import rows_of
from tests.samples import WORKED_EXAMPLE, at, day, make_country_rows, reports

HISTORY = reports(
    *(
        (f"1/{n}/20", "a", name, n, n, n)
        for name in ("US", "China")
        for n in range(1, 32)
    )
)


def read_lines(outputs: Outputs, table_name: str) -> list[str]:
    [table_dir] = outputs.table(table_name).paths()
    return [
        line
        for part in Path(table_dir).glob("part-*")
        for line in part.read_text().split("\n")
    ]


def read_json(outputs: Outputs) -> dict:
    return json.loads("".join(read_lines(outputs, "report_document")))


def test_json_lines_and_document_match_returned_reports(spark, data_dir, out_dir):
    publishing.export_forecast_report(spark, data_dir, out_dir, horizon=5)
    reports_df = publishing.export_forecast_report(spark, data_dir, out_dir, horizon=2)
    expected = {row.country: json.loads(row.report) for row in reports_df.collect()}
    assert {} in expected.values()
    assert list(expected['a "b", c']["Deaths"]) == [
        "2020-12-28 00:00:00",
        "2020-12-29 00:00:00",
    ]

    outputs = Outputs(spark, out_dir)
    records = [json.loads(line) for line in read_lines(outputs, "report") if line]
    assert len(records) == len(expected)
    assert {record["country"]: record["report"] for record in records} == expected
    document = read_json(outputs)
    assert document == expected | {"success": True}
    reloaded_df = publishing.read_document(
        outputs, load_country_list(Inputs(spark, data_dir))
    )
    assert rows_of(reloaded_df) == [
        (*row, True, None) for row in rows_of(reports_df, "country", "report")
    ]


def test_country_named_success_writes_record_but_fails_run(spark, tables, out_dir):
    input_dir = tables(countries=make_country_rows(("success", "ASIA")))
    outputs = Outputs(spark, out_dir)
    publishing.export_forecast_report(spark, tables(), out_dir)
    assert (
        cli.main(
            ["run", "export_forecast_report", "--data", input_dir, "--out", out_dir]
        )
        == 1
    )
    record = json.loads("".join(read_lines(outputs, "report")))
    assert record == {"country": "success", "report": {}}
    document = read_json(outputs)
    assert list(document) == ["success", "error"] and document["success"] is False
    assert outputs.status().latest()["success"] is False


def test_missing_model_publishes_only_preceding_metrics(spark, tables, out_dir):
    trees = [tree for tree in WORKED_EXAMPLE["model_trees"] if tree[0] != "deaths"]
    with pytest.raises(StageFailed, match="deaths"):
        publishing.export_forecast_report(
            spark, tables(model_trees=trees), out_dir, horizon=1
        )
    document = read_json(Outputs(spark, out_dir))
    assert document["China"] == {"Confirmed": {"2020-01-30 00:00:00": 31}}
    assert (document["success"], document["error"]) == (False, "no model for deaths")


def test_forecast_without_release_fails_with_metric_name(spark, worked_dir, out_dir):
    with pytest.raises(StageFailed, match="confirmed"):
        publishing.forecast_current_release(spark, worked_dir, out_dir)
    assert read_json(Outputs(spark, out_dir))["success"] is False
