"""Tests for recursive forecasting, early stopping and forecast method selection."""

import pytest

from tallycast.operators.evaluation import find_best_iterations
from tallycast.plans import evaluation, forecasts
from tallycast.sources.outputs import Outputs
from tests.compare import assert_same_rows, rows_of
from tests.samples import WORKED_EXAMPLE, at, day, reports


def test_country_forecasts_match_worked_example(spark, worked_dir):
    # Feature 2 holds the week, which is above 1. China's confirmed forecast is seeded from Shore, not Hill.
    assert rows_of(forecasts.forecast_countries(spark, worked_dir, horizon=2)) == [
        ("confirmed", "China", 1, day(1, 30), 30.5, 31),
        ("confirmed", "China", 2, day(1, 31), 30.5, 31),
        ("confirmed", "United States", 1, day(2, 1), 4.5, 5),
        ("confirmed", "United States", 2, day(2, 2), 30.5, 31),
        ("confirmed", "Vietnam", 1, day(1, 27), 4.5, 5),
        ("confirmed", "Vietnam", 2, day(1, 28), 30.5, 31),
        ("deaths", "China", 1, day(1, 31), 30.5, 31),
        ("deaths", "China", 2, day(2, 1), 30.5, 31),
        ("recovered", "China", 1, day(1, 31), 4.5, 5),
        ("recovered", "China", 2, day(2, 1), 30.5, 31),
    ]


def test_total_forecast_uses_country_seed_and_month_feature(spark, worked_dir):
    forecast_df = forecasts.forecast_country_totals(spark, worked_dir, horizon=2)
    assert rows_of(
        forecast_df.filter("country = 'China' AND metric = 'confirmed'"), "date", "raw"
    ) == [
        (day(1, 31), 30.25),
        (day(2, 1), 30.5),
    ]


def test_shorter_horizon_is_prefix_of_longer_horizon(spark, data_dir, out_dir):
    longer = forecasts.forecast_countries(spark, data_dir, out_dir, horizon=20)
    shorter = forecasts.forecast_countries(spark, data_dir, out_dir, horizon=3)
    assert_same_rows(shorter, longer.filter("step <= 3"))
    assert (
        forecasts.forecast_countries(spark, data_dir, out_dir, horizon=0).count() == 0
    )
    with pytest.raises(ValueError, match="negative"):
        forecasts.forecast_countries(spark, data_dir, out_dir, horizon=-1)


def test_negative_predictions_are_rounded_up(spark, tables):
    leaf_values = {"confirmed": -0.5, "deaths": -1.5, "recovered": 2.0}
    trees = [
        (metric, 1, [-1], [0], [-1], [-1], [value])
        for metric, value in leaf_values.items()
    ]
    forecast_df = forecasts.forecast_provinces(
        spark, tables(model_trees=trees), horizon=1
    )
    counts = dict(rows_of(forecast_df, "metric", "forecast"))
    assert counts == {"confirmed": 0, "deaths": -1, "recovered": 2}


def test_missing_model_raises_with_metric_name(spark, tables):
    trees = [tree for tree in WORKED_EXAMPLE["model_trees"] if tree[0] != "deaths"]
    with pytest.raises(LookupError, match="deaths"):
        forecasts.forecast_countries(spark, tables(model_trees=trees))


def test_target_date_forecast_only_includes_seeds_before_target(spark, worked_dir):
    forecast_df = forecasts.forecast_to_target_date(
        spark, worked_dir, target=day(1, 29)
    )
    assert rows_of(forecast_df, "country", "n_steps", "forecast") == [
        ("Vietnam", 3, 31)
    ]


def test_cutoff_ignores_session_time_zone(spark, worked_dir, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    assert (
        forecasts.forecast_as_of(spark, worked_dir, cutoff=at(0), horizon=1).count()
        == 0
    )
    assert (
        forecasts.forecast_as_of(spark, worked_dir, cutoff=at(1), horizon=1).count()
        == 5
    )


def test_early_stopping_rule(spark):
    curves = {
        "keeps improving": [5, 4, 3, 2, 1],
        "tie is no improvement": [2, 1, 1, 1, 1, 0],
        "improves at the last chance": [2, 3, 3, 1, 3],
        "runs out on the last iteration": [1, 2, 2, 2],
    }
    points = [
        (name, n, float(mae))
        for name in curves
        for n, mae in enumerate(curves[name], 1)
    ]
    curve_df = spark.createDataFrame(points, "metric string, iteration int, mae double")
    assert rows_of(find_best_iterations(curve_df, patience=3)) == [
        ("improves at the last chance", 4, 1, 5, False),
        ("keeps improving", 5, 1, 5, False),
        ("runs out on the last iteration", 1, 1, 4, True),
        ("tie is no improvement", 2, 1, 5, True),
    ]


def test_publishing_replaces_previous_models_and_stores_label_encodings(
    spark, worked_dir, out_dir
):
    evaluation.publish_best_models(spark, worked_dir, out_dir)
    published = evaluation.publish_best_models(spark, worked_dir, out_dir)
    registry = Outputs(spark, out_dir).models()
    assert len(set(registry.current().values())) == 1
    assert dict(rows_of(registry.read_current().groupBy("metric").count())) == dict(
        rows_of(published, "metric", "n_trees")
    )
    regions = registry.read_current("labels").filter(
        "metric = 'deaths' AND field = 'region'"
    )
    assert rows_of(regions, "label", "code", "n_rows") == [
        ("ASIA", 0, 4),
        ("Others", 1, 1),
    ]


def test_stored_features_are_rebuilt_only_when_inputs_change(spark, tables, out_dir):
    forecasts.forecast_countries(spark, tables(), out_dir)
    new_input_dir = tables(observations=reports(("5/1/20", None, "US", 9, 0, 0)))
    forecast_df = forecasts.forecast_countries(spark, new_input_dir, out_dir, horizon=1)
    assert rows_of(forecast_df) == [
        ("confirmed", "United States", 1, day(5, 2), 30.5, 31)
    ]
    feature_paths = Outputs(spark, out_dir).features().paths()
    forecasts.forecast_countries(spark, new_input_dir, out_dir)
    assert Outputs(spark, out_dir).features().paths() == feature_paths


def test_seed_province_share_of_country_total(spark, tables):
    rows = [
        ("1/1/20", "a", 30),
        ("1/2/20", "a", 90),
        ("1/1/20", "b", 10),
        ("1/5/20", "ab", 7),
    ]
    input_dir = tables(
        observations=reports(*((d, name, "US", n, 0, 0) for d, name, n in rows))
    )
    assert rows_of(forecasts.seed_province_share(spark, input_dir)) == [
        ("United States", "b", day(1, 1), 10, 3, 40, 0.25)
    ]


def test_reconciliation_compares_country_with_province_sum_by_date(spark, worked_dir):
    # Hill is forecast for 31 January and 1 February, Shore for 30 and 31 January; all values are 31.
    reconciliation_df = forecasts.reconcile_forecasts(spark, worked_dir, horizon=2)
    assert rows_of(
        reconciliation_df.filter("metric = 'confirmed' AND country = 'China'")
    ) == [
        ("confirmed", "China", day(1, 31), 1, 31, 2, 62, -31),
        ("confirmed", "China", day(2, 1), 2, 31, 1, 31, 0),
    ]


def test_selects_lowest_mae_method_per_series(spark, tables):
    dates = ("1/28/20", "1/31/20", "2/3/20")
    values = {
        "rising": (100, 101, 102),
        "still": (90, 90, 90),
        "tied": (31, 31, 31),
        "new": (9,),
    }
    rows = (
        (d, name, "US", n, 0, 0) for name in values for d, n in zip(dates, values[name])
    )
    selected_df = forecasts.select_series_forecasts(
        spark, tables(observations=reports(*rows))
    )
    third_step_df = selected_df.filter("step = 3")
    assert rows_of(
        third_step_df, "province", "method", "n_pairs", "mae", "forecast"
    ) == [
        ("new", "model", 0, None, 31),
        ("rising", "trend", 1, 0, 103),
        ("still", "flat", 1, 0, 90),
        ("tied", "model", 1, 0, 31),
    ]
