"""Tests that compare jobs with no exact SQL equivalent against brute-force results."""

import pytest

from tallycast.operators.lookups import BROADCAST_SETTING
from tallycast.plans import evaluation, quality, summaries
from tallycast.plans.evaluation_sql import BACKTEST_PAIRS_SQL
from tallycast.plans.features_sql import BUILD_FEATURES_BY_PROVINCE_SQL, enriched_sql
from tallycast.plans.forecasts_sql import PROVINCE_STEPS_SQL
from tallycast.plans.ingest_sql import (
    CLEANED_REPORTS_SQL,
    KEYED_REPORTS_SQL,
    LOAD_COUNTRIES_SQL,
)
from tests.compare import assert_same_rows, rows_of, run_sql


def assert_is_quantile(estimate: float, values, probability: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + 0.005) * len(values)
    assert (values <= estimate).sum() >= (probability - 0.005) * len(values)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    features = run_sql(BUILD_FEATURES_BY_PROVINCE_SQL, data_dir).to_pandas()
    groups = features.groupby(["metric", "region"])["value"]
    estimates = summaries.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups.get_group((row.metric, row.region))
        assert (row.n_rows, row.n_above_bound) == (
            len(values),
            (values > 200_000).sum(),
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}"], values, percentile / 100)


def test_approx_distinct_location_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT region, CAST(date_trunc('week', date) AS DATE), count(*),
               count(DISTINCT (country, province))
        FROM ({enriched_sql(KEYED_REPORTS_SQL)}) GROUP BY ALL ORDER BY ALL
    """
    exact = [tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()]
    estimates = rows_of(summaries.approx_reporting_places(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            3, 0.05 * exact_count
        )


def test_forecast_bands_use_backtest_error_quantiles(spark, data_dir):
    bands = evaluation.approx_forecast_bands(spark, data_dir).toArrow()
    forecast_columns = bands.column_names[:7]
    expected = run_sql(PROVINCE_STEPS_SQL, data_dir)
    assert_same_rows(bands.select(forecast_columns), expected.select(forecast_columns))

    pairs = run_sql(BACKTEST_PAIRS_SQL, data_dir).to_pandas()
    relative_errors = (pairs.actual - pairs.forecast) / pairs.last_value
    grouped_errors = relative_errors.groupby([pairs.metric, pairs.step])
    for key, rows in bands.to_pandas().groupby(["metric", "step"]):
        for bound, probability in (("low", 0.1), ("high", 0.9)):
            [quantile] = rows[f"q_{bound}"].unique()
            assert_is_quantile(quantile, grouped_errors.get_group(key), probability)
            assert (rows[bound] == rows.forecast + quantile * rows.last_value).all()


def test_forecast_bands_are_null_without_backtest_errors(spark, worked_dir):
    bands = evaluation.approx_forecast_bands(spark, worked_dir, horizon=1)
    assert set(rows_of(bands, "q_low", "q_high", "low", "high")) == {
        (None, None, None, None)
    }


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution = prev_costs[column] + (source_char != target_char)
            costs.append(min(substitution, prev_costs[column + 1] + 1, costs[-1] + 1))
    return costs[-1]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2_000])
def test_suggested_aliases_minimize_edit_distance(
    spark, data_dir, setting, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    dim_names = run_sql(LOAD_COUNTRIES_SQL, data_dir)["dim_country"].to_pylist()
    report_counts = (
        run_sql(CLEANED_REPORTS_SQL, data_dir)["country"].to_pandas().value_counts()
    )
    expected = [
        (
            name,
            n_reports,
            *min(
                (edit_distance(name, candidate), candidate) for candidate in dim_names
            )[::-1],
        )
        for name, n_reports in sorted(report_counts.items())
        if name not in dim_names
    ]
    assert rows_of(quality.suggest_country_aliases(spark, data_dir)) == expected


def test_suggestions_are_null_when_country_dimension_is_empty(spark, tables):
    suggestions = quality.suggest_country_aliases(spark, tables(countries=[]))
    assert rows_of(suggestions, "suggestion", "distance") == [(None, None)] * 4
