"""Tests that every job with an exact result matches its DuckDB reference query."""

import pytest

from tallycast.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    publishing,
    quality,
    quality_sql,
    runs,
    runs_sql,
    summaries,
    summaries_sql,
    updates,
    updates_sql,
)
from tallycast.streaming import (
    bulletins,
    countries,
    final_tables_sql,
    forecast_errors,
    live_feed_sql,
    series_state,
    silence,
    triage,
)
from tallycast.streaming import ingest as streaming_ingest
from tests.compare import assert_same_rows, run_sql

EXPECTED_SQL = {
    runs.resume_forecast_run: runs_sql.DELIVERY_FORECAST_SQL,
    ingest.clean_observations: ingest_sql.CLEAN_OBSERVATIONS_SQL,
    ingest.sort_observations: ingest_sql.SORT_OBSERVATIONS_SQL,
    ingest.reload_observation_files: ingest_sql.RELOAD_OBSERVATION_FILES_SQL,
    ingest.ingest_observation_files: ingest_sql.INGEST_OBSERVATION_FILES_SQL,
    ingest.quarantine_file_records: ingest_sql.QUARANTINE_FILE_RECORDS_SQL,
    ingest.load_countries: ingest_sql.LOAD_COUNTRIES_SQL,
    features.sum_by_province: features_sql.SUM_BY_PROVINCE_SQL,
    features.sum_by_country: features_sql.SUM_BY_COUNTRY_SQL,
    features.series_values: features_sql.SERIES_VALUES_SQL,
    features.enrich_country: features_sql.ENRICH_COUNTRY_SQL,
    features.label_dictionaries: features_sql.LABEL_DICTIONARIES_SQL,
    features.build_features: features_sql.BUILD_FEATURES_SQL,
    features.build_features_by_country: features_sql.BUILD_FEATURES_BY_COUNTRY_SQL,
    features.build_features_by_province: features_sql.BUILD_FEATURES_BY_PROVINCE_SQL,
    features.reload_feature_files: features_sql.RELOAD_FEATURE_FILES_SQL,
    features.training_rows: features_sql.TRAINING_ROWS_SQL,
    forecasts.forecast_seeds: forecasts_sql.FORECAST_SEEDS_SQL,
    forecasts.forecast_countries: forecasts_sql.FORECAST_COUNTRIES_SQL,
    publishing.export_forecast_report: forecasts_sql.EXPORT_FORECAST_REPORT_SQL,
    forecasts.forecast_country_totals: forecasts_sql.FORECAST_COUNTRY_TOTALS_SQL,
    forecasts.forecast_as_of: forecasts_sql.FORECAST_AS_OF_SQL,
    forecasts.forecast_provinces: forecasts_sql.FORECAST_PROVINCES_SQL,
    forecasts.forecast_to_target_date: forecasts_sql.FORECAST_TO_TARGET_DATE_SQL,
    forecasts.forecast_rollup: forecasts_sql.FORECAST_ROLLUP_SQL,
    forecasts.top_forecast_growth: forecasts_sql.TOP_FORECAST_GROWTH_SQL,
    forecasts.flag_implausible_forecasts: forecasts_sql.FLAG_IMPLAUSIBLE_FORECASTS_SQL,
    forecasts.calendar_slot_impact: forecasts_sql.CALENDAR_SLOT_IMPACT_SQL,
    forecasts.seed_province_share: forecasts_sql.SEED_PROVINCE_SHARE_SQL,
    forecasts.reconcile_forecasts: forecasts_sql.RECONCILE_FORECASTS_SQL,
    forecasts.select_series_forecasts: evaluation_sql.SELECTED_FORECASTS_SQL,
    evaluation.predict_one_step: evaluation_sql.PREDICT_ONE_STEP_SQL,
    evaluation.one_step_error_report: evaluation_sql.ONE_STEP_ERROR_REPORT_SQL,
    evaluation.validation_mae_curve: evaluation_sql.VALIDATION_MAE_CURVE_SQL,
    evaluation.best_iteration: evaluation_sql.BEST_ITERATION_SQL,
    evaluation.publish_best_models: evaluation_sql.PUBLISH_BEST_MODELS_SQL,
    evaluation.backtest_forecasts: evaluation_sql.BACKTEST_FORECASTS_SQL,
    quality.validate_observations: quality_sql.VALIDATE_OBSERVATIONS_SQL,
    quality.duplicate_observations: quality_sql.DUPLICATE_OBSERVATIONS_SQL,
    quality.forecast_coverage: quality_sql.FORECAST_COVERAGE_SQL,
    quality.training_row_funnel: quality_sql.TRAINING_ROW_FUNNEL_SQL,
    quality.series_profile: quality_sql.SERIES_PROFILE_SQL,
    quality.reporting_gaps: quality_sql.REPORTING_GAPS_SQL,
    quality.count_decreases: quality_sql.COUNT_DECREASES_SQL,
    quality.count_spikes: quality_sql.COUNT_SPIKES_SQL,
    quality.plateau_runs: quality_sql.PLATEAU_RUNS_SQL,
    summaries.weekly_region_increase: summaries_sql.WEEKLY_REGION_INCREASE_SQL,
    summaries.approx_reporting_delay: summaries_sql.REPORTING_DELAY_SQL,
    updates.upsert_observations: updates_sql.UPSERT_OBSERVATIONS_SQL,
    updates.refresh_features: updates_sql.REFRESH_FEATURES_SQL,
    updates.refresh_forecasts: updates_sql.REFRESH_FORECASTS_SQL,
    updates.label_code_changes: updates_sql.LABEL_CODE_CHANGES_SQL,
    countries.stream_country_totals: features_sql.SUM_BY_COUNTRY_SQL,
    countries.stream_forecasts: forecasts_sql.FORECAST_COUNTRY_TOTALS_SQL,
    forecast_errors.stream_forecast_errors: final_tables_sql.FORECAST_ERRORS_SQL,
    streaming_ingest.stream_ingest_files: final_tables_sql.CLEAN_RECORDS_SQL,
    streaming_ingest.stream_upsert_observations: updates_sql.UPSERT_OBSERVATIONS_SQL,
    series_state.stream_series_state: final_tables_sql.SERIES_STATE_SQL,
    bulletins.stream_daily_bulletins: live_feed_sql.BULLETINS_SQL,
    triage.stream_triage_deliveries: live_feed_sql.DELIVERY_LEDGER_SQL,
    silence.stream_silence_alerts: live_feed_sql.SILENCE_ALERTS_SQL,
    evaluation.score_reports_on_arrival: evaluation_sql.ARRIVAL_SCORES_SQL,
    quality.gap_plateau_overlaps: quality_sql.GAP_PLATEAU_OVERLAPS_SQL,
    features.rolling_mean_features: features_sql.ROLLING_MEANS_SQL,
    forecasts.coherent_forecasts: forecasts_sql.COHERENT_FORECASTS_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(EXPECTED_SQL[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)
