"""Tests for merging updates into stored totals, features and forecasts."""

import pyarrow.parquet as pq

from tallycast.columns import LAG_COLUMNS
from tallycast.plans import features, updates
from tallycast.plans.steps import open_features, open_totals
from tallycast.plans.updates_sql import REFRESH_FEATURES_SQL, UPSERT_OBSERVATIONS_SQL
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tests.compare import assert_same_rows, rows_of, run_sql, stored_row_count
from tests.samples import WORKED_EXAMPLE, make_arrow_table, at, day, reports

CORRECTIONS = [
    (1, "1/29/20", "Hill", "China", at(2), 200, 4, 2),
    (2, "1/29/2020", "Hill", "Mainland China", at(1), 999, 9, 9),
    (3, "1/29/2020", "Hill", "China", None, 999, 9, 9),
    (4, "1/27/2020", None, "US", at(1), 7, 0, 0),
    (5, "1/27/2020", None, "US", at(1), None, 0, 0),
    (6, "1/31/2020", None, "US", at(1), 0, 0, 0),
    (7, "later", None, "US", at(1), 1, 1, 1),
    (7, "later", None, "US", at(1), 1, 1, 1),
    (8, "1/31/2020", None, None, at(1), 1, 1, 1),
]
FEBRUARY_UPDATES = [(9, "2/3/2020", "Shore", "China", at(3), 25, 0, 0)]


def test_upsert_keeps_latest_version_and_is_idempotent(spark, tables, out_dir):
    input_dir = tables(observation_updates=CORRECTIONS)
    merged_df = updates.upsert_observations(spark, input_dir, out_dir)
    assert rows_of(
        merged_df.filter("update_id IS NOT NULL"), "update_id", "confirmed"
    ) == [
        (1, 200),
        (5, 0),
        (6, 0),
    ]
    assert_same_rows(updates.upsert_observations(spark, input_dir, out_dir), merged_df)
    quarantined_df = Outputs(spark, out_dir).table("unkeyed_updates").read()
    assert rows_of(quarantined_df, "update_id", "reason") == [
        (7, "unreadable_date"),
        (8, "missing_country"),
    ]


def test_upserts_persist_across_later_feeds_and_new_observations(
    spark, tables, out_dir
):
    updates.upsert_observations(spark, tables(observation_updates=CORRECTIONS), out_dir)
    observations = WORKED_EXAMPLE["observations"] + reports(
        ("1/29/20", "New", "US", 4, 4, 4), first_id=99
    )
    incremental_dir = tables(
        observations=observations, observation_updates=FEBRUARY_UPDATES
    )
    combined_dir = tables(
        observations=observations, observation_updates=CORRECTIONS + FEBRUARY_UPDATES
    )
    merged_df = updates.upsert_observations(spark, incremental_dir, out_dir)
    assert_same_rows(merged_df, run_sql(UPSERT_OBSERVATIONS_SQL, combined_dir))


def test_small_feed_spanning_all_months_writes_few_rows(spark, tables, out_dir):
    days = [(month, n) for month in range(1, 13) for n in range(1, 29)]
    history = reports(
        *((f"{m}/{n}/20", name, "US", n, n, n) for m, n in days for name in "abcdef")
    )
    update_rows = [
        (month, f"{month}/9/20", "a", "US", at(1), 99, 9, 9) for month in range(1, 13)
    ]
    input_dir = tables(observations=history, observation_updates=update_rows)
    outputs = Outputs(spark, out_dir)
    output_tables = [
        open_table(Inputs(spark, input_dir), outputs)
        for open_table in (open_totals, open_features)
    ]
    counts_before = [stored_row_count(table.folder) for table in output_tables]

    refreshed_df = updates.refresh_features(spark, input_dir, out_dir)
    assert_same_rows(refreshed_df, run_sql(REFRESH_FEATURES_SQL, input_dir))
    n_totals_written, n_features_written = (
        stored_row_count(table.folder) - n
        for table, n in zip(output_tables, counts_before)
    )
    assert (
        n_totals_written == len(update_rows)
        and n_features_written < counts_before[1] / 10
    )


def test_refresh_includes_previously_upserted_feeds(spark, tables, out_dir):
    input_dir = tables(observation_updates=CORRECTIONS)
    features.build_features(spark, input_dir, out_dir)
    updates.upsert_observations(spark, input_dir, out_dir)
    table_name = "observation_updates"
    pq.write_table(
        make_arrow_table(table_name, FEBRUARY_UPDATES),
        f"{input_dir}/{table_name}.parquet",
    )
    expected = run_sql(
        REFRESH_FEATURES_SQL, tables(observation_updates=CORRECTIONS + FEBRUARY_UPDATES)
    )
    assert_same_rows(updates.refresh_features(spark, input_dir, out_dir), expected)


def test_refresh_updates_later_lags_and_reencodes_unchanged_rows(
    spark, tables, out_dir
):
    input_dir = tables(observation_updates=CORRECTIONS)
    refreshed_df = updates.refresh_features(spark, input_dir, out_dir)
    assert rows_of(refreshed_df.filter("value = 250000"), *LAG_COLUMNS) == [
        (0, 0, 100, 150, 200)
    ]
    confirmed_df = refreshed_df.filter("metric = 'confirmed'")
    assert set(rows_of(confirmed_df, "country", "country_enc", "region_enc")) == {
        ("China", 0, 0),
        ("Nowhere", 1, 1),
        ("Vietnam", 2, 0),
    }
    assert_same_rows(updates.refresh_features(spark, input_dir, out_dir), refreshed_df)


def test_refresh_of_most_series_writes_each_row_once(spark, tables, outputs, out_dir):
    input_dir = tables(observation_updates=CORRECTIONS)
    table = open_features(Inputs(spark, input_dir), outputs)
    count_before = stored_row_count(table.folder)
    n_rows = updates.refresh_features(spark, input_dir, out_dir).count()
    assert stored_row_count(table.folder) - count_before == n_rows
    assert sum(map(stored_row_count, table.paths())) == n_rows


def test_delta_refresh_reencodes_unchanged_rows(spark, tables, monkeypatch):
    monkeypatch.setattr("tallycast.operators.updates.MAX_DELTA_SHARE", 1)
    input_dir = tables(observation_updates=CORRECTIONS)
    assert_same_rows(
        updates.refresh_features(spark, input_dir),
        run_sql(REFRESH_FEATURES_SQL, input_dir),
    )


def test_refresh_preserves_updates_from_earlier_feeds(spark, tables, out_dir):
    updates.refresh_features(spark, tables(observation_updates=CORRECTIONS), out_dir)
    refreshed_df = updates.refresh_features(
        spark, tables(observation_updates=FEBRUARY_UPDATES), out_dir
    )
    combined_dir = tables(observation_updates=CORRECTIONS + FEBRUARY_UPDATES)
    assert_same_rows(refreshed_df, run_sql(REFRESH_FEATURES_SQL, combined_dir))


def test_stored_forecast_matches_refreshed_forecast(spark, tables, out_dir):
    input_dir = tables(observation_updates=CORRECTIONS + FEBRUARY_UPDATES)
    changes_df = updates.refresh_forecasts(spark, input_dir, out_dir, horizon=1)
    assert rows_of(
        changes_df.filter("metric = 'confirmed'"), "country", "date", "status"
    ) == [
        ("China", day(1, 30), "removed"),
        ("China", day(2, 4), "added"),
        ("United States", day(2, 1), "removed"),
        ("Vietnam", day(1, 27), "same"),
    ]
    stored_df = Outputs(spark, out_dir).forecasts().read()
    assert rows_of(stored_df, "metric", "country", "date", "forecast") == rows_of(
        changes_df.filter("status <> 'removed'"),
        "metric",
        "country",
        "date",
        "new_forecast",
    )
