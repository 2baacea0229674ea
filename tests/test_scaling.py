"""Tests that query plans suit large or skewed inputs and that fallbacks give exact results."""

import re

import pytest
from pyspark.sql import functions as F

from tallycast.columns import LAG_COLUMNS, SERIES_DATE_KEYS
from tallycast.operators import lookups
from tallycast.operators.histories import build_lookback_histories, build_lagged_rows
from tallycast.operators.lookups import Lookup
from tallycast.operators.ordering import with_global_row_number
from tallycast.plans import (
    evaluation,
    features,
    features_sql,
    forecasts,
    quality,
    updates,
    updates_sql,
)
from tests.compare import assert_same_rows, rows_of, run_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.build_features, features_sql.BUILD_FEATURES_SQL),
        (features.enrich_country, features_sql.ENRICH_COUNTRY_SQL),
        (updates.refresh_features, updates_sql.REFRESH_FEATURES_SQL),
    ],
    ids=["codes", "country list", "updates"],
)
def test_results_are_unchanged_without_broadcasts(
    spark, data_dir, no_broadcasts, job, sql
):
    assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir))


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, no_broadcasts, setting, plan_of
):
    setting("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") > 0, "hot").otherwise("cold")
    )
    joined_df = Lookup.of_keys(facts_df, ["key"]).join(
        facts_df, "inner", spread_by=["id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in plan_of(joined_df)
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_large_table_join_salts_only_hot_keys(spark, setting, monkeypatch):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 100)
    facts_df = spark.range(8000).withColumn("key", F.least("id", F.lit(1000)))
    lookup_df = spark.range(1, 2000).selectExpr("id AS key", "-id AS value")
    joined_df = lookups.join_skewed_keys(facts_df, lookup_df, ["key"], ["id"])
    assert rows_of(joined_df, "id", "value") == [
        (n, -min(n, 1000)) for n in range(1, 8000)
    ]
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_lookback_includes_older_days_only_when_lags_need_them(spark, no_broadcasts):
    totals_df = spark.range(1, 301).selectExpr(
        "'a' AS country",
        "explode(array('asked', 'other')) AS province",
        "date_from_unix_date(CAST(id AS int)) AS date",
        "CAST(id AS double) AS confirmed",
        "CAST(IF(id % 50 = 0, id, 0) AS double) AS deaths",
        "0D AS recovered",
    )
    target_days_df = totals_df.filter(
        "province = 'asked' AND confirmed = 300"
    ).selectExpr(
        "explode(array('confirmed', 'deaths', 'recovered')) AS metric",
        *SERIES_DATE_KEYS[1:]
    )
    histories_df = build_lookback_histories(totals_df, target_days_df)
    lengths_df = histories_df.select("metric", F.size("dates"))
    assert rows_of(lengths_df) == [("confirmed", 15), ("deaths", 6)]
    assert rows_of(
        build_lagged_rows(histories_df).join(target_days_df, list(SERIES_DATE_KEYS)),
        *LAG_COLUMNS
    ) == [
        (50, 100, 150, 200, 250),
        (295, 296, 297, 298, 299),
    ]


def test_rolling_means_share_one_window_after_aggregation(spark, data_dir, plan_of):
    plan = plan_of(features.rolling_mean_features(spark, data_dir))
    assert (plan.count("Window ["), plan.count("Exchange"), plan.count("FileScan")) == (
        1,
        2,
        1,
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(1000).withColumn("key", F.col("id") % 3)
    numbered_df = with_global_row_number(df, ["key", F.desc("id")])
    expected = sorted(range(1000), key=lambda row_id: (row_id % 3, -row_id))
    assert rows_of(numbered_df, "position", "id") == list(enumerate(expected, 1))


def test_both_grains_share_one_pruned_scan_one_parse_and_one_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(features.series_values(spark, data_dir))
    assert (
        plan.count("FileScan") == plan.count("Exchange") == plan.count("try_cast") == 1
    )
    assert "partial_sum" in plan
    assert "last_update" not in plan and "row_id" not in plan


def test_reports_are_summed_before_collect_list(spark, data_dir, plan_of):
    plan = plan_of(quality.reporting_gaps(spark, data_dir))
    operators = re.findall(r"partial_collect_list|Exchange|partial_sum", plan)
    execution_order = list(dict.fromkeys(reversed(operators)))
    assert execution_order == ["partial_sum", "Exchange", "partial_collect_list"]
    assert operators.count("Exchange") == 2


@pytest.mark.parametrize(
    "job",
    [
        forecasts.flag_implausible_forecasts,
        forecasts.forecast_rollup,
        evaluation.backtest_forecasts,
        evaluation.one_step_error_report,
    ],
    ids=lambda job: job.__name__,
)
def test_rows_are_scored_once_without_shuffle_joins(spark, worked_dir, plan_of, job):
    plan = plan_of(job(spark, worked_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|BatchEvalPython", plan)


def test_top_provinces_limit_is_applied_before_shuffle(spark, worked_dir, plan_of):
    plan = plan_of(forecasts.top_forecast_growth(spark, worked_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
