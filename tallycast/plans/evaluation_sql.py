"""DuckDB reference SQL for the evaluation jobs, over views named after the input tables."""

from tallycast.plans.features_sql import (
    BUILD_FEATURES_BY_PROVINCE_SQL,
    SUM_BY_PROVINCE_SQL,
    TRAINABLE_FEATURES_SQL,
    enriched_sql,
)
from tallycast.plans.forecasts_sql import (
    ALIGNED_SLOTS,
    FORECAST_COUNTRIES_SQL,
    LEAVES_SQL,
    PROVINCE_STEPS_SQL,
    reaches_leaf_sql,
    forecast_steps_sql,
)
from tallycast.plans.ingest_sql import keyed_sql

REACHED_LEAVES_SQL = f"""
SELECT metric, country, province, date, value, region, lag_1, tree_no, leaf_value
FROM ({TRAINABLE_FEATURES_SQL}) JOIN ({LEAVES_SQL})
ON {reaches_leaf_sql(("region_enc", "month", "week"))}
"""

SCORED_ROWS_SQL = f"""
SELECT metric, country, province, date, value, region, lag_1, sum(leaf_value) AS prediction
FROM ({REACHED_LEAVES_SQL})
GROUP BY ALL
"""

PREDICT_ONE_STEP_SQL = f"""
SELECT metric, country, province, date, value, prediction FROM ({SCORED_ROWS_SQL})
"""

ONE_STEP_ERROR_REPORT_SQL = f"""
SELECT metric, region, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n_rows,
       avg(abs(prediction - value)) AS mae,
       sqrt(avg((prediction - value) * (prediction - value))) AS rmse,
       avg(prediction - value) AS bias,
       avg(abs(lag_1 - value)) AS naive_mae
FROM ({SCORED_ROWS_SQL})
GROUP BY ALL
"""

VALIDATION_MAE_CURVE_SQL = f"""
SELECT metric, tree_no AS iteration, count(*) AS n_rows, avg(abs(value - output)) AS mae
FROM (
    SELECT metric, tree_no, value, sum(leaf_value) OVER (
        PARTITION BY metric, country, province, date ORDER BY tree_no
    ) AS output
    FROM ({REACHED_LEAVES_SQL})
)
GROUP BY metric, tree_no
"""

BEST_ITERATION_SQL = f"""
WITH curve AS (
    SELECT *, mae < coalesce(min(mae) OVER earlier, 'inf') AS improves
    FROM ({VALIDATION_MAE_CURVE_SQL})
    WINDOW earlier AS (
        PARTITION BY metric ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), walk AS (
    SELECT metric, max(iteration) FILTER (improves) OVER so_far AS best_iteration,
           min(mae) OVER so_far AS best_mae, iteration AS stop_iteration,
           iteration - best_iteration = 50 AS stopped_early
    FROM curve
    WINDOW so_far AS (PARTITION BY metric ORDER BY iteration)
    QUALIFY stopped_early OR iteration = max(iteration) OVER (PARTITION BY metric)
)
FROM walk QUALIFY stop_iteration = min(stop_iteration) OVER (PARTITION BY metric)
"""

PUBLISH_BEST_MODELS_SQL = f"""
WITH best AS MATERIALIZED ({BEST_ITERATION_SQL}), cut_trees AS MATERIALIZED (
    FROM model_trees JOIN best USING (metric) WHERE tree_no <= best_iteration
)
SELECT forecasts.*, best_iteration AS n_trees
FROM (WITH model_trees AS (FROM cut_trees) FROM ({FORECAST_COUNTRIES_SQL})) forecasts
JOIN best USING (metric)
"""

MONTH_END_ROWS_SQL = f"""
FROM ({BUILD_FEATURES_BY_PROVINCE_SQL})
QUALIFY date = max(date) OVER (PARTITION BY metric, country, province, year(date), month)
"""

BACKTEST_PAIRS_SQL = f"""
SELECT metric, step, last_value, forecast, value AS actual
FROM ({forecast_steps_sql(MONTH_END_ROWS_SQL, ALIGNED_SLOTS)})
JOIN ({BUILD_FEATURES_BY_PROVINCE_SQL}) USING (metric, country, province, date)
"""

BACKTEST_FORECASTS_SQL = f"""
SELECT metric, step, count(*) AS n_pairs, avg(abs(forecast - actual)) AS mae,
       avg(forecast - actual) AS bias, avg(abs(last_value - actual)) AS naive_mae
FROM ({BACKTEST_PAIRS_SQL})
GROUP BY metric, step
"""

SELECTED_FORECASTS_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT metric, country, province, date, value, value - first(value) OVER recent AS change,
           greatest(date - first(date) OVER recent, 1) AS change_days
    FROM ({BUILD_FEATURES_BY_PROVINCE_SQL})
    WINDOW recent AS (PARTITION BY metric, country, province ORDER BY date ROWS 5 PRECEDING)
), numbers AS MATERIALIZED (
    SELECT is_past, metric, country, province, step, steps.date, unnest([1, 2, 3]) AS choice,
           unnest([forecast, ceil(value), ceil(value + step * change / change_days)]) AS number
    FROM (
        SELECT true AS is_past, * FROM ({forecast_steps_sql(MONTH_END_ROWS_SQL, ALIGNED_SLOTS)})
        UNION ALL SELECT false, * FROM ({PROVINCE_STEPS_SQL})
    ) steps JOIN days USING (metric, country, province)
    WHERE days.date = seed_date
), best AS (
    SELECT metric, country, province, choice AS chosen, count(*) AS n_pairs,
           avg(abs(number - value)) AS mae
    FROM numbers JOIN days USING (metric, country, province, date)
    WHERE is_past
    GROUP BY metric, country, province, choice
    QUALIFY row_number() OVER (PARTITION BY metric, country, province ORDER BY mae, chosen) = 1
)
SELECT metric, country, province, step, date, ['model', 'flat', 'trend'][choice] AS method,
       coalesce(n_pairs, 0) AS n_pairs, mae, CAST(number AS BIGINT) AS forecast
FROM numbers LEFT JOIN best USING (metric, country, province)
WHERE NOT is_past AND choice = coalesce(chosen, 1)
"""

UPDATE_COUNTS_SQL = f"""
UNPIVOT (
    SELECT update_id, last_update, received_at, country, province, date,
           confirmed, deaths, recovered
    FROM ({keyed_sql("FROM live_updates")})
) ON confirmed, deaths, recovered INTO NAME metric VALUE value
"""

# Join each report to every earlier day of its series, using the latest version as of its arrival.
KNOWN_DAYS_SQL = f"""
SELECT report.update_id, metric, known.date, known.value
FROM ({UPDATE_COUNTS_SQL}) report JOIN (
    FROM ({UPDATE_COUNTS_SQL})
    UNION ALL BY NAME
    FROM (UNPIVOT ({SUM_BY_PROVINCE_SQL}) ON confirmed, deaths, recovered
          INTO NAME metric VALUE value)
) known USING (metric, country, province)
WHERE known.date < report.date AND coalesce(known.received_at < report.received_at, true)
QUALIFY row_number() OVER (
    PARTITION BY report.update_id, metric, known.date
    ORDER BY known.last_update DESC NULLS LAST, known.update_id DESC NULLS LAST
) = 1
"""

ARRIVAL_SEEDS_SQL = f"""
SELECT update_id, metric, country, province, report.date AS target, seed.date,
       coalesce(region_enc, -1) AS region_enc, latest[1] AS value,
       {", ".join(f"coalesce(latest[{lag + 1}], 0) AS lag_{lag}" for lag in range(1, 5))}
FROM ({enriched_sql(UPDATE_COUNTS_SQL)}) report
JOIN (
    SELECT update_id, metric, max(date) AS date, max_by(value, date, 5) AS latest
    FROM ({KNOWN_DAYS_SQL}) WHERE value > 0 GROUP BY update_id, metric
) seed USING (update_id, metric)
LEFT JOIN (
    SELECT DISTINCT metric, region, region_enc FROM ({BUILD_FEATURES_BY_PROVINCE_SQL})
) USING (metric, region)
"""

ARRIVAL_SCORES_SQL = f"""
SELECT update_id, metric, report.country, report.province, date, value AS actual,
       seed_date, step, forecast, forecast - value AS error
FROM ({UPDATE_COUNTS_SQL}) report
LEFT JOIN ({forecast_steps_sql(ARRIVAL_SEEDS_SQL, ALIGNED_SLOTS, "date < target", "update_id, target")})
USING (update_id, metric, date)
WHERE value > 0
"""
