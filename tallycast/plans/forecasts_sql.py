"""DuckDB SQL equivalents of the forecast jobs, run on views named after the input tables."""

from tallycast.plans.features_sql import (
    BUILD_FEATURES_BY_COUNTRY_SQL,
    BUILD_FEATURES_BY_PROVINCE_SQL,
    BUILD_FEATURES_SQL,
    features_sql,
    values_sql,
)
from tallycast.plans.ingest_sql import LOAD_COUNTRIES_SQL, keyed_sql

# The three features between the outbreak code and the lags, for predicting the day after ``date``.
ALIGNED_SLOTS = ("region_enc", "month(date + 1)", "week(date + 1)")
SHIFTED_SLOTS = ("month(date + 1)", "week(date + 1)", "week(seed_date)")

# One row per tree leaf, with its decision path's bounds (low < value <= high) for each feature.
LEAVES_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT metric, tree_no, generate_subscripts(threshold, 1) - 1 AS node,
           unnest(split_feature) + 1 AS slot, unnest(threshold) AS cut,
           unnest(left_child) AS left_node, unnest(right_child) AS right_node,
           unnest(leaf_value) AS leaf_value
    FROM model_trees
), paths AS (
    SELECT *, repeat(['-inf'::DOUBLE], 9) AS low, repeat(['inf'::DOUBLE], 9) AS high
    FROM nodes WHERE node = 0
    UNION ALL
    SELECT child.*,
           list_transform(up.low, lambda bound, i:
               if(i = up.slot AND child.node = up.right_node, greatest(bound, up.cut), bound)),
           list_transform(up.high, lambda bound, i:
               if(i = up.slot AND child.node = up.left_node, least(bound, up.cut), bound))
    FROM paths up JOIN nodes child USING (metric, tree_no)
    WHERE child.node IN (up.left_node, up.right_node)
)
SELECT metric AS model, tree_no, leaf_value,
       {", ".join(f"low[{i + 1}] AS low_{i}, high[{i + 1}] AS high_{i}" for i in range(9))}
FROM paths WHERE left_node < 0
"""


def reaches_leaf_sql(slots: tuple[str, ...]) -> str:
    """Build the join condition that matches a feature row to its leaf in each tree."""
    indexed_features = enumerate(
        ("0", *slots, "lag_5", "lag_4", "lag_3", "lag_2", "lag_1")
    )
    bounds = [
        f"{expr} > low_{slot} AND {expr} <= high_{slot}"
        for slot, expr in indexed_features
    ]
    return " AND ".join(["metric = model", *reversed(bounds)])


def latest_rows_sql(features_query: str) -> str:
    """Build a query for the latest feature row in each series."""
    return f"""
    FROM ({features_query}) QUALIFY date = max(date) OVER (PARTITION BY metric, country, province)
    """


def last_listed_rows_sql(features_query: str) -> str:
    """Build a query for the last row, by province then date, per metric and listed country."""
    return f"""
    FROM ({features_query})
    WHERE country IN (SELECT dim_country FROM ({LOAD_COUNTRIES_SQL}))
    QUALIFY row_number() OVER (PARTITION BY metric, country ORDER BY province DESC, date DESC) = 1
    """


def forecast_steps_sql(
    seed_query: str,
    slots: tuple[str, ...],
    loop_condition: str = "step < 14",
    extra_columns: str = "region",
) -> str:
    """Build a recursive forecast query from each seed row, passing ``extra_columns`` through."""
    seed_columns = (
        f"metric, country, province, {extra_columns}, region_enc, seed_date, last_value"
    )
    return f"""
    WITH RECURSIVE leaves AS MATERIALIZED ({LEAVES_SQL}), states AS (
        SELECT metric, country, province, {extra_columns}, region_enc, date AS seed_date,
               value AS last_value, 0 AS step, date, origin.lag_4 AS lag_5, origin.lag_3 AS lag_4,
               origin.lag_2 AS lag_3, origin.lag_1 AS lag_2, value AS lag_1
        FROM ({seed_query}) origin
        UNION ALL
        SELECT {seed_columns}, step + 1, date + 1, lag_4, lag_3, lag_2, lag_1, sum(leaf_value)
        FROM states JOIN leaves ON {reaches_leaf_sql(slots)}
        WHERE {loop_condition}
        GROUP BY {seed_columns}, step, date, lag_4, lag_3, lag_2, lag_1
    )
    SELECT {seed_columns}, step, date, lag_1 AS raw, CAST(ceil(lag_1) AS BIGINT) AS forecast
    FROM states WHERE step > 0
    """


def country_forecast_sql(features_query: str, slots: tuple[str, ...]) -> str:
    """Build a query that forecasts every listed country from the given feature rows."""
    return f"""
    SELECT metric, country, step, date, raw, forecast
    FROM ({forecast_steps_sql(last_listed_rows_sql(features_query), slots)})
    """


FORECAST_SEEDS_SQL = f"""
SELECT metric, country, province, date AS seed_date, region_enc, month, week,
       seed.lag_4 AS lag_5, seed.lag_3 AS lag_4, seed.lag_2 AS lag_3, seed.lag_1 AS lag_2,
       value AS lag_1
FROM ({last_listed_rows_sql(BUILD_FEATURES_SQL)}) seed
"""

FORECAST_COUNTRIES_SQL = country_forecast_sql(BUILD_FEATURES_SQL, SHIFTED_SLOTS)
FORECAST_COUNTRY_TOTALS_SQL = country_forecast_sql(
    BUILD_FEATURES_BY_COUNTRY_SQL, ALIGNED_SLOTS
)

ISSUED_REPORTS_SQL = keyed_sql(
    "FROM observations WHERE last_update < TIMESTAMP '2020-12-25'"
)
FORECAST_AS_OF_SQL = country_forecast_sql(
    features_sql(values_sql(ISSUED_REPORTS_SQL, "'all'", "'all'")), ALIGNED_SLOTS
)

EXPORT_FORECAST_REPORT_SQL = f"""
SELECT dim_country AS country, CAST(count(metric) AS INTEGER) AS n_metrics,
       '{{' || coalesce(string_agg(member, ',' ORDER BY metric), '') || '}}' AS report
FROM ({LOAD_COUNTRIES_SQL}) LEFT JOIN (
    SELECT country, metric, '"' || upper(metric[1]) || metric[2:] || '":{{'
           || string_agg('"' || date || ' 00:00:00":' || forecast, ',' ORDER BY date) || '}}'
               AS member
    FROM ({FORECAST_COUNTRIES_SQL})
    GROUP BY country, metric
) members ON dim_country = members.country
GROUP BY dim_country
"""

CALENDAR_SLOT_IMPACT_SQL = f"""
SELECT metric, country, step, date, shifted.raw AS shifted_raw, aligned.raw AS aligned_raw,
       shifted.forecast - aligned.forecast AS difference
FROM ({FORECAST_COUNTRIES_SQL}) shifted
JOIN ({country_forecast_sql(BUILD_FEATURES_SQL, ALIGNED_SLOTS)}) aligned
USING (metric, country, step, date)
"""

LATEST_PROVINCE_ROWS_SQL = latest_rows_sql(BUILD_FEATURES_BY_PROVINCE_SQL)
PROVINCE_STEPS_SQL = forecast_steps_sql(LATEST_PROVINCE_ROWS_SQL, ALIGNED_SLOTS)

FORECAST_PROVINCES_SQL = f"""
SELECT metric, country, province, step, date, raw, forecast FROM ({PROVINCE_STEPS_SQL})
"""

FORECAST_TO_TARGET_DATE_SQL = f"""
SELECT metric, country, province, seed_date, last_value, step AS n_steps, raw, forecast
FROM ({forecast_steps_sql(LATEST_PROVINCE_ROWS_SQL, ALIGNED_SLOTS, "date < DATE '2021-03-31'")})
WHERE date = DATE '2021-03-31'
"""

FORECAST_ROLLUP_SQL = f"""
SELECT metric, level, name, date, count(*) AS n_series, CAST(sum(forecast) AS BIGINT) AS forecast
FROM (
    SELECT metric, date, forecast, unnest(['country', 'region', 'world']) AS level,
           unnest([country, region, 'all']) AS name
    FROM ({PROVINCE_STEPS_SQL})
)
GROUP BY metric, level, name, date
"""

TOP_FORECAST_GROWTH_SQL = f"""
SELECT metric, region, CAST(row_number() OVER (
           PARTITION BY metric, region ORDER BY forecast - last_value DESC, country, province
       ) AS INTEGER) AS position,
       country, province, seed_date, last_value, forecast, forecast - last_value AS increase
FROM ({PROVINCE_STEPS_SQL})
WHERE step = 14
QUALIFY position <= 10
"""

FLAG_IMPLAUSIBLE_FORECASTS_SQL = f"""
SELECT metric, country, province, last_value,
       min(step) FILTER (falls) AS first_falling_step,
       CAST(count(*) FILTER (falls) AS INTEGER) AS n_falling,
       CAST(count(*) FILTER (forecast < 0) AS INTEGER) AS n_negative,
       min(forecast) AS min_forecast
FROM (
    SELECT *, forecast < coalesce(lag(forecast) OVER series, last_value) AS falls
    FROM ({PROVINCE_STEPS_SQL})
    WINDOW series AS (PARTITION BY metric, country, province ORDER BY step)
)
GROUP BY metric, country, province, last_value
HAVING bool_or(falls)
"""

RECONCILE_FORECASTS_SQL = f"""
SELECT metric, country, date, total.step, total.forecast AS country_forecast,
       count(province) AS n_provinces,
       CAST(coalesce(sum(part.forecast), 0) AS BIGINT) AS province_sum,
       country_forecast - province_sum AS difference
FROM ({FORECAST_COUNTRY_TOTALS_SQL}) total
LEFT JOIN ({FORECAST_PROVINCES_SQL}) part USING (metric, country, date)
GROUP BY metric, country, date, total.step, total.forecast
"""

COHERENT_FORECASTS_SQL = f"""
SELECT metric, level, country, province, date, last_value, raw,
       raw + coalesce(if(level = 'country', -shortfall, shortfall) * last_value / size, 0)
           AS adjusted
FROM (
    SELECT *, sum(last_value) OVER one_day AS size,
           sum(raw) FILTER (level = 'country') OVER one_day
               - sum(raw) FILTER (level = 'province') OVER one_day AS shortfall
    FROM (
        SELECT 'province' AS level, * FROM ({PROVINCE_STEPS_SQL})
        UNION ALL
        SELECT 'country', *
        FROM ({forecast_steps_sql(last_listed_rows_sql(BUILD_FEATURES_BY_COUNTRY_SQL), ALIGNED_SLOTS)})
    )
    WINDOW one_day AS (PARTITION BY metric, country, date)
)
"""

SEED_PROVINCE_SHARE_SQL = f"""
SELECT country, seed.province AS seed_province, seed_date, seed.lag_1 AS seed_value,
       count(DISTINCT day.province) AS n_provinces,
       sum(value) FILTER (date = seed_date) AS country_value, seed_value / country_value AS share
FROM ({FORECAST_SEEDS_SQL}) seed JOIN ({BUILD_FEATURES_SQL}) AS day USING (metric, country)
WHERE metric = 'confirmed'
GROUP BY country, seed.province, seed_date, seed.lag_1
"""
