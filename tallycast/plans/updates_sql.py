"""DuckDB SQL equivalents of the update jobs, over views named after the input tables."""

from tallycast.plans.features_sql import (
    LABEL_DICTIONARIES_SQL,
    SUM_BY_PROVINCE_SQL,
    dictionaries_sql,
    features_sql,
    values_sql,
)
from tallycast.plans.forecasts_sql import (
    FORECAST_COUNTRIES_SQL,
    SHIFTED_SLOTS,
    country_forecast_sql,
)
from tallycast.plans.ingest_sql import keyed_sql

LATEST_UPDATES_SQL = f"""
SELECT country, province, date, confirmed, deaths, recovered, update_id
FROM ({keyed_sql("FROM observation_updates")})
QUALIFY row_number() OVER (
    PARTITION BY country, province, date ORDER BY last_update DESC NULLS LAST, update_id DESC
) = 1
"""

UPSERT_OBSERVATIONS_SQL = f"""
SELECT country, province, date,
       coalesce(winner.confirmed, stored.confirmed) AS confirmed,
       coalesce(winner.deaths, stored.deaths) AS deaths,
       coalesce(winner.recovered, stored.recovered) AS recovered,
       update_id
FROM ({SUM_BY_PROVINCE_SQL}) AS stored
FULL JOIN ({LATEST_UPDATES_SQL}) winner USING (country, province, date)
"""

REFRESH_FEATURES_SQL = features_sql(values_sql(UPSERT_OBSERVATIONS_SQL))

REFRESH_FORECASTS_SQL = f"""
SELECT metric, country, date, earlier.forecast AS old_forecast, later.forecast AS new_forecast,
       CASE WHEN old_forecast IS NULL THEN 'added'
            WHEN new_forecast IS NULL THEN 'removed'
            WHEN old_forecast = new_forecast THEN 'same'
            ELSE 'changed' END AS status
FROM ({FORECAST_COUNTRIES_SQL}) earlier
FULL JOIN ({country_forecast_sql(REFRESH_FEATURES_SQL, SHIFTED_SLOTS)}) later
USING (metric, country, date)
"""

LABEL_CODE_CHANGES_SQL = f"""
SELECT metric, field, label, earlier.code AS old_code, later.code AS new_code,
       CASE WHEN old_code IS NULL THEN 'added'
            WHEN new_code IS NULL THEN 'removed'
            WHEN old_code = new_code THEN 'same'
            ELSE 'moved' END AS status
FROM ({LABEL_DICTIONARIES_SQL}) earlier
FULL JOIN ({dictionaries_sql(REFRESH_FEATURES_SQL)}) later USING (metric, field, label)
WHERE field <> 'outbreak'
"""
