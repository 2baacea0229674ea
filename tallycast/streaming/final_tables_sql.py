"""DuckDB reference queries for the streaming jobs' tables after all input is processed.

The other streaming jobs produce the same final tables as a batch job and reuse its SQL.
"""

from tallycast.plans.features_sql import BUILD_FEATURES_SQL
from tallycast.plans.forecasts_sql import FORECAST_PROVINCES_SQL
from tallycast.plans.ingest_sql import INGEST_OBSERVATION_FILES_SQL, cleaned_sql
from tallycast.plans.updates_sql import LATEST_UPDATES_SQL

CLEAN_RECORDS_SQL = f"""
SELECT file_id, line_no, outbreak, province, country, date, confirmed, deaths, recovered
FROM ({cleaned_sql(INGEST_OBSERVATION_FILES_SQL)})
"""

SERIES_STATE_SQL = f"""
SELECT metric, country, province, date AS last_date, value, lag_5, lag_4, lag_3, lag_2, lag_1,
       count(*) OVER series AS n_days
FROM ({BUILD_FEATURES_SQL})
WINDOW series AS (PARTITION BY metric, country, province)
QUALIFY date = max(date) OVER series
"""

FORECAST_ERRORS_SQL = f"""
SELECT metric, country, province, date, step, forecast,
       CASE metric WHEN 'confirmed' THEN confirmed WHEN 'deaths' THEN deaths ELSE recovered END
           AS actual,
       forecast - actual AS error
FROM ({FORECAST_PROVINCES_SQL}) JOIN ({LATEST_UPDATES_SQL}) USING (country, province, date)
WHERE actual > 0
"""
