"""DuckDB SQL equivalents of the exact summary jobs, over views named after the input tables."""

from tallycast.plans.features_sql import BUILD_FEATURES_BY_PROVINCE_SQL
from tallycast.plans.ingest_sql import KEYED_REPORTS_SQL

WEEKLY_REGION_INCREASE_SQL = f"""
SELECT metric, region, CAST(isoyear(date) AS INTEGER) AS iso_year, week,
       sum(value - lag_1) AS increase, count(DISTINCT (country, province)) AS n_series
FROM ({BUILD_FEATURES_BY_PROVINCE_SQL})
GROUP BY ALL
"""

REPORTING_DELAY_SQL = f"""
SELECT country, count(*) AS n_reports, max(delay) AS max_delay, quantile_disc(delay, 0.5) AS p50,
       quantile_disc(delay, 0.95) AS p95, quantile_disc(delay, 0.99) AS p99
FROM (
    SELECT country, CAST(CAST(last_update AS DATE) - date AS INTEGER) AS delay
    FROM ({KEYED_REPORTS_SQL})
    WHERE last_update IS NOT NULL
)
GROUP BY country
"""
