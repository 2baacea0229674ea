"""DuckDB SQL equivalents of the data quality jobs, run on views named after the input tables."""

from tallycast.plans.features_sql import (
    SERIES_VALUES_SQL,
    SUM_BY_COUNTRY_SQL,
    SUM_BY_PROVINCE_SQL,
    TRAINING_ROWS_SQL,
)
from tallycast.plans.ingest_sql import (
    CLEANED_REPORTS_SQL,
    KEYED_REPORTS_SQL,
    LOAD_COUNTRIES_SQL,
    parsed_date_sql,
    is_missing_sql,
)

VALIDATE_OBSERVATIONS_SQL = f"""
SELECT *, issue IN ('missing_date', 'unreadable_date', 'missing_country') AS is_dropped
FROM (
    SELECT row_id,
           unnest(['observation_date', 'country', 'province', 'confirmed', 'deaths', 'recovered'])
               AS column_name,
           unnest([
               CASE WHEN observation_date IS NULL THEN 'missing_date'
                    WHEN date IS NULL THEN 'unreadable_date' END,
               CASE WHEN country IS NULL THEN 'missing_country' END,
               CASE WHEN province IS NULL THEN 'missing_province' END
           ] || [
               CASE WHEN {is_missing_sql("n")} THEN 'missing_count'
                    WHEN n < 0 THEN 'negative_count' END
               FOR n IN [confirmed, deaths, recovered]
           ]) AS issue
    FROM ({parsed_date_sql("FROM observations")})
)
WHERE issue IS NOT NULL
"""

DUPLICATE_OBSERVATIONS_SQL = f"""
SELECT country, province, date, count(*) AS n_reports, min(row_id) AS first_row_id,
       count(DISTINCT (confirmed, deaths, recovered)) AS n_versions,
       count(DISTINCT delivered_country) AS n_spellings,
       sum(confirmed) AS confirmed_sum, max(confirmed) AS confirmed_max
FROM ({KEYED_REPORTS_SQL})
GROUP BY country, province, date
HAVING count(*) > 1
"""

FORECAST_COVERAGE_SQL = f"""
SELECT metric, country,
       CASE WHEN count(line_no) = 0 THEN 'unlisted'
            WHEN count(date) = 0 THEN 'no_history'
            ELSE 'forecast' END AS status,
       count(DISTINCT province) AS n_series, count(date) AS n_rows, max(date) AS last_date
FROM ({SERIES_VALUES_SQL}) FULL JOIN (
    SELECT unnest(['confirmed', 'deaths', 'recovered']) AS metric, dim_country AS country, line_no
    FROM ({LOAD_COUNTRIES_SQL})
) USING (metric, country)
GROUP BY ALL
"""

TRAINING_ROW_FUNNEL_SQL = f"""
SELECT metric,
       (SELECT count(*) FROM observations) AS n_raw,
       (SELECT count(*) FROM ({CLEANED_REPORTS_SQL})) AS n_clean,
       (SELECT count(*) FROM ({KEYED_REPORTS_SQL})) AS n_keyed,
       CASE WHEN metric = 'confirmed' THEN (SELECT count(*) FROM ({SUM_BY_PROVINCE_SQL}))
            ELSE (SELECT count(*) FROM ({SUM_BY_COUNTRY_SQL})) END AS n_summed,
       coalesce(positive.n, 0) AS n_positive,
       coalesce(trainable.n, 0) AS n_trainable
FROM (SELECT unnest(['confirmed', 'deaths', 'recovered']) AS metric)
LEFT JOIN (SELECT metric, count(*) n FROM ({SERIES_VALUES_SQL}) GROUP BY 1) positive USING (metric)
LEFT JOIN (SELECT metric, count(*) n FROM ({TRAINING_ROWS_SQL}) GROUP BY 1) trainable USING (metric)
"""

SERIES_PROFILE_SQL = f"""
SELECT metric, country, province, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_days, max(date) - min(date) + 1 - count(*) AS n_missing_days,
       arg_max(value, date) AS last_value, max(value) AS max_value,
       first(date ORDER BY value DESC, date) AS max_date,
       CAST(max(max(date)) OVER () - max(date) AS INTEGER) AS days_stale
FROM ({SERIES_VALUES_SQL})
GROUP BY metric, country, province
"""

NEIGHBOURING_VALUES_SQL = f"""
SELECT *, lag(date) OVER series AS previous_date, lag(value) OVER series AS previous_value,
       lead(date) OVER series IS NULL AS ends_series,
       max(value) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_before
FROM ({SERIES_VALUES_SQL})
WINDOW series AS (PARTITION BY metric, country, province ORDER BY date)
"""

REPORTING_GAPS_SQL = f"""
SELECT metric, country, province, previous_date + 1 AS gap_start, date - 1 AS gap_end,
       CAST(date - previous_date - 1 AS INTEGER) AS n_days,
       previous_value AS value_before, value AS value_after
FROM ({NEIGHBOURING_VALUES_SQL})
WHERE date - previous_date > 1
"""

COUNT_DECREASES_SQL = f"""
SELECT metric, country, province, date, value, previous_date, previous_value,
       previous_value - value AS decrease, peak_before
FROM ({NEIGHBOURING_VALUES_SQL})
WHERE value < previous_value
"""

COUNT_SPIKES_SQL = f"""
SELECT *, lag(value) OVER series AS value_before, lead(value) OVER series AS value_after,
       CAST(count(*) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS INTEGER)
           AS n_later_rows
FROM ({SERIES_VALUES_SQL})
WINDOW series AS (PARTITION BY metric, country, province ORDER BY date)
QUALIFY value >= 5 * value_before AND value >= 5 * value_after
"""

PLATEAU_RUNS_SQL = f"""
SELECT metric, country, province, min(date) AS start_date, max(date) AS end_date, value,
       count(*) AS n_rows, count(*) - if(bool_or(ends_series), 5, 4) AS n_untrainable
FROM (
    SELECT *, count(*) FILTER (value IS DISTINCT FROM previous_value) OVER series AS run
    FROM ({NEIGHBOURING_VALUES_SQL})
    WINDOW series AS (PARTITION BY metric, country, province ORDER BY date)
)
GROUP BY metric, country, province, run, value
HAVING count(*) >= 5
"""

GAP_PLATEAU_OVERLAPS_SQL = f"""
SELECT country, gap.metric AS gap_metric, gap.province AS gap_province, gap_start, gap_end,
       run.metric AS plateau_metric, run.province AS plateau_province,
       start_date AS plateau_start, end_date AS plateau_end,
       CAST(least(gap_end, end_date) - greatest(gap_start, start_date) + 1 AS INTEGER) AS n_days
FROM ({REPORTING_GAPS_SQL}) gap JOIN ({PLATEAU_RUNS_SQL}) run USING (country)
WHERE gap.metric <> run.metric AND gap_start <= end_date AND start_date <= gap_end
"""
