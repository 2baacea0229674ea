"""DuckDB reference SQL for the feature jobs, over views named after the input tables."""

from tallycast.plans.ingest_sql import KEYED_REPORTS_SQL, LOAD_COUNTRIES_SQL


def values_sql(
    reports_query: str,
    confirmed_province: str = "province",
    other_province: str = "'all'",
) -> str:
    """Return SQL for positive daily totals, grouped by each metric's province expression."""
    province_exprs = {
        "confirmed": confirmed_province,
        "deaths": other_province,
        "recovered": other_province,
    }
    totals_query = " UNION ALL ".join(f"""
        SELECT '{metric}' AS metric, country, {province_expr} AS province, date, sum({metric}) AS value
        FROM reports GROUP BY 1, 2, 3, 4 HAVING sum({metric}) > 0
        """ for metric, province_expr in province_exprs.items())
    return f"WITH reports AS MATERIALIZED ({reports_query}) {totals_query}"


def enriched_sql(query: str) -> str:
    """Return SQL that left-joins country attributes to the rows of ``query``."""
    return f"""
    SELECT facts.*, coalesce(dim_country, 'Undefined') AS dim_country,
           coalesce(region, 'Others') AS region, population, area, density, income
    FROM ({query}) facts LEFT JOIN ({LOAD_COUNTRIES_SQL}) listed ON country = listed.dim_country
    """


def features_sql(values_query: str) -> str:
    """Return SQL that builds feature rows from the series values in ``values_query``."""
    return f"""
    SELECT metric, 'COVID_2019' AS outbreak, country, province, date, value, dim_country, region,
           value / 200000 AS value_scaled,
           CAST(month(date) AS INTEGER) AS month,
           CAST(week(date) AS INTEGER) AS week,
           lag(value, 5, 0) OVER series AS lag_5,
           lag(value, 4, 0) OVER series AS lag_4,
           lag(value, 3, 0) OVER series AS lag_3,
           lag(value, 2, 0) OVER series AS lag_2,
           lag(value, 1, 0) OVER series AS lag_1,
           lag_5 / 200000 AS scaled_lag_5,
           lag_4 / 200000 AS scaled_lag_4,
           lag_3 / 200000 AS scaled_lag_3,
           lag_2 / 200000 AS scaled_lag_2,
           lag_1 / 200000 AS scaled_lag_1,
           0 AS outbreak_enc,
           CAST(dense_rank() OVER (one_metric ORDER BY country) - 1 AS INTEGER) AS country_enc,
           CAST(dense_rank() OVER (one_metric ORDER BY region) - 1 AS INTEGER) AS region_enc
    FROM ({enriched_sql(values_query)})
    WINDOW series AS (PARTITION BY metric, country, province ORDER BY date),
           one_metric AS (PARTITION BY metric)
    """


def dictionaries_sql(features_query: str) -> str:
    """Return SQL that builds label dictionaries from the feature rows in ``features_query``."""
    return f"""
    SELECT metric, field, label,
           CAST(rank() OVER (PARTITION BY metric, field ORDER BY label) - 1 AS INTEGER) AS code,
           count(*) AS n_rows
    FROM (
        SELECT metric, unnest(['outbreak', 'country', 'region']) AS field,
               unnest([outbreak, country, region]) AS label
        FROM ({features_query})
    )
    GROUP BY metric, field, label
    """


SUM_BY_PROVINCE_SQL = f"""
SELECT country, province, date, sum(confirmed) AS confirmed, sum(deaths) AS deaths,
       sum(recovered) AS recovered, count(*) AS n_reports
FROM ({KEYED_REPORTS_SQL})
GROUP BY country, province, date
"""

SUM_BY_COUNTRY_SQL = f"""
SELECT country, date, sum(confirmed) AS confirmed, sum(deaths) AS deaths,
       sum(recovered) AS recovered, count(*) AS n_reports
FROM ({KEYED_REPORTS_SQL})
GROUP BY country, date
"""

SERIES_VALUES_SQL = values_sql(KEYED_REPORTS_SQL)
ENRICH_COUNTRY_SQL = enriched_sql(SERIES_VALUES_SQL)

ROLLING_MEANS_SQL = f"""
WITH series_values AS MATERIALIZED ({SERIES_VALUES_SQL})
SELECT metric, country, province, date, value,
       CAST(count(*) FILTER (back BETWEEN 1 AND 7) AS INTEGER) AS n_7,
       coalesce(avg(earlier) FILTER (back BETWEEN 1 AND 7), 0) AS mean_7,
       CAST(count(*) FILTER (back BETWEEN 1 AND 14) AS INTEGER) AS n_14,
       coalesce(avg(earlier) FILTER (back BETWEEN 1 AND 14), 0) AS mean_14,
       CAST(count(*) FILTER (back BETWEEN 1 AND 28) AS INTEGER) AS n_28,
       coalesce(avg(earlier) FILTER (back BETWEEN 1 AND 28), 0) AS mean_28
FROM (
    SELECT own.*, own.date - other.date AS back, other.value AS earlier
    FROM series_values own JOIN series_values other USING (metric, country, province)
)
GROUP BY metric, country, province, date, value
"""

BUILD_FEATURES_SQL = features_sql(SERIES_VALUES_SQL)
BUILD_FEATURES_BY_COUNTRY_SQL = features_sql(
    values_sql(KEYED_REPORTS_SQL, "'all'", "'all'")
)
BUILD_FEATURES_BY_PROVINCE_SQL = features_sql(
    values_sql(KEYED_REPORTS_SQL, "province", "province")
)

LABEL_DICTIONARIES_SQL = dictionaries_sql(BUILD_FEATURES_SQL)

RELOAD_FEATURE_FILES_SQL = f"""
SELECT metric, country, province, date, value, features.region, density, week,
       scaled_lag_5, scaled_lag_4, scaled_lag_3, scaled_lag_2, scaled_lag_1
FROM ({BUILD_FEATURES_SQL}) features
LEFT JOIN ({LOAD_COUNTRIES_SQL}) listed ON country = listed.dim_country
"""

TRAINABLE_FEATURES_SQL = f"""
FROM ({BUILD_FEATURES_SQL})
WHERE list_unique([lag_5, lag_4, lag_3, lag_2, lag_1]) > 1
"""

TRAINING_ROWS_SQL = f"""
SELECT metric, country, province, date, outbreak_enc, region_enc, month, week,
       lag_5, lag_4, lag_3, lag_2, lag_1, value
FROM ({TRAINABLE_FEATURES_SQL})
"""
