"""DuckDB SQL equivalents of the ingestion jobs, run on views named after the input tables."""


def is_missing_sql(column: str) -> str:
    """Build a predicate that checks whether a column is null or NaN.

    Avoids ``isnan``, which DuckDB constant-folds to false based on Parquet statistics.
    """
    return f"coalesce(CAST({column} AS VARCHAR) LIKE '%nan', true)"


def parsed_date_sql(reports_query: str) -> str:
    """Build a query that adds a parsed ``date`` column to raw reports."""
    return rf"""
    SELECT *, CAST(CASE
        WHEN observation_date LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(observation_date, '\d\d?/\d\d?/\d\d\d\d')
            THEN try_strptime(observation_date, '%m/%d/%Y')
        WHEN regexp_full_match(observation_date, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(regexp_replace(observation_date, '(\d\d)$', '20\1'), '%m/%d/%Y')
        WHEN regexp_full_match(observation_date, '\d\d\d\d-\d\d-\d\d')
            THEN try_strptime(observation_date, '%Y-%m-%d')
        END AS DATE) AS date
    FROM ({reports_query})
    """


def all_cleaned_sql(reports_query: str) -> str:
    """Build a query that cleans raw reports without dropping any rows or columns."""
    return f"""
    SELECT * REPLACE (
        coalesce(province, 'Others') AS province,
        CASE country
            WHEN 'US' THEN 'United States'
            WHEN 'Mainland China' THEN 'China'
            WHEN 'Viet Nam' THEN 'Vietnam'
            WHEN 'UK' THEN 'United Kingdom'
            WHEN 'South Korea' THEN 'Korea, South'
            WHEN 'Taiwan, China' THEN 'Taiwan'
            WHEN 'Hong Kong SAR, China' THEN 'Hong Kong'
            ELSE country
        END AS country,
        if({is_missing_sql("confirmed")}, 0, confirmed) AS confirmed,
        if({is_missing_sql("deaths")}, 0, deaths) AS deaths,
        if({is_missing_sql("recovered")}, 0, recovered) AS recovered
    ), 'COVID_2019' AS outbreak, dated.country AS delivered_country
    FROM ({parsed_date_sql(reports_query)}) dated
    """


def cleaned_sql(reports_query: str) -> str:
    """Build a query for cleaned reports, excluding those with an unparseable date."""
    return f"FROM ({all_cleaned_sql(reports_query)}) WHERE observation_date IS NULL OR date IS NOT NULL"


def keyed_sql(reports_query: str) -> str:
    """Build a query for cleaned reports with a non-null country and date."""
    return f"FROM ({cleaned_sql(reports_query)}) WHERE country IS NOT NULL AND date IS NOT NULL"


CLEANED_REPORTS_SQL = cleaned_sql("FROM observations")
KEYED_REPORTS_SQL = keyed_sql("FROM observations")

CLEAN_OBSERVATIONS_SQL = f"""
SELECT row_id, outbreak, province, country, date, confirmed, deaths, recovered
FROM ({CLEANED_REPORTS_SQL})
"""

SORT_OBSERVATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY delivered_country NULLS LAST, province, date NULLS LAST, row_id)
           AS position,
       row_id, country, province, date
FROM ({CLEANED_REPORTS_SQL})
"""

RELOAD_OBSERVATION_FILES_SQL = """
SELECT observation_date, province, country, confirmed, deaths, recovered FROM observations
"""

LOAD_COUNTRIES_SQL = r"""
SELECT name AS dim_country, line_no, region, population, area, density, income,
       count(*) OVER (PARTITION BY name) AS times_listed
FROM (
    SELECT *, regexp_replace(dim_country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name
    FROM countries
)
WHERE name <> ''
QUALIFY line_no = min(line_no) OVER (PARTITION BY name)
"""

VALIDATED_LINES_SQL = r"""
WITH files AS (
    SELECT file_id, coalesce(csv_text, '') = '' AS is_empty,
           regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n')
               AS lines
    FROM observation_files
), lines AS (
    SELECT file_id, is_empty, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no,
           unnest(lines) AS raw_line
    FROM files
), split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN part LIKE '"%' THEN replace(part[2:-3], '""', '"') ELSE rtrim(part, ',') END
        FOR part IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
    FROM lines
), headers AS (
    SELECT file_id, fields AS titles, coalesce(list_sort([
        title FOR title IN fields IF list_contains(needed, title)
    ]) = list_sort(needed), false) AS is_usable
    FROM (
        SELECT *, ['ObservationDate', 'Province/State', 'Country/Region',
                   'Confirmed', 'Deaths', 'Recovered'] AS needed
        FROM split WHERE line_no = 1
    )
), named AS (
    SELECT *,
           fields[list_position(titles, 'ObservationDate')] AS observation_date,
           fields[list_position(titles, 'Province/State')] AS province,
           fields[list_position(titles, 'Country/Region')] AS country,
           fields[list_position(titles, 'Confirmed')] AS confirmed,
           fields[list_position(titles, 'Deaths')] AS deaths,
           fields[list_position(titles, 'Recovered')] AS recovered
    FROM split JOIN headers USING (file_id)
    WHERE CASE WHEN is_usable THEN line_no > 1 AND raw_line <> '' ELSE line_no = 1 END
)
SELECT *, CASE
    WHEN is_empty THEN 'empty_file'
    WHEN NOT is_usable THEN 'bad_header'
    WHEN len(fields) IS DISTINCT FROM len(titles) THEN 'bad_fields'
    WHEN NOT list_bool_and([
        regexp_full_match(text, '(NaN|-?\d+(\.\d+)?)?') FOR text IN [confirmed, deaths, recovered]
    ]) THEN 'bad_count'
END AS reason
FROM named
"""

INGEST_OBSERVATION_FILES_SQL = f"""
SELECT file_id, line_no,
       nullif(observation_date, '') AS observation_date,
       nullif(province, '') AS province,
       nullif(country, '') AS country,
       TRY_CAST(nullif(confirmed, 'NaN') AS DOUBLE) AS confirmed,
       TRY_CAST(nullif(deaths, 'NaN') AS DOUBLE) AS deaths,
       TRY_CAST(nullif(recovered, 'NaN') AS DOUBLE) AS recovered
FROM ({VALIDATED_LINES_SQL})
WHERE reason IS NULL
"""

QUARANTINE_FILE_RECORDS_SQL = f"""
SELECT file_id, line_no, reason, CASE WHEN NOT is_empty THEN raw_line END AS raw_line
FROM ({VALIDATED_LINES_SQL})
WHERE reason IS NOT NULL
"""
