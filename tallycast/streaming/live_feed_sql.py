"""DuckDB reference queries for the watermarked jobs' tables after the full live feed is read."""

from tallycast.plans.ingest_sql import all_cleaned_sql

CLEAN_DELIVERIES_SQL = all_cleaned_sql("FROM live_updates")

CLASSIFIED_DELIVERIES_SQL = f"""
SELECT *, coalesce(fault, if(first_id = update_id, 'accepted', 'resent')) AS status
FROM (
    SELECT *, first(update_id) OVER (
        PARTITION BY fault, country, province, date, last_update, confirmed, deaths, recovered
        ORDER BY received_at, update_id
    ) AS first_id
    FROM (
        SELECT *, CASE WHEN country IS NULL OR date IS NULL OR received_at < date THEN 'unusable'
                       WHEN received_at >= date + INTERVAL 72 HOURS THEN 'late' END AS fault
        FROM ({CLEAN_DELIVERIES_SQL})
    )
)
"""

DELIVERY_LEDGER_SQL = f"""
SELECT update_id, country, province, date, status,
       if(status = 'resent', first_id, NULL) AS original_id
FROM ({CLASSIFIED_DELIVERIES_SQL})
"""

BULLETINS_SQL = f"""
SELECT country, date, sum(confirmed) FILTER (wins) AS confirmed,
       sum(deaths) FILTER (wins) AS deaths, sum(recovered) FILTER (wins) AS recovered,
       count(*) FILTER (wins) AS n_provinces, count(*) AS n_accepted
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY country, province, date ORDER BY last_update DESC NULLS LAST, update_id DESC
    ) = 1 AS wins
    FROM ({CLASSIFIED_DELIVERIES_SQL})
    WHERE status = 'accepted'
)
WHERE date + INTERVAL 72 HOURS <= (SELECT max(received_at) FROM live_updates)
GROUP BY country, date
"""

SILENCE_ALERTS_SQL = f"""
SELECT update_id, country, province, CAST(deadline AS DATE) AS alert_date, next_update_id
FROM (
    SELECT *, received_at + INTERVAL 96 HOURS AS deadline,
           lead(update_id) OVER place AS next_update_id,
           coalesce(lead(received_at) OVER place, max(received_at) OVER ()) AS silent_until
    FROM ({CLEAN_DELIVERIES_SQL})
    WINDOW place AS (PARTITION BY country, province ORDER BY received_at, update_id)
)
WHERE country IS NOT NULL AND silent_until > deadline
"""
