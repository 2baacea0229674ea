"""DuckDB reference queries that the tests use to validate the output of some corpus jobs."""

from tallycast.llm.jobs import BLOCKED_HOSTS, URL_RULES

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
listed(host) AS (SELECT unnest({list(BLOCKED_HOSTS)})),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(host, '([^@]*?)[.]?(:[0-9]*)?$', 1) AS site
    FROM pages
),
judged AS (
    SELECT u.*, r.host || r.path AS rule, r.verdict,
        EXISTS (FROM listed l WHERE ends_with('.' || u.site, '.' || l.host)) AS host_listed
    FROM urls u
    LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(host_listed, 'block', 'allow')) AS verdict, host_listed
FROM judged
"""
