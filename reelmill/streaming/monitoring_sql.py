"""DuckDB reference queries for the results of the crawl monitors after all input is processed."""

from reelmill.plans.crawl_sql import RESPONSES_CTE

CRAWL_HEALTH = f"""{RESPONSES_CTE},
delivered AS (SELECT *, coalesce(status = 200 AND body IS NOT NULL, false) AS has_content FROM landed)
SELECT date_trunc('hour', fetched_at) AS hour_start, kind, count(*) AS responses,
       count(*) FILTER (status = 404) AS absent, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (NOT has_content AND coalesce(status, 0) NOT IN (404, 429)) AS failed,
       count(*) FILTER (has_content AND captcha) AS captchas,
       count(*) FILTER (has_content AND broken AND NOT captcha) AS site_errors, count(*) FILTER (usable) AS ok
FROM delivered GROUP BY 1, 2"""

CRAWL_STALLS = """WITH attempts AS (SELECT DISTINCT response_id, run_id, url, fetched_at FROM responses),
marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY run_id, url ORDER BY fetched_at) + INTERVAL 60 SECOND
              AS starts
    FROM attempts),
bursts AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY run_id, url ORDER BY fetched_at) AS burst FROM marked)
SELECT run_id, url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts
FROM bursts GROUP BY run_id, url, burst HAVING count(*) >= 3"""
