"""DuckDB SQL reference query for the films added by the crawl load."""

from reelmill.plans.crawl_sql import RESPONSES_CTE


def first_response_sql(table_name: str) -> str:
    return f"(SELECT * FROM {table_name} QUALIFY row_number() OVER (PARTITION BY film_ref ORDER BY response_id) = 1)"


ASSEMBLED_FILMS = f"""{RESPONSES_CTE},
listed AS (SELECT try_cast(segment AS BIGINT) AS film_id FROM links WHERE regexp_full_match(segment, '[0-9]+')),
candidates AS (
    SELECT DISTINCT film_id, film_id::TEXT AS film_ref FROM listed ANTI JOIN stored USING (film_id)
    WHERE film_id <= 2000000),
readable AS (
    SELECT *, try_cast(coalesce([i.value FOR i IN items IF i.class = 'all'][-1], '0') AS INT) AS all_count
    FROM review_items
    WHERE len([1 FOR i IN items IF i.value IS NULL
               OR (i.class IN ('all', 'pos', 'neg', 'neut') AND NOT regexp_full_match(i.value, '[0-9]+'))]) = 0)
SELECT c.film_id, p.name, p.year, p.rating, r.all_count AS reviews, len(s.members)::INT AS persons
FROM candidates c JOIN {first_response_sql("payloads")} p USING (film_ref)
JOIN {first_response_sql("readable")} r USING (film_ref) JOIN {first_response_sql("staff")} s USING (film_ref)"""
