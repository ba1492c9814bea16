"""DuckDB reference query for the films assembled by streaming ingestion after all input is processed."""

from reelmill.plans.assemble_sql import first_response_sql
from reelmill.plans.crawl_sql import RESPONSES_CTE

ASSEMBLED_ANSWERS = f"""{RESPONSES_CTE},
requested AS (SELECT DISTINCT film_ref, try_cast(film_ref AS BIGINT) AS film_id FROM landed)
SELECT c.film_id, p.response_id AS film_response, r.response_id AS reviews_response, s.response_id AS staff_response,
       p.name, len(s.members)::INT AS persons
FROM (FROM requested ANTI JOIN stored USING (film_id)) c JOIN {first_response_sql("payloads")} p USING (film_ref)
JOIN {first_response_sql("reviews")} r USING (film_ref) JOIN {first_response_sql("staff")} s USING (film_ref)
WHERE c.film_id BETWEEN 0 AND 2000000 AND c.film_id::TEXT = film_ref"""
