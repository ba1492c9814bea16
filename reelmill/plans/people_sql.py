"""DuckDB SQL equivalents of the exact (non-approximate) people reports."""

from reelmill.plans.common_sql import DOCS_CTE

CREDITS_CTE = f"""WITH {DOCS_CTE},
credits AS (
    SELECT doc_id, year, site, credit.personId AS person_id, credit.professionKey AS profession
    FROM (SELECT *, unnest(persons) AS credit FROM docs) WHERE credit.personId IS NOT NULL)"""

PERSON_CAREERS = f"""{CREDITS_CTE}
SELECT person_id, count(*) AS credits, count(DISTINCT doc_id) AS films,
       first(profession ORDER BY uses DESC, profession) AS profession, min(year) AS first_year,
       max(year) AS last_year, avg(site) FILTER (mention = 1) AS mean_rating
FROM (SELECT *, count(profession) OVER (PARTITION BY person_id, profession) AS uses,
             row_number() OVER (PARTITION BY person_id, doc_id) AS mention FROM credits)
GROUP BY person_id"""

DIRECTOR_ACTOR_PAIRS = f"""{CREDITS_CTE},
roles AS (
    SELECT DISTINCT * FROM credits
    WHERE doc_id IN (SELECT min(doc_id) FROM docs WHERE film_id IS NOT NULL GROUP BY film_id))
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS films, avg(d.site) AS mean_rating
FROM roles d JOIN roles a USING (doc_id)
WHERE d.profession = 'DIRECTOR' AND a.profession = 'ACTOR' AND d.person_id <> a.person_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
