"""DuckDB SQL equivalent of the PageRank centrality scores."""

from reelmill.plans.people_sql import CREDITS_CTE

_PAGERANK_ITERATIONS_CTE = ",\n".join(f"""scores_{step + 1} AS MATERIALIZED (
    SELECT person_id, count(*) AS films, 0.15 / count(*) OVER () + 0.85 * sum(received) AS score
    FROM (SELECT person_id, avg(score / films) OVER (PARTITION BY doc_id) AS received
          FROM members JOIN scores_{step} USING (person_id))
    GROUP BY person_id)""" for step in range(10))

PERSON_INFLUENCE = f"""{CREDITS_CTE},
members AS MATERIALIZED (SELECT DISTINCT doc_id, person_id FROM credits),
scores_0 AS (SELECT person_id, count(*) AS films, 1 / count(*) OVER () AS score FROM members GROUP BY person_id),
{_PAGERANK_ITERATIONS_CTE}
SELECT person_id, films, score FROM scores_10"""
