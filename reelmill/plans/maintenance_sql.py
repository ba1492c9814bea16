"""DuckDB SQL queries that reproduce the results of the maintenance jobs."""

from reelmill.plans.common_sql import json_elements_sql
from reelmill.plans.crawl_sql import RESPONSES_CTE
from reelmill.plans.snapshots_sql import SNAPSHOT_LINES_CTE

KEPT_DOCUMENTS = """WITH grouped AS (
    SELECT _id, data.filmId AS film_id, struct_pack(data, rating, review, budget, persons) AS content,
           if(data.filmId IS NULL, _id, min(_id) OVER (PARTITION BY data.filmId)) AS kept_id
    FROM films)
SELECT k._id AS doc_id, k.film_id, count(*) AS copies, bool_or(c.content IS DISTINCT FROM k.content) AS conflicting
FROM grouped c JOIN grouped k ON k._id = c.kept_id GROUP BY 1, 2"""

LATEST_RATINGS = f"""{RESPONSES_CTE},
before AS (
    SELECT data.filmId AS film_id, f.rating.rating AS rating, f.rating.ratingImdb AS rating_imdb,
           f.rating.ratingFilmCritics AS critics
    FROM films f WHERE data.filmId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1),
newest AS (
    SELECT * FROM payloads WHERE film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT film_id, n.rating, n.rating_imdb, n.critics, n.fetched_at,
       CASE WHEN b.film_id IS NULL THEN 'inserted'
            WHEN n.rating IS DISTINCT FROM b.rating OR n.rating_imdb IS DISTINCT FROM b.rating_imdb
                 OR n.critics IS DISTINCT FROM b.critics THEN 'updated' ELSE 'unchanged' END AS action
FROM newest n LEFT JOIN before b USING (film_id)
UNION ALL
SELECT *, NULL, 'unchanged' FROM before ANTI JOIN newest USING (film_id)"""

RATING_HISTORY = f"""{RESPONSES_CTE},
marked AS (
    SELECT *, row_number() OVER w = 1 OR rating IS DISTINCT FROM lag(rating) OVER w AS starts
    FROM payloads WHERE film_id IS NOT NULL WINDOW w AS (PARTITION BY film_id ORDER BY fetched_at, response_id)),
versions AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY film_id ORDER BY fetched_at, response_id)::INT AS version FROM marked)
SELECT film_id, version, min(rating) AS rating, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY film_id ORDER BY version) AS valid_to, count(*) AS observations
FROM versions GROUP BY film_id, version"""

COUNTS_AFTER_RESTORE = f"""{SNAPSHOT_LINES_CTE},
entries AS (
    SELECT unnest([c.country FOR c IN data.countries]) AS country, false AS is_new FROM films
    UNION ALL
    SELECT unnest([c ->> '$.country' FOR c IN {json_elements_sql("doc", "$.data.countries")}]), true FROM added)
SELECT country, count(*) FILTER (NOT is_new) AS films_before, count(*) FILTER (is_new) AS films_added,
       count(*) AS films_after
FROM entries WHERE country IS NOT NULL GROUP BY country"""
