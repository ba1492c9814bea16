"""DuckDB SQL equivalents of the crawl reports. They assume HTML with quoted attributes and no nested lists."""

from reelmill.plans.common_sql import (
    valid_json_sql,
    json_elements_sql,
    json_integer_sql,
    json_number_sql,
)


def _tag_pattern(name: str, css_class: str) -> str:
    return (
        rf"""<{name}(?:\s[^>]*)?\sclass\s*=\s*(?:"{css_class}"|''{css_class}'')[^>]*>"""
    )


def _extract_attribute_sql(tag: str, name: str) -> str:
    return rf"""regexp_extract_all({tag}, '^<[^>]*?\s{name}\s*=\s*("[^"]*"|''[^'']*'')', 1)[1][2:-2]"""


def _review_value_sql(css_class: str, default: str) -> str:
    return f"coalesce([i.value FOR i IN items IF i.class = '{css_class}'][-1], '{default}')"


def _unescape_html_sql(text: str) -> str:
    """Build SQL that decodes only the entities produced by basic HTML escaping."""
    for entity, character in {"quot": '"', "lt": "<", "gt": ">", "amp": "&"}.items():
        text = f"replace({text}, '&{entity};', '{character}')"
    return text


RESPONSES_CTE = rf"""WITH distinct_responses AS (SELECT DISTINCT * FROM responses),
landed AS MATERIALIZED (
    SELECT *, kind IN ('listing', 'reviews') AND contains(body, 'captcha') AS captcha,
           kind IN ('listing', 'reviews') AND regexp_matches(body, '{_tag_pattern("h1", "error-message__title")}') AS broken,
           coalesce(status = 200 AND body IS NOT NULL AND NOT captcha AND NOT broken, false) AS usable,
           coalesce(status = 404, false) AS absent, CASE WHEN usable THEN {valid_json_sql("body")} END AS doc
    FROM distinct_responses),
listings AS (
    SELECT *, [{_extract_attribute_sql("a", "href")}
               FOR a IN regexp_extract_all(body, '{_tag_pattern("a", "selection-film-item-meta__link")}')
               IF regexp_matches(a, '\shref\s*=')] AS hrefs
    FROM landed WHERE kind = 'listing' AND usable),
links AS (
    SELECT *, [s FOR s IN string_split(href, '/') IF s <> ''][-1] AS segment,
           CASE WHEN regexp_full_match(segment, '[0-9]{{1,18}}') THEN segment::BIGINT END AS film_id
    FROM (SELECT response_id, run_id, page, generate_subscripts(hrefs, 1)::INT AS position, unnest(hrefs) AS href
          FROM listings)),
review_lists AS (
    SELECT *, regexp_extract_all(if(absent, '', body), '(?s){_tag_pattern("ul", "resp_type")}(.*?)(?:</ul>|$)', 1) AS lists
    FROM landed WHERE kind = 'reviews' AND (usable OR absent)),
review_items AS (
    SELECT *, [struct_pack(class := {_extract_attribute_sql("'<li' || item", "class")},
                           value := regexp_extract_all(item, '(?s)<b(?:\s[^>]*)?>(.*?)</b>', 1)[1])
               FOR item IN flatten([regexp_split_to_array(l, '<li\b')[2:] FOR l IN lists])] AS items
    FROM review_lists),
reviews AS (
    SELECT response_id, film_ref,
           len([1 FOR i IN items IF i.value IS NULL
                OR (i.class IN ('all', 'pos', 'neg', 'neut') AND NOT regexp_full_match(i.value, '[0-9]{{1,9}}'))
           ]) = 0 AS valid,
           CASE WHEN valid THEN {_review_value_sql("all", "0")}::INT END AS all_count,
           CASE WHEN valid THEN {_review_value_sql("pos", "0")}::INT END AS positive_count,
           CASE WHEN valid THEN {_review_value_sql("neg", "0")}::INT END AS negative_count,
           CASE WHEN valid THEN {_review_value_sql("neut", "0")}::INT END AS neutral_count,
           CASE WHEN valid THEN {_review_value_sql("perc", "")} END AS positive_ratio
    FROM review_items),
payloads AS (
    SELECT *, {json_integer_sql("doc", "$.data.filmId")} AS film_id, doc ->> '$.data.nameRu' AS name,
           doc ->> '$.data.year' AS year, {json_number_sql("doc", "$.rating.rating")} AS rating,
           {json_number_sql("doc", "$.rating.ratingImdb")} AS rating_imdb, doc ->> '$.rating.ratingFilmCritics' AS critics
    FROM landed WHERE kind = 'film' AND json_type(doc, '$.data') = 'OBJECT'),
staff AS (
    SELECT *, if(absent, [], {json_elements_sql("doc", "$")}) AS members
    FROM landed WHERE kind = 'staff' AND (absent OR json_type(doc) = 'ARRAY')),
stored AS (SELECT DISTINCT data.filmId AS film_id FROM films WHERE data.filmId IS NOT NULL)"""

RESPONSE_OUTCOMES = f"""{RESPONSES_CTE}
SELECT response_id, kind,
       CASE WHEN status IS NULL OR (status = 200 AND body IS NULL) THEN 'error'
            WHEN kind IN ('film', 'staff') THEN CASE status WHEN 200 THEN 'ok' WHEN 401 THEN 'bad_key'
                                                     WHEN 404 THEN 'absent' WHEN 429 THEN 'throttled' ELSE 'error' END
            WHEN kind NOT IN ('listing', 'reviews') THEN 'error' WHEN absent THEN 'absent'
            WHEN status <> 200 THEN 'error' WHEN captcha THEN 'captcha' WHEN broken THEN 'site_error' ELSE 'ok'
       END AS outcome
FROM landed"""

LISTING_FILM_LINKS = (
    f"{RESPONSES_CTE} SELECT response_id, position, page, href, film_id FROM links"
)

SITE_ERROR_MESSAGES = f"""{RESPONSES_CTE}
SELECT response_id, run_id, url, fetched_at, nullif({_unescape_html_sql("title")}, '') AS message
FROM (SELECT *, regexp_extract(body, '{_tag_pattern("h1", "error-message__title")}([^<]*)', 1) AS title FROM landed)
WHERE status = 200 AND broken AND NOT captcha"""

LISTED_FILM_TITLES = rf"""{RESPONSES_CTE},
anchors AS (
    SELECT response_id, generate_subscripts(found, 1) AS position, unnest(found) AS a
    FROM (SELECT *, regexp_extract_all(body, '(?s){_tag_pattern("a", "selection-film-item-meta__link")}.*?(?:</a>|$)') AS found
          FROM listings))
SELECT try_cast(regexp_extract({_extract_attribute_sql("a", "href")}, '(?:^|/)([0-9]{{1,18}})/*$', 1) AS BIGINT) AS film_id,
       response_id, {_unescape_html_sql("regexp_replace(a, '<[^>]*>', '', 'g')")} AS title
FROM anchors WHERE film_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY response_id, position) = 1"""

LISTING_PAGE_TOTALS = rf"""{RESPONSES_CTE},
labelled AS (
    SELECT *, regexp_extract_all(body, '(?s){_tag_pattern("a", "paginator__page-number")}(.*?)</a>', 1)[-1] AS label
    FROM listings)
SELECT response_id, run_id, page, try_cast(regexp_extract(label, '^\s*([0-9]{{1,9}})\s*$', 1) AS INT) AS pages_total,
       coalesce(page >= pages_total, false) OR coalesce(page = end_page, false) AS is_last, len(hrefs)::INT AS links
FROM labelled LEFT JOIN crawl_runs USING (run_id)"""

LISTING_RUN_WINDOW = f"""{RESPONSES_CTE}
SELECT run_id, page, position, film_id FROM links JOIN crawl_runs USING (run_id)
WHERE response_id IN (SELECT min(response_id) FROM listings WHERE page IS NOT NULL GROUP BY run_id, page)
  AND [page, position] >= [greatest(start_page, 1), greatest(start_film, 1)]
  AND (end_page IS NULL OR [page, position] <= [end_page, least(greatest(end_film, 1), 50)])"""

REVIEW_COUNTS = f"{RESPONSES_CTE} SELECT * FROM reviews"

FILM_PAYLOADS = f"""{RESPONSES_CTE}
SELECT response_id, film_id, name, year, {json_integer_sql("doc", "$.data.ratingAgeLimits")}::INT AS age_limit,
       [c ->> '$.country' FOR c IN {json_elements_sql("doc", "$.data.countries")}] AS countries,
       [g ->> '$.genre' FOR g IN {json_elements_sql("doc", "$.data.genres")}] AS genres,
       rating, rating_imdb, critics, doc ->> '$.budget.budget' AS budget,
       {json_integer_sql("doc", "$.budget.grossWorld")} AS gross_world,
       {json_integer_sql("doc", "$.budget.grossRu")} AS gross_ru, {json_integer_sql("doc", "$.budget.grossUsa")} AS gross_usa
FROM payloads"""

FILM_STAFF = f"""{RESPONSES_CTE}
SELECT response_id, number, film_ref, {json_integer_sql("member", "$.staffId")} AS person_id,
       member ->> '$.nameRu' AS name_ru, member ->> '$.nameEn' AS name_en, member ->> '$.description' AS description,
       member ->> '$.professionText' AS profession_text, member ->> '$.professionKey' AS profession_key
FROM (SELECT response_id, film_ref, generate_subscripts(members, 1)::INT AS number, unnest(members) AS member
      FROM staff)"""

CRAWL_FETCH_PLAN = f"""{RESPONSES_CTE}
SELECT film_id, count(*) OVER (PARTITION BY film_id) AS listings, response_id, position,
       CASE WHEN film_id IN (FROM stored) THEN 'stored' WHEN film_id > 2000000 THEN 'too_large' ELSE 'fetch' END
       AS decision
FROM links WHERE film_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY response_id, position) = 1"""

CRAWL_RESUME_POINTS = f"""{RESPONSES_CTE},
last_pages AS (SELECT run_id, max(page) AS page FROM landed WHERE kind = 'listing' GROUP BY run_id),
reached AS (
    SELECT l.run_id, max(position) AS position
    FROM links l SEMI JOIN landed r ON r.run_id = l.run_id AND r.film_ref = l.film_id::TEXT
    WHERE l.response_id IN (SELECT min(response_id) FROM listings JOIN last_pages USING (run_id, page) GROUP BY run_id)
    GROUP BY l.run_id)
SELECT run_id, coalesce(p.page, greatest(start_page, 1)) AS page,
       coalesce(r.position, if(p.page IS NULL OR p.page = greatest(start_page, 1), greatest(start_film, 1), 1))
       AS position
FROM crawl_runs LEFT JOIN last_pages p USING (run_id) LEFT JOIN reached r USING (run_id)"""

CRAWL_UNANSWERED_REQUESTS = f"""{RESPONSES_CTE}
SELECT url, count(*) AS attempts, count(DISTINCT run_id) AS runs, min(fetched_at) AS first_at,
       max(fetched_at) AS last_at, list(status ORDER BY fetched_at, response_id)[-1] AS last_status
FROM landed GROUP BY url HAVING NOT bool_or(usable OR absent)"""
