"""DuckDB SQL equivalents of the mean rating reports."""

from reelmill.plans.common_sql import DOCS_CTE

_RATED_CTE = f"""WITH {DOCS_CTE},
rated AS (SELECT year, site, unnest(countries) AS country FROM docs WHERE year IS NOT NULL AND site IS NOT NULL)"""

LINEAGE_RATING_BY_YEAR = f"""{_RATED_CTE},
labelled AS (
    SELECT *, CASE WHEN country = 'Россия' AND year < 1991 THEN 'РСФСР / Российское государство' ELSE country END
              AS label
    FROM rated)
SELECT label,
       list_position(['Российская империя', 'РСФСР / Российское государство', 'СССР', 'Россия'], label) AS label_order,
       year, avg(site) AS mean_rating, count(*) AS films
FROM labelled WHERE label_order > 0 GROUP BY label, year"""

COUNTRY_RATING_TREND = f"""{_RATED_CTE}
SELECT DISTINCT country, year, count(*) OVER own AS films, avg(site) OVER own AS mean_rating,
       count(*) OVER span AS trailing_films, avg(site) OVER span AS trailing_mean
FROM rated WHERE country <> ''
WINDOW own AS (PARTITION BY country, year),
       span AS (PARTITION BY country ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER own = 1"""

CATALOGUE_CUBE = f"""WITH {DOCS_CTE},
by_country AS (SELECT *, unnest(countries) AS country, year // 10 * 10 AS decade FROM docs WHERE year IS NOT NULL),
entries AS (SELECT doc_id, site, country, decade, unnest(genres) AS genre FROM by_country),
members AS (
    SELECT doc_id, site, country, genre, decade FROM entries WHERE country <> '' AND genre <> ''
    GROUP BY doc_id, site, CUBE (country, genre, decade))
SELECT country, genre, decade, count(*) AS films, count(site) AS rated, avg(site) AS mean_rating
FROM members GROUP BY ALL"""

ESTIMATED_RATINGS = f"""WITH {DOCS_CTE},
line AS (
    SELECT regr_slope(site, external) AS slope, regr_intercept(site, external) AS intercept
    FROM docs WHERE site IS NOT NULL HAVING min(external) < max(external))
SELECT doc_id, external AS rating_imdb, (SELECT slope FROM line) * external + (SELECT intercept FROM line) AS estimate
FROM docs WHERE external IS NOT NULL AND site IS NULL"""
