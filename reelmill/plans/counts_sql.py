"""DuckDB reference queries for the count reports."""

from reelmill.plans.common_sql import DOCS_CTE

_COUNTS_CTE = f"""WITH {DOCS_CTE},
entries AS (SELECT doc_id, year, unnest(countries) AS country FROM docs),
by_country AS (
    SELECT country, count(*) AS films, row_number() OVER (ORDER BY count(*) DESC, country)::INT AS rank
    FROM entries WHERE country IS NOT NULL GROUP BY country),
by_year AS (
    SELECT year, country, count(*) AS films,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, country)::INT AS rank
    FROM entries WHERE country <> '' AND year IS NOT NULL GROUP BY year, country),
genre_entries AS (SELECT year, unnest(genres) AS genre FROM docs WHERE year < 2020),
limited AS (SELECT age_limit, year, year // 10 * 10 AS decade FROM docs WHERE year < 2020 AND age_limit IS NOT NULL)"""

FILMS_BY_COUNTRY = f"{_COUNTS_CTE} SELECT country, films, rank FROM by_country"

TOP_COUNTRIES = f"""{_COUNTS_CTE}
SELECT rank, country, films, films / sum(films) OVER () AS share FROM by_country QUALIFY rank <= 15"""

COUNTRY_COUNT_CELLS = f"""{_COUNTS_CTE}
SELECT unnest([1, 2, 3]) AS row_no, rank - 1 AS position, unnest([(rank - 1)::TEXT, country, films::TEXT]) AS cell
FROM by_country"""

FILMS_BY_COUNTRY_YEAR = f"{_COUNTS_CTE} SELECT year, country, films FROM by_year"

TOP_COUNTRIES_BY_YEAR = f"""{_COUNTS_CTE}
SELECT year, rank, country, films FROM by_year WHERE year <= 2020 AND rank <= 10
UNION ALL
SELECT year, 11, 'Другие страны', sum(films)::BIGINT FROM by_year WHERE year <= 2020 AND rank > 10 GROUP BY year"""

COUNTRY_LISTS_BY_YEAR = f"""{_COUNTS_CTE}
SELECT year, list(struct_pack(country, films) ORDER BY rank) AS countries, sum(films)::BIGINT AS total
FROM by_year GROUP BY year"""

LEADING_COUNTRY_SPELLS = f"""{_COUNTS_CTE},
leaders AS (SELECT *, sum(films) OVER (PARTITION BY year) AS total FROM by_year WHERE year <= 2020 QUALIFY rank = 1),
marked AS (
    SELECT *, NOT coalesce(lag(year) OVER w = year - 1 AND lag(country) OVER w = country, false) AS starts
    FROM leaders WINDOW w AS (ORDER BY year)),
spells AS (SELECT *, sum(starts::INT) OVER (ORDER BY year) AS spell FROM marked)
SELECT min(year) AS first_year, max(year) AS last_year, country, sum(films)::BIGINT AS films,
       sum(films) / sum(total) AS share
FROM spells GROUP BY spell, country"""

COPRODUCTION_PAIRS = f"""{_COUNTS_CTE},
listed AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS total
    FROM (SELECT DISTINCT doc_id, country FROM entries WHERE country <> ''))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS films,
       count(*) / (min(a.total) + min(b.total) - count(*)) AS overlap
FROM listed a JOIN listed b ON a.doc_id = b.doc_id AND a.country < b.country GROUP BY 1, 2"""

FILMS_BY_AGE_LIMIT_YEAR = (
    f"{_COUNTS_CTE} SELECT age_limit, year, count(*) AS films FROM limited GROUP BY ALL"
)

AGE_LIMIT_MIX_BY_DECADE = f"""{_COUNTS_CTE}
SELECT decade, count(*) AS films,
       avg((age_limit = 0)::INT) AS share_0, avg((age_limit = 6)::INT) AS share_6,
       avg((age_limit = 12)::INT) AS share_12, avg((age_limit = 16)::INT) AS share_16,
       avg((age_limit = 18)::INT) AS share_18, avg((age_limit NOT IN (0, 6, 12, 16, 18))::INT) AS share_other,
       first(age_limit ORDER BY peers DESC, age_limit) AS commonest
FROM (SELECT *, count(*) OVER (PARTITION BY decade, age_limit) AS peers FROM limited) GROUP BY decade"""

FILMS_BY_GENRE_YEAR = f"""{_COUNTS_CTE}
SELECT genre, year, count(*) AS films FROM genre_entries WHERE genre IS NOT NULL GROUP BY ALL"""

DIMENSION_VALUES = f"""{_COUNTS_CTE}
SELECT dimension, value, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INT AS years,
       (max(year) - min(year) + 1 - count(DISTINCT year))::INT AS missing_years
FROM (SELECT 'genre' AS dimension, genre AS value, year FROM genre_entries
      UNION ALL SELECT 'age_limit', age_limit::TEXT, year FROM limited)
WHERE value IS NOT NULL GROUP BY dimension, value"""
