"""DuckDB SQL equivalents of the data quality reports."""

from reelmill.plans.common_sql import (
    YEAR_EXPR,
    json_elements_sql,
    json_integer_sql,
    json_number_sql,
    parse_percent_sql,
)
from reelmill.plans.snapshots_sql import SNAPSHOT_LINES_CTE


def _completeness_sql(
    field: str, value_expr: str, blank_value: str, is_valid: str = "true"
) -> str:
    is_blank = f"coalesce({value_expr} = {blank_value}, false)"
    return f"""SELECT '{field}' AS field, count(*) - count({value_expr}) AS missing, count(*) FILTER ({is_blank}) AS blank,
       count({value_expr}) FILTER (NOT {is_blank} AND NOT ({is_valid})) AS malformed,
       count({value_expr}) FILTER (NOT {is_blank} AND {is_valid}) AS usable
FROM films f"""


def _percent_completeness_sql(struct_name: str, field: str) -> str:
    return _completeness_sql(
        field,
        f"f.{struct_name}.{field}",
        "''",
        f"{parse_percent_sql(f'f.{struct_name}.{field}')} IS NOT NULL",
    )


CATALOGUE_COMPLETENESS = "\nUNION ALL\n".join(
    [
        _completeness_sql("year", "data.year", "''", f"{YEAR_EXPR} IS NOT NULL"),
        _completeness_sql("ratingAgeLimits", "data.ratingAgeLimits", "NULL"),
        _completeness_sql(
            "rating", "f.rating.rating", "0", "isfinite(f.rating.rating)"
        ),
        _completeness_sql(
            "ratingImdb", "f.rating.ratingImdb", "0", "isfinite(f.rating.ratingImdb)"
        ),
        _percent_completeness_sql("rating", "ratingFilmCritics"),
        _percent_completeness_sql("review", "reviewAllPositiveRatio"),
        _completeness_sql(
            "budget",
            "f.budget.budget",
            "''",
            "regexp_matches(f.budget.budget, '[0-9]')",
        ),
        _completeness_sql("countries", "len(data.countries)", "0"),
        _completeness_sql("genres", "len(data.genres)", "0"),
        _completeness_sql("persons", "len(persons)", "0"),
    ]
)

SNAPSHOT_FIELD_TYPES = f"""{SNAPSHOT_LINES_CTE}
SELECT * FROM (
    WITH RECURSIVE visited AS (
        SELECT file_name, line_no, NULL::TEXT AS path, doc::JSON AS node FROM numbered WHERE film_id IS NOT NULL
        UNION ALL
        SELECT file_name, line_no, if(json_type(node) = 'ARRAY', v.path || '[]', concat_ws('.', v.path, e.key)), e.value
        FROM visited v, json_each(node) e WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
    SELECT path,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(node::TEXT, '-?[0-9]+')
                THEN if(try_cast(node::TEXT AS INT) IS NULL, 'long', 'int')
                ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
           count(*) AS occurrences, count(DISTINCT (file_name, line_no)) AS records
    FROM visited WHERE path IS NOT NULL GROUP BY 1, 2)"""

RECORDS_WITH_LONG_GROSSES = f"""{SNAPSHOT_LINES_CTE}
SELECT file_name, line_no, film_id, doc ->> '$.data.nameRu' AS name, doc ->> '$.budget.budget' AS budget,
       {json_integer_sql("doc", "$.budget.grossWorld")} AS gross_world,
       {json_integer_sql("doc", "$.budget.grossRu")} AS gross_ru, {json_integer_sql("doc", "$.budget.grossUsa")} AS gross_usa
FROM numbered WHERE film_id IS NOT NULL"""

SNAPSHOT_COLLECTION_DIFF = f"""{SNAPSHOT_LINES_CTE},
saved AS (
    SELECT film_id, doc ->> '$.data.nameRu' AS name, doc ->> '$.data.year' AS year,
           {json_number_sql("doc", "$.rating.rating")} AS rating, doc ->> '$.budget.budget' AS budget,
           [{json_integer_sql("p", "$.personId")} FOR p IN {json_elements_sql("doc", "$.persons")}] AS people
    FROM numbered WHERE film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY file_name, line_no) = 1),
kept AS (
    SELECT data.filmId AS film_id, data.nameRu AS name, data.year AS year, f.rating.rating AS rating,
           f.budget.budget AS budget, [p.personId FOR p IN persons] AS people
    FROM films f WHERE data.filmId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1),
compared AS (
    SELECT film_id, s.film_id IS NOT NULL AS is_saved, k.film_id IS NOT NULL AS is_kept,
           [label FOR label IN [if(s.name IS DISTINCT FROM k.name, 'name', NULL),
                                if(s.year IS DISTINCT FROM k.year, 'year', NULL),
                                if(s.rating IS DISTINCT FROM k.rating, 'rating', NULL),
                                if(s.budget IS DISTINCT FROM k.budget, 'budget', NULL),
                                if(s.people IS DISTINCT FROM k.people, 'persons', NULL)]
            IF label IS NOT NULL AND s.film_id = k.film_id] AS changed
    FROM saved s FULL JOIN kept k USING (film_id))
SELECT film_id, CASE WHEN NOT is_kept THEN 'only_snapshot' WHEN NOT is_saved THEN 'only_stored'
                     WHEN len(changed) > 0 THEN 'changed' ELSE 'same' END AS state, changed
FROM compared"""
