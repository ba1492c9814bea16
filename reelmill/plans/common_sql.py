"""SQL fragments shared by the DuckDB reference queries in the ``*_sql`` modules.

Each query is a simple single-node implementation of a report and is never run by a job. The tests run
the queries against views named after the input tables and compare the results with the job output.
"""

YEAR_EXPR = "CASE WHEN regexp_full_match(trim(data.year, ' '), '[0-9]{4}') THEN trim(data.year, ' ')::INT END"


def valid_rating_sql(rating: str) -> str:
    return f"CASE WHEN isfinite({rating}) AND {rating} <> 0 THEN {rating} END"


def parse_percent_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[0-9]+(\.[0-9]+)?%?') THEN rtrim({text}, '%')::DOUBLE END"


def valid_json_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def json_integer_sql(document: str, path: str) -> str:
    is_integer = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({document} ->> '{path}' AS BIGINT) END"
    )


def json_number_sql(document: str, path: str) -> str:
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast({document} ->> '{path}' AS DOUBLE) END"


def json_elements_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_extract({document}, '{path}[*]') END"


def average_rank_sql(value: str, partition_by: str = "") -> str:
    tie_partition = (
        f"PARTITION BY {partition_by}, {value}"
        if partition_by
        else f"PARTITION BY {value}"
    )
    rank_partition = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"rank() OVER ({rank_partition}ORDER BY {value}) + (count(*) OVER ({tie_partition}) - 1) / 2"


def pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


DOCS_CTE = f"""docs AS (
    SELECT _id AS doc_id, data.filmId AS film_id, data.nameRu AS name, {YEAR_EXPR} AS year,
           data.ratingAgeLimits AS age_limit,
           [c.country FOR c IN data.countries] AS countries, [g.genre FOR g IN data.genres] AS genres,
           {valid_rating_sql("f.rating.rating")} AS site, {valid_rating_sql("f.rating.ratingImdb")} AS external,
           {parse_percent_sql("f.rating.ratingFilmCritics")} AS critics, {parse_percent_sql("review.reviewAllPositiveRatio")} AS audience,
           review.reviewAllCount AS reviews, budget AS money, persons
    FROM films f)"""
