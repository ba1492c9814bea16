"""DuckDB SQL equivalent of the flat table row counts."""

from reelmill.plans.common_sql import YEAR_EXPR

FLAT_TABLE_SIZES = f"""
SELECT table_name, decade, sum(size)::BIGINT AS row_count, count(*) AS documents
FROM (SELECT coalesce({YEAR_EXPR} // 10 * 10, -1) AS decade, unnest(['film', 'country', 'genre', 'credit']) AS table_name,
             unnest([1, list_count(data.countries), list_count(data.genres), list_count(persons)]) AS size
      FROM films)
WHERE size > 0 GROUP BY table_name, decade"""
