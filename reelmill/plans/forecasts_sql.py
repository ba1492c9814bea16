"""DuckDB SQL equivalent of the drift forecast."""

from reelmill.plans.counts_sql import FILMS_BY_GENRE_YEAR

GENRE_FORECAST_DRIFT = f"""WITH history AS ({FILMS_BY_GENRE_YEAR}),
changes AS (SELECT *, films - lag(films) OVER (PARTITION BY genre ORDER BY year) AS change FROM history),
models AS (
    SELECT genre, max(year) AS last_year, arg_max(films, year) AS last_count, coalesce(avg(change), 0) AS drift,
           coalesce(stddev_samp(change), 0) AS deviation
    FROM changes GROUP BY genre)
SELECT genre, step, last_year + step AS year, last_count + step * drift AS forecast,
       forecast - 1.959964 * deviation * sqrt(step) AS lower_bound,
       forecast + 1.959964 * deviation * sqrt(step) AS upper_bound
FROM (SELECT *, unnest(range(11))::INT AS step FROM models)"""
