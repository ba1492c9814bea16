"""DuckDB reference queries for the rank correlation reports."""

from reelmill.plans.common_sql import DOCS_CTE, average_rank_sql, pearson

RANKS_CTE = f"""WITH {DOCS_CTE},
pairs AS (
    SELECT * FROM (SELECT 'rating' AS analysis, external AS x, site AS y, * FROM docs
                   UNION ALL SELECT 'critic_audience', critics, audience, * FROM docs)
    WHERE x IS NOT NULL AND y IS NOT NULL),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY analysis ORDER BY x, doc_id) AS x_ordinal,
           row_number() OVER (PARTITION BY analysis ORDER BY y, doc_id) AS y_ordinal,
           {average_rank_sql("x", "analysis")} AS x_average, {average_rank_sql("y", "analysis")} AS y_average
    FROM pairs)"""

_SUMMARY_SQL = f"""{RANKS_CTE}
SELECT count(*) AS pairs, {pearson("x_average", "y_average")} AS rho, round(rho, 2) AS rho_rounded,
       CASE WHEN count(*) > 1 THEN regr_slope(y_ordinal, x_ordinal) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y_ordinal, x_ordinal) END AS intercept
FROM ranks"""

CRITIC_AUDIENCE_CORRELATION = f"{_SUMMARY_SQL} WHERE analysis = 'critic_audience'"

RATING_CORRELATION = f"{_SUMMARY_SQL} WHERE analysis = 'rating'"

RANK_PAIRS = f"""{RANKS_CTE}
SELECT analysis, doc_id, x, y, x_ordinal, y_ordinal, x_average, y_average,
       CASE WHEN count(*) OVER w > 1
            THEN regr_slope(y_ordinal, x_ordinal) OVER w * x_ordinal + regr_intercept(y_ordinal, x_ordinal) OVER w
       END AS fitted
FROM ranks WINDOW w AS (PARTITION BY analysis)"""

_MOMENTS_CTE = """moments AS (
    SELECT analysis, avg(x_ordinal) AS mx, avg(y_ordinal) AS my, stddev_samp(x_ordinal) AS sx,
           stddev_samp(y_ordinal) AS sy, greatest(-1, least(1, corr(x_ordinal, y_ordinal))) AS r,
           count(DISTINCT x_ordinal + y_ordinal) = 1 OR bool_and(x_ordinal = y_ordinal) AS on_a_line
    FROM ranks GROUP BY analysis HAVING count(*) > 1)"""

RANK_ELLIPSES = f"""{RANKS_CTE}, {_MOMENTS_CTE},
points AS (SELECT *, unnest(range(100))::INT AS point FROM moments),
axes AS (SELECT *, 2 * pi() * point / 99 AS t, sqrt(1 + r) * cos(t) AS a, sqrt(1 - r) * sin(t) AS b FROM points)
SELECT analysis, point, mx + 1.96 * sx * (a - b) / sqrt(2) AS x, my + 1.96 * sy * (a + b) / sqrt(2) AS y FROM axes"""

RANK_ELLIPSE_OUTLIERS = f"""{RANKS_CTE}, {_MOMENTS_CTE},
scores AS (
    SELECT *, (x_ordinal - mx) / sx AS zx, (y_ordinal - my) / sy AS zy,
           CASE WHEN NOT on_a_line THEN sqrt((zx * zx - 2 * r * zx * zy + zy * zy) / (1 - r * r)) END AS distance
    FROM ranks JOIN moments USING (analysis) WHERE analysis = 'rating')
SELECT doc_id, film_id, x_ordinal, y_ordinal, distance FROM scores WHERE distance > 1.96"""

_REGRESSION_AGGREGATES = """count(x) AS pairs, avg(x) AS mean_x, avg(y) AS mean_y, var_samp(x) AS var_x, var_samp(y) AS var_y,
       covar_samp(x, y) AS cov_xy, if(count(*) > 1, corr(x, y), NULL) AS r,
       if(count(*) > 1, regr_slope(y, x), NULL) AS slope, if(count(*) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(*) > 2, sqrt(greatest(0, 1 - r * r) * var_y / (var_x * (count(*) - 2))), NULL) AS slope_stderr"""

RANK_REGRESSION = f"""{RANKS_CTE}
SELECT analysis, {_REGRESSION_AGGREGATES}
FROM (SELECT unnest(['rating', 'critic_audience']) AS analysis)
LEFT JOIN (SELECT analysis, x_ordinal AS x, y_ordinal AS y FROM ranks) USING (analysis) GROUP BY analysis"""

RANK_REGRESSION_BY_COUNTRY = f"""{RANKS_CTE},
points AS (
    SELECT unnest(list_distinct(countries)) AS country, x_ordinal AS x, y_ordinal AS y
    FROM ranks WHERE analysis = 'rating')
SELECT country, {_REGRESSION_AGGREGATES} FROM points WHERE country <> '' GROUP BY country HAVING count(*) >= 3"""

RANK_CORRELATIONS_BY_GENRE = f"""{RANKS_CTE},
by_genre AS (
    SELECT analysis, genre, {average_rank_sql("x", "analysis, genre")} AS a, {average_rank_sql("y", "analysis, genre")} AS b
    FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM pairs))
SELECT analysis, genre, count(*) AS pairs, {pearson("a", "b")} AS rho FROM by_genre GROUP BY analysis, genre"""

RANK_CORRELATION_MATRIX = f"""WITH {DOCS_CTE},
names AS (SELECT unnest(['audience', 'critics', 'external', 'gross', 'reviews', 'site']) AS measure),
measures AS (
    UNPIVOT (SELECT doc_id, audience, critics, external, money.grossWorld::DOUBLE AS gross,
                    CASE WHEN reviews > 0 THEN reviews::DOUBLE END AS reviews, site FROM docs)
    ON COLUMNS(* EXCLUDE doc_id) INTO NAME measure VALUE amount),
couples AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           {average_rank_sql("a.amount", "a.measure, b.measure")} AS x,
           {average_rank_sql("b.amount", "a.measure, b.measure")} AS y
    FROM measures a JOIN measures b ON a.doc_id = b.doc_id AND a.measure < b.measure)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(x) AS pairs, {pearson("x", "y")} AS rho
FROM names a JOIN names b ON a.measure < b.measure
LEFT JOIN couples c ON c.measure_a = a.measure AND c.measure_b = b.measure GROUP BY 1, 2"""
