"""DuckDB reference queries for the results of the streaming analyses after all input is processed."""

from reelmill.plans.common_sql import pearson
from reelmill.plans.correlations_sql import RANKS_CTE
from reelmill.plans.profit_sql import PROFITS_CTE

RATING_CORRELATIONS = f"""{RANKS_CTE}
SELECT count(*) AS pairs, avg(x) AS mean_x, avg(y) AS mean_y, {pearson("x", "y")} AS pearson,
       {pearson("x_average", "y_average")} AS rho
FROM ranks WHERE analysis = 'rating'"""

PROFIT_LEADERS = f"""{PROFITS_CTE}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY overall_rank)::INT AS rank, doc_id, profit
FROM profits WHERE year IS NOT NULL QUALIFY rank <= 5"""
