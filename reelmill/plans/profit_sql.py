"""DuckDB SQL equivalents of the budget and profit reports."""

from reelmill.plans.common_sql import DOCS_CTE

_EXCLUDED_CURRENCIES = "string_split('UAH COP RUR IRR TWD VEB FIM FRF DEM ATS ITL ARS NGN CLP BGL ESP JMD IEP BEF', ' ')"

PROFITS_CTE = f"""WITH {DOCS_CTE},
split AS (
    SELECT *, regexp_replace(money.budget, '[0-9 ]', '', 'g') AS sign,
           regexp_replace(money.budget, '[^0-9]', '', 'g') AS digits,
           coalesce(money.grossWorld, money.grossRu, money.grossUsa) IS NOT NULL AS has_gross
    FROM docs WHERE money.budget IS NOT NULL),
parsed AS (
    SELECT *, CASE sign WHEN '' THEN 'USD' WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '¥' THEN 'JPY'
                        WHEN '£' THEN 'GBP' WHEN 'руб.' THEN 'RUB' ELSE sign END AS currency,
           CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END AS amount
    FROM split),
budgets AS (
    SELECT *, CASE WHEN currency IN {_EXCLUDED_CURRENCIES} THEN 'excluded' WHEN amount IS NULL THEN 'no_amount'
                   WHEN usd_per_unit IS NULL THEN 'no_rate' ELSE 'converted' END AS outcome,
           CASE WHEN outcome = 'converted' THEN amount::DECIMAL(20, 0) * usd_per_unit END AS budget_usd
    FROM parsed LEFT JOIN rates USING (currency)),
earned AS (
    SELECT *, coalesce(money.grossWorld, 0) + coalesce(money.grossRu, 0) + coalesce(money.grossUsa, 0) AS gross,
           gross - budget_usd AS profit,
           coalesce(name, 'None') || ' (' || coalesce(film_id::TEXT, 'None') || ')' AS film
    FROM budgets WHERE outcome = 'converted' AND has_gross),
profits AS (SELECT *, row_number() OVER (ORDER BY profit DESC, doc_id) AS overall_rank FROM earned)"""

BUDGETS_IN_USD = (
    f"{PROFITS_CTE} SELECT doc_id, currency, amount, outcome, budget_usd FROM budgets"
)

CURRENCY_COVERAGE = f"""{PROFITS_CTE}
SELECT currency, currency IN (SELECT currency FROM rates) AS has_rate, currency IN {_EXCLUDED_CURRENCIES} AS excluded,
       count(doc_id) AS budgets, count(*) FILTER (has_gross) AS with_gross,
       count(*) FILTER (has_gross AND outcome = 'converted') AS ranked
FROM budgets FULL JOIN rates USING (currency) GROUP BY currency"""

FILMS_BY_PROFIT = f"{PROFITS_CTE} SELECT doc_id, film, budget_usd, gross, profit, overall_rank AS rank FROM profits"

PROFIT_EXTREMES = f"""{PROFITS_CTE}
SELECT 'top' AS side, overall_rank::INT AS rank, doc_id, film, profit FROM profits WHERE overall_rank <= 5
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY profit, doc_id)::INT AS rank, doc_id, film, profit
FROM profits QUALIFY rank <= 5"""

PROFIT_BY_TITLE = f"""{PROFITS_CTE}
SELECT doc_id, name, profit, row_number() OVER (ORDER BY overall_rank) AS rank, overall_rank
FROM profits WHERE contains(name, 'Мстители')"""

PROFIT_BY_GENRE_YEAR = f"""{PROFITS_CTE}
SELECT genre, year, count(*) AS films, count(*) FILTER (profit > 0) AS profitable, sum(budget_usd) AS budget_usd,
       sum(gross)::BIGINT AS gross, sum(profit) AS profit
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM profits WHERE year IS NOT NULL) GROUP BY genre, year"""

TOP_PROFIT_BY_COUNTRY = f"""{PROFITS_CTE}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY overall_rank)::INT AS rank, doc_id, name, profit
FROM (SELECT *, unnest(list_distinct(countries)) AS country FROM profits) WHERE country <> '' QUALIFY rank <= 5"""

DIRECTOR_PROFIT = f"""{PROFITS_CTE}
SELECT person_id, count(*) AS films, count(*) FILTER (profit < 0) AS losses, sum(profit) AS profit,
       arg_min(doc_id, overall_rank) AS best_doc_id
FROM (SELECT *, unnest(list_distinct([p.personId FOR p IN persons IF p.professionKey = 'DIRECTOR'])) AS person_id
      FROM profits)
GROUP BY person_id"""
