"""Check that each approximate report is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from reelmill.plans import people, profit
from reelmill.plans.people_sql import CREDITS_CTE
from reelmill.plans.profit_sql import FILMS_BY_PROFIT
from tests.support.build import make_film
from tests.support.compare import run_sql, collect_sorted_tuples


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_profit_quantiles(spark, data_dir):
    exact = sorted(map(float, run_sql(FILMS_BY_PROFIT, data_dir)["profit"].to_pylist()))
    rows = sorted(profit.approx_profit_quantiles(spark, data_dir).collect())
    assert [(row.percentile, row.films) for row in rows] == [
        (percentile, len(exact)) for percentile in range(1, 100)
    ]
    assert [row.profit for row in rows] == sorted(row.profit for row in rows)
    rank_tolerance = 0.002 * len(exact) + 1
    for row in rows:
        min_rank = bisect_left(exact, row.profit) + 1
        max_rank = bisect_right(exact, row.profit)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= row.percentile * len(exact) / 100
            <= max_rank + rank_tolerance
        )


def test_budget_correlations(spark, data_dir):
    ranks = (
        run_sql(FILMS_BY_PROFIT, data_dir)
        .select(["budget_usd", "gross", "profit"])
        .to_pandas()
        .rank()
    )
    assert collect_sorted_tuples(
        profit.approx_budget_correlations(spark, data_dir)
    ) == [
        (
            measure,
            len(ranks),
            pytest.approx(ranks.budget_usd.corr(ranks[measure]), abs=0.01),
        )
        for measure in ("gross", "profit")
    ]


def test_correlation_is_null_for_constant_gross(spark, data_dir_of):
    data_dir = data_dir_of(
        films=[make_film(number, budget=f"${number}", world=5) for number in range(4)]
    )
    assert collect_sorted_tuples(
        profit.approx_budget_correlations(spark, data_dir)
    ) == [("gross", 4, None), ("profit", 4, -1.0)]


def test_people_by_country(spark, data_dir):
    sql = f"""{CREDITS_CTE},
    listed AS (SELECT doc_id, year // 10 * 10 AS decade, unnest(countries) AS country FROM docs WHERE year IS NOT NULL)
    SELECT country, coalesce(decade, -1) AS decade, count(DISTINCT doc_id) AS films, count(DISTINCT person_id) AS people
    FROM listed JOIN credits USING (doc_id) WHERE country <> '' GROUP BY country, ROLLUP (listed.decade)"""
    exact = {
        (row["country"], row["decade"], row["films"]): row["people"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = {
        row[:3]: row.people
        for row in people.approx_people_by_country(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("tolerance", [0.0001, 0.0005])
def test_busiest_people(spark, data_dir, tolerance):
    exact = (
        run_sql(f"{CREDITS_CTE} SELECT person_id FROM credits", data_dir)
        .to_pandas()
        .person_id.value_counts()
    )
    rows = people.approx_busiest_people(spark, data_dir, tolerance).collect()
    person_ids = [row.person_id for row in rows]
    max_error = tolerance * exact.sum()
    assert len(person_ids) == len(set(person_ids))
    assert (
        set(exact[exact >= 2 * max_error].index)
        <= set(person_ids)
        <= set(exact[exact >= max_error].index)
    )
    assert all(
        row.total == exact.sum()
        and abs(row.credits - exact[row.person_id]) <= max_error
        for row in rows
    )


def test_empty_tables(spark, empty_dir):
    assert profit.approx_profit_quantiles(spark, empty_dir).collect() == []
    assert collect_sorted_tuples(
        profit.approx_budget_correlations(spark, empty_dir)
    ) == [("gross", 0, None), ("profit", 0, None)]
    assert people.approx_people_by_country(spark, empty_dir).collect() == []
    assert people.approx_busiest_people(spark, empty_dir).collect() == []
