"""Tests for the main analyses, comparing results for ten synthetic films with hand-calculated values."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from reelmill.plans import correlations, counts, profit, ratings
from reelmill.sources.tables import read_films
from tests.support.build import make_film, write_tables
from tests.support.compare import collect_sorted_tuples

FILM_FIELDS = (
    "name",
    "year",
    "countries",
    "genres",
    "age_limit",
    "rating",
    "external",
    "critics",
    "audience",
)
FILMS = {
    1: (
        "Альфа",
        "2019",
        ["США", "Франция"],
        ["драма", "комедия"],
        16,
        7.0,
        6.0,
        "70%",
        "60%",
    ),
    2: ("Бета", "2019", ["США"], ["драма"], 16, 7.0, 8.0, "70%", "80%"),
    3: ("Гамма", "1919", ["Россия"], ["драма"], 0, 5.0, 5.0, "50%", "50.5%"),
    4: ("Дельта", "1991", ["СССР", "Россия"], ["комедия"], 12, 9.0, 8.0, "90%", "80%"),
    5: ("Эпсилон", "1991", ["Россия"], [], None, 6.0, 7.0, "60%", "70%"),
    6: ("Дзета", "", ["США"], ["драма"], 18, 0.0, 7.5, "", "55%"),
    7: ("Эта", "2020", ["Франция", ""], ["драма"], 18, 6.5, 0.0, None, ""),
    8: (None, "2021", ["США"], ["комедия"], 6, None, None, "40%", ""),
    9: ("Йота", "1913", ["Российская империя"], ["драма"], None, 6.0, None, None, ""),
    10: ("Каппа", "2019", [], [], 0, 0.0, 0.0, None, ""),
}
FILM_FINANCIALS = {
    1: {
        "budget": "$100 000 000",
        "world": 2_790_439_000,
        "russia": 10_000_000,
        "usa": 700_000_000,
    },
    2: {"budget": "€10 000 000", "usa": 5_000_000},
    3: {"budget": "1 000 000 руб.", "russia": 50_000},
    4: {"budget": "2 000 000", "world": 0},
    5: {"budget": "FRF 5 000 000", "world": 100},
    6: {"world": 500},
    7: {"budget": "$1 000"},
    8: {"budget": "$123 456 789", "world": 123_456_789},
    9: {"budget": "$1,000", "world": 1},
    10: {"budget": "неизвестен"},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    films = [
        make_film(doc_id, **dict(zip(FILM_FIELDS, values)), **FILM_FINANCIALS[doc_id])
        for doc_id, values in FILMS.items()
    ]
    return write_tables(tmp_path_factory.mktemp("ten-films"), films=films)


def read_output_rows(table_dir):
    """Return the rows of an output table as tuples, in part-file order."""
    return [
        tuple(row.values())
        for part in sorted(table_dir.glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_countries_are_written_in_descending_count_order(spark, data_dir, tmp_path):
    counts.films_by_country(spark, data_dir, tmp_path)
    assert read_output_rows(tmp_path / "films_by_country") == [
        ("США", 4, 1),
        ("Россия", 3, 2),
        ("Франция", 2, 3),
        ("", 1, 4),
        ("Российская империя", 1, 5),
        ("СССР", 1, 6),
    ]


def test_others_row_is_added_only_for_years_with_countries_outside_top_n(
    spark, data_dir
):
    assert collect_sorted_tuples(
        counts.get_top_countries_by_year(read_films(spark, data_dir), count=1)
    ) == [
        (1913, 1, "Российская империя", 1),
        (1919, 1, "Россия", 1),
        (1991, 1, "Россия", 2),
        (1991, 2, "Другие страны", 1),
        (2019, 1, "США", 2),
        (2019, 2, "Другие страны", 1),
        (2020, 1, "Франция", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_age_limit_counts_include_zero_limit_and_exclude_2020(
    spark, data_dir, tmp_path
):
    counts.films_by_age_limit_year(spark, data_dir, tmp_path)
    output_rows = read_output_rows(tmp_path / "films_by_age_limit_year")
    assert output_rows == [(0, 1919, 1), (0, 2019, 1), (12, 1991, 1), (16, 2019, 2)]


@pytest.mark.usefixtures("as_if_large")
def test_country_lineage_is_relabelled_and_written_chronologically(
    spark, data_dir, tmp_path
):
    ratings.lineage_rating_by_year(spark, data_dir, tmp_path)
    assert read_output_rows(tmp_path / "lineage_rating_by_year") == [
        ("Российская империя", 1, 1913, 6.0, 1),
        ("РСФСР / Российское государство", 2, 1919, 5.0, 1),
        ("СССР", 3, 1991, 9.0, 1),
        ("Россия", 4, 1991, 7.5, 2),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_profit_is_exact_and_unconverted_budgets_are_quarantined(
    spark, data_dir, tmp_path
):
    profit.films_by_profit(spark, data_dir, tmp_path)
    assert read_output_rows(tmp_path / "films_by_profit") == [
        (1, "Альфа (1)", 100_000_000, 3_500_439_000, 3_400_439_000, 1),
        (3, "Гамма (3)", 12_500, 50_000, 37_500, 2),
        (8, "None (8)", 123_456_789, 123_456_789, 0, 3),
        (4, "Дельта (4)", 2_000_000, 0, -2_000_000, 4),
        (2, "Бета (2)", 12_500_000, 5_000_000, -7_500_000, 5),
    ]
    assert sorted(read_output_rows(tmp_path / "unconverted_budgets")) == [
        (9, "$1,000", "$,", "no_rate"),
        (10, "неизвестен", "неизвестен", "no_amount"),
    ]


def test_profit_can_use_world_gross_only(spark, data_dir):
    profit_df = profit.films_by_profit(spark, data_dir, grosses=["budget.grossWorld"])
    assert collect_sorted_tuples(profit_df.select("doc_id", "profit")) == [
        (1, Decimal(2_690_439_000)),
        (4, -2_000_000),
        (8, 0),
    ]


@pytest.mark.parametrize(
    ("job", "analysis", "x", "y"),
    [
        (correlations.rating_correlation, "rating", [2, 4, 1, 5, 3], [3, 4, 1, 5, 2]),
        (
            correlations.critic_audience_correlation,
            "critic_audience",
            [3, 4, 1, 5, 2],
            [2, 4, 1, 5, 3],
        ),
    ],
)
def test_spearman_averages_ties_while_regression_and_ellipse_use_ordinal_ranks(
    spark, data_dir, tmp_path, job, analysis, x, y
):
    assert tuple(job(spark, data_dir, tmp_path).first()) == pytest.approx(
        (5, 0.763158, 0.76, 0.9, 0.3)
    )

    ranks_df = spark.read.parquet(str(tmp_path / f"{analysis}_ranks")).select(
        "doc_id", "x_ordinal", "y_ordinal", "fitted"
    )
    expected = zip(range(1, 6), x, y, [0.9 * rank + 0.3 for rank in x])
    assert collect_sorted_tuples(ranks_df) == [pytest.approx(row) for row in expected]

    ellipse_points = {
        point: (x, y)
        for point, x, y in read_output_rows(tmp_path / f"{analysis}_ellipse")
    }
    assert sorted(ellipse_points) == list(range(100))
    assert (
        ellipse_points[0] == pytest.approx((6.020563, 6.020563)) == ellipse_points[99]
    )
    assert ellipse_points[25] == pytest.approx((2.259198, 3.644953))
