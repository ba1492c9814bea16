"""Tests for the additional reports against hand-calculated values, using synthetic rows with ties, nulls and duplicates."""

import math
from datetime import timedelta
from itertools import combinations, product

import pytest

from reelmill.plans import correlations, counts, crawl, people, profit, quality, ratings
from tests.support.build import (
    CRAWL_START,
    make_crawl_run,
    make_credit,
    make_film,
    make_listing_page,
    record,
    make_response,
    snapshot_lines,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows


def make_director_credit(person_id):
    return make_credit(person_id, "DIRECTOR")


def crawl_timestamp(offset_seconds):
    return CRAWL_START + timedelta(seconds=offset_seconds)


COUNTS_INPUT = {
    "films": [
        make_film(
            1,
            year="2000",
            countries=["A", "A", "B"],
            genres=["drama", "drama", ""],
            age_limit=0,
        ),
        make_film(
            2,
            film_id=1,
            year=" 2001 ",
            countries=["B", "A"],
            genres=["drama"],
            age_limit=6,
        ),
        make_film(
            3,
            year="2003",
            countries=["A", "", None],
            genres=["drama", None],
            age_limit=6,
        ),
        make_film(4, year="2004", countries=["C", "B", "C"], age_limit=0),
        make_film(5, year="2019", countries=[], genres=["Drama"], age_limit=21),
        make_film(6, year="2020", countries=["C"], genres=["drama"], age_limit=18),
        make_film(7, year="2021", countries=["C", "A"], genres=[]),
        make_film(8, year="199?", countries=["B"], genres=["drama"], age_limit=12),
    ]
}
COUNTS_EXPECTED = {
    counts.leading_country_spells: [
        (2000, 2001, "A", 3, 3 / 5),
        (2003, 2003, "A", 1, 1.0),
        (2004, 2004, "C", 2, 2 / 3),
        (2020, 2020, "C", 1, 1.0),
    ],
    counts.coproduction_pairs: [
        ("A", "B", 2, 2 / 6),
        ("A", "C", 1, 1 / 6),
        ("B", "C", 1, 1 / 6),
    ],
    counts.age_limit_mix_by_decade: [
        (2000, 4, 0.5, 0.5, *[0.0] * 4, 0),
        (2010, 1, *[0.0] * 5, 1.0, 21),
    ],
    counts.films_by_genre_year: [
        ("drama", 2000, 2),
        ("drama", 2001, 1),
        ("drama", 2003, 1),
        ("", 2000, 1),
        ("Drama", 2019, 1),
    ],
    counts.dimension_values: [
        ("genre", "drama", 2000, 2003, 3, 1),
        ("genre", "", 2000, 2000, 1, 0),
        ("genre", "Drama", 2019, 2019, 1, 0),
        ("age_limit", "0", 2000, 2004, 2, 3),
        ("age_limit", "6", 2001, 2003, 2, 1),
        ("age_limit", "21", 2019, 2019, 1, 0),
    ],
}

STAFF_JSON = r'[{"staffId": 7, "nameRu": "Я", "professionKey": "ACTOR", "photo": 1}, {"staffId": 7, "nameEn": null}]'
CRAWL_INPUT = {
    "films": [make_film(1, film_id=11), make_film(2, film_id=4_000_000)],
    "crawl_runs": [
        make_crawl_run(1, 1, 2, 2, 0),
        make_crawl_run(2, 0, -3, None, 0),
        make_crawl_run(3, 5, 7),
        make_crawl_run(4, 3, 1, 2),
    ],
    "responses": [
        *[make_response(1, "listing", make_listing_page(10, 11, "x"), page=1)] * 2,
        make_response(2, "listing", make_listing_page(4_000_000), page=1),
        make_response(3, "listing", make_listing_page(14) + "captcha", page=2),
        make_response(4, "listing", make_listing_page(12, 10, 3_000_000), page=2),
        make_response(5, "listing", make_listing_page(11), page=1, run_id=2),
        make_response(
            6, "listing", make_listing_page(10, 12), page=2, run_id=2, status=503
        ),
        make_response(7, "listing", make_listing_page(2_000_000), page=3, run_id=4),
        make_response(8, "film", "", 10, status=429, second=50),
        make_response(9, "film", None, 10, status=None, run_id=2, second=50),
        make_response(10, "film", None, 12, status=404),
        make_response(11, "film", "", 12, status=500, run_id=2),
        *[make_response(12, "reviews", "captcha", 11)] * 2,
        *[make_response(13, "staff", STAFF_JSON, "007")] * 2,
        make_response(14, "staff", STAFF_JSON[:-1], "007"),
        make_response(15, "staff", '{"staffId": 7}', "007"),
        make_response(16, "staff", STAFF_JSON, "007", status=500),
    ],
}
CRAWL_EXPECTED = {
    crawl.listing_run_window: [
        (1, 1, 2, 11),
        (1, 1, 3, None),
        (1, 2, 1, 12),
        (2, 1, 1, 11),
    ],
    crawl.film_staff: [
        (13, 1, "007", 7, "Я", None, None, None, "ACTOR"),
        (13, 2, "007", 7, *[None] * 5),
    ],
    crawl.crawl_fetch_plan: [
        (10, 2, 1, 1, "fetch"),
        (11, 2, 1, 2, "stored"),
        (12, 1, 4, 1, "fetch"),
        (2_000_000, 1, 7, 1, "fetch"),
        (3_000_000, 1, 4, 3, "too_large"),
        (4_000_000, 1, 2, 1, "stored"),
    ],
    crawl.crawl_resume_points: [(1, 2, 2), (2, 2, 1), (3, 5, 7), (4, 3, 1)],
    crawl.crawl_unanswered_requests: [
        (
            "https://films.example/film/10",
            2,
            2,
            crawl_timestamp(50),
            crawl_timestamp(50),
            None,
        ),
        (
            "https://films.example/reviews/11",
            1,
            1,
            crawl_timestamp(12),
            crawl_timestamp(12),
            200,
        ),
    ],
}

PEOPLE_INPUT = {
    "films": [
        make_film(
            1,
            year="1990",
            rating=8.0,
            persons=[
                make_director_credit(1),
                make_credit(2),
                make_credit(2),
                make_credit(1),
            ],
        ),
        make_film(
            2,
            year="2000",
            rating=6.0,
            persons=[
                make_director_credit(1),
                make_credit(2),
                make_credit(1),
                make_credit(3),
            ],
        ),
        make_film(
            3,
            film_id=2,
            year="",
            rating=1.0,
            persons=[make_director_credit(1), make_credit(3)],
        ),
        make_film(
            4,
            year="1980",
            rating=0.0,
            persons=[
                make_director_credit(1),
                make_credit(2),
                make_credit(None),
                make_credit(4, None),
            ],
        ),
        make_film(
            5,
            film_id=None,
            rating=math.nan,
            persons=[
                make_director_credit(1),
                make_credit(3),
                make_credit(5, "WRITER"),
                make_credit(5),
            ],
        ),
    ]
}
PEOPLE_EXPECTED = {
    people.person_careers: [
        (1, 7, 5, "DIRECTOR", 1980, 2000, 5.0),
        (2, 4, 3, "ACTOR", 1980, 2000, 7.0),
        (3, 3, 3, "ACTOR", 2000, 2000, 3.5),
        (4, 1, 1, None, 1980, 1980, None),
        (5, 2, 1, "ACTOR", None, None, None),
    ],
    people.director_actor_pairs: [(1, 2, 3, 7.0)],
}

PROFIT_FIELDS = ("name", "budget", "year", "countries", "genres", "persons")
PROFIT_INPUT = {
    "films": [
        make_film(doc_id, **dict(zip(PROFIT_FIELDS, values)), **extra_fields)
        for doc_id, values, extra_fields in [
            (
                1,
                (
                    "Мстители",
                    "$100",
                    "2000",
                    ["A", "A"],
                    ["g", "g"],
                    [make_director_credit(1)] * 2,
                ),
                {"world": 300, "russia": 50},
            ),
            (
                2,
                (
                    "Альфа",
                    "€ 80",
                    "2000",
                    ["A", ""],
                    ["g", ""],
                    [make_director_credit(1)],
                ),
                {"usa": 350, "film_id": 1},
            ),
            (
                3,
                (
                    "мстители",
                    "800 руб.",
                    "2000",
                    ["A"],
                    ["g", None],
                    [make_director_credit(2)],
                ),
                {"world": 10},
            ),
            (
                4,
                (
                    "Мстители 2",
                    "£10",
                    "",
                    ["A", "B"],
                    ["g"],
                    [make_director_credit(2), make_credit(1)],
                ),
                {"world": 0},
            ),
            (
                5,
                (None, "7", None, ["A"], None, [make_director_credit(None)]),
                {"world": 1007, "film_id": None},
            ),
            (6, ("Бета", "$5", None, ["A"]), {"world": 4}),
            (
                7,
                (
                    "Мстители 3",
                    "FRF 5",
                    "2000",
                    ["B"],
                    ["g"],
                    [make_director_credit(1)],
                ),
                {"world": 9},
            ),
            (8, ("Гамма", "$1,000"), {"world": 9}),
            (9, ("Дельта", "$5"), {}),
            (10, ("Эпсилон", "$"), {"world": 1}),
        ]
    ]
}
FILM_PROFITS = {1: 250, 2: 250, 3: 0, 4: -15, 5: 1000, 6: -1}
FILM_NAMES = {
    1: "Мстители",
    2: "Альфа",
    3: "мстители",
    4: "Мстители 2",
    5: None,
    6: "Бета",
}
FILM_LABELS = {
    1: "Мстители (1)",
    2: "Альфа (1)",
    3: "мстители (3)",
    4: "Мстители 2 (4)",
    5: "None (None)",
    6: "Бета (6)",
}
PROFIT_EXPECTED = {
    profit.currency_coverage: [
        ("USD", True, False, 5, 4, 3),
        *[(currency, True, False, 1, 1, 1) for currency in ("EUR", "GBP", "RUB")],
        *[(currency, True, False, 0, 0, 0) for currency in ("ISK", "JPY", "KRW")],
        ("FRF", True, True, 1, 1, 0),
        ("$,", False, False, 1, 1, 0),
    ],
    profit.profit_extremes: [
        (side, rank, doc_id, FILM_LABELS[doc_id], FILM_PROFITS[doc_id])
        for side, ranked_ids in {
            "top": [5, 1, 2, 3, 6],
            "bottom": [4, 6, 3, 1, 2],
        }.items()
        for rank, doc_id in enumerate(ranked_ids, 1)
    ],
    profit.profit_by_title: [(1, "Мстители", 250, 1, 2), (4, "Мстители 2", -15, 2, 6)],
    profit.profit_by_genre_year: [
        ("g", 2000, 3, 2, 210, 710, 500),
        ("", 2000, 1, 1, 100, 350, 250),
    ],
    profit.top_profit_by_country: [
        (country, rank, doc_id, FILM_NAMES[doc_id], FILM_PROFITS[doc_id])
        for country, ranked_ids in {"A": [5, 1, 2, 3, 6], "B": [4]}.items()
        for rank, doc_id in enumerate(ranked_ids, 1)
    ],
    profit.director_profit: [(1, 2, 0, 500, 1), (2, 2, 1, -15, 3)],
}

QUALITY_INPUT = {
    "films": [
        make_film(
            1,
            name="А",
            year="1999",
            age_limit=0,
            rating=5.0,
            external=0.0,
            critics="85",
            budget="$1",
            persons=[],
        ),
        make_film(
            2,
            year="",
            rating=0.0,
            external=math.inf,
            critics="85,0%",
            audience="",
            budget="",
            countries=[],
        ),
        make_film(
            3,
            year="199?",
            audience="5.5%",
            budget="нет",
            genres=[None],
            persons=[make_credit(1), make_credit(2)],
        ),
        make_film(4, film_id=1, name="Повтор"),
        make_film(5),
    ],
    "snapshot_lines": snapshot_lines(
        a=[record(1, "Позже"), record(9), "]"],
        B=[
            record(
                1,
                "А",
                {"year": "1999"},
                rating={"rating": 5},
                budget={"budget": "$1"},
                persons=[],
            )
            + ",",
            record(2, "Б", {"year": ""}, budget={"budget": ""}, persons=[]),
            record(
                3, budget={"budget": "Нет"}, persons=[{"personId": 2}, {"personId": 1}]
            ),
        ],
    ),
}
QUALITY_EXPECTED = {
    quality.catalogue_completeness: [
        ("year", 2, 1, 1, 1),
        ("ratingAgeLimits", 4, 0, 0, 1),
        ("rating", 3, 1, 0, 1),
        ("ratingImdb", 3, 1, 1, 0),
        ("ratingFilmCritics", 3, 0, 1, 1),
        ("reviewAllPositiveRatio", 3, 1, 0, 1),
        ("budget", 2, 1, 1, 1),
        ("countries", 4, 1, 0, 0),
        ("genres", 4, 0, 0, 1),
        ("persons", 3, 1, 0, 1),
    ],
    quality.snapshot_collection_diff: [
        (1, "same", []),
        (2, "changed", ["name", "rating", "persons"]),
        (3, "changed", ["year", "budget", "persons"]),
        (5, "only_stored", []),
        (9, "only_snapshot", []),
    ],
}

RATINGS_INPUT = {
    "films": [
        make_film(
            1, year="2000", countries=["A", "A"], genres=["g"], rating=4.0, external=2.0
        ),
        make_film(
            2,
            film_id=1,
            year="2004",
            countries=["A", ""],
            genres=["g", "h"],
            rating=7.0,
            external=4.0,
        ),
        make_film(
            3, year="2005", countries=["A"], genres=[""], rating=10.0, external=6.0
        ),
        make_film(
            4, year="2005", countries=["A"], genres=["g"], rating=0.0, external=8.0
        ),
        make_film(
            5, year="", countries=["A"], genres=["g"], rating=math.nan, external=1.0
        ),
        make_film(6, external=0.0),
    ]
}
RATINGS_EXPECTED = {
    ratings.country_rating_trend: [
        ("A", 2000, 2, 4.0, 2, 4.0),
        ("A", 2004, 1, 7.0, 3, 5.0),
        ("A", 2005, 1, 10.0, 2, 8.5),
    ],
    ratings.catalogue_cube: [
        (
            country,
            genre,
            decade,
            *{"g": (3, 2, 5.5), "h": (1, 1, 7.0), None: (3, 2, 5.5)}[genre],
        )
        for country, genre, decade in product(
            ["A", None], ["g", "h", None], [2000, None]
        )
    ],
    ratings.fill_missing_ratings: [(4, 8.0, 13.0), (5, 1.0, 2.5)],
}

CORRELATIONS_FIELDS = (
    "external",
    "rating",
    "countries",
    "genres",
    "world",
    "critics",
    "audience",
    "reviews",
)
CORRELATIONS_INPUT = {
    "films": [
        make_film(doc_id, **dict(zip(CORRELATIONS_FIELDS, values)))
        for doc_id, values in {
            1: (1.0, 2.0, ["A", "A", ""], ["g", "g", ""], None, "10%", "90%", 3),
            2: (2.0, 1.0, ["A", ""], ["g", None], None, "20", "80.5%", 0),
            3: (2.0, 4.0, ["A", ""], ["g", "h"], None, "—", ""),
            4: (4.0, 3.0, ["B"], ["h"], 0),
            5: (5.0, 5.0, ["B"], ["h"], 0),
            6: (0.0, 0.0, ["B"], ["h"]),
        }.items()
    ]
}
PAIRWISE_CORRELATIONS = {
    ("audience", "critics"): (2, -1.0),
    ("audience", "external"): (2, -1.0),
    ("audience", "site"): (2, 1.0),
    ("critics", "external"): (2, 1.0),
    ("critics", "site"): (2, -1.0),
    ("external", "site"): (5, 6.5 / math.sqrt(95)),
    **dict.fromkeys([("external", "gross"), ("gross", "site")], (2, None)),
    **dict.fromkeys(
        [
            *product(["audience", "critics", "external"], ["reviews"]),
            ("reviews", "site"),
        ],
        (1, None),
    ),
}
CORRELATIONS_EXPECTED = {
    correlations.rank_regression_by_country: [
        (
            "A",
            3,
            2.0,
            7 / 3,
            1.0,
            7 / 3,
            1.0,
            math.sqrt(3 / 7),
            1.0,
            1 / 3,
            math.sqrt(4 / 3),
        )
    ],
    correlations.rank_correlations_by_genre: [
        ("rating", "g", 3, 0.0),
        ("rating", "h", 3, 0.5),
        ("rating", "", 1, None),
        ("critic_audience", "g", 2, -1.0),
        ("critic_audience", "", 1, None),
    ],
    correlations.rank_correlation_matrix: [
        (*pair, *PAIRWISE_CORRELATIONS.get(pair, (0, None)))
        for pair in combinations(
            ["audience", "critics", "external", "gross", "reviews", "site"], 2
        )
    ],
}

# All external ratings are tied, so they are ranked by document ID. The site ratings swap the first and last ranks.
RANK_OUTLIERS_INPUT = {
    "films": [
        make_film(n, film_id=7, external=5.0, rating={1: 9.0, 9: 1.0}.get(n, n))
        for n in range(10)
    ]
}
RANK_OUTLIERS_EXPECTED = {
    correlations.rank_ellipse_outliers: [(1, 7, 1, 9, 2.0), (9, 7, 9, 1, 2.0)]
}

EXAMPLES = [
    (COUNTS_INPUT, COUNTS_EXPECTED),
    (CRAWL_INPUT, CRAWL_EXPECTED),
    (PEOPLE_INPUT, PEOPLE_EXPECTED),
    (PROFIT_INPUT, PROFIT_EXPECTED),
    (QUALITY_INPUT, QUALITY_EXPECTED),
    (RATINGS_INPUT, RATINGS_EXPECTED),
    (CORRELATIONS_INPUT, CORRELATIONS_EXPECTED),
    (RANK_OUTLIERS_INPUT, RANK_OUTLIERS_EXPECTED),
]
CASES = [
    pytest.param(tables, *case, id=case[0].__name__)
    for tables, results in EXAMPLES
    for case in results.items()
]


@pytest.mark.parametrize("tables, query, expected", CASES)
def test_report_matches_expected_rows(spark, tmp_path, tables, query, expected):
    result_df = query(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        collect_rows(result_df),
        [dict(zip(result_df.columns, row, strict=True)) for row in expected],
    )
