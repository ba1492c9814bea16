"""Tests for the crawl load: document assembly, load options, error reporting and idempotency."""

import json

import pytest

from reelmill.plans.assemble import ListingRange, load_crawl
from reelmill.plans.crawl import film_payloads
from reelmill.sources.film_table import FilmTable
from reelmill.sources.results import ResultFolder
from tests.support.build import (
    make_film,
    create_df,
    make_listing_page,
    record,
    make_response,
    make_reviews_page,
    make_film_responses,
)
from tests.support.compare import collect_rows, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return FilmTable(spark, str(tmp_path / "films"))


@pytest.fixture
def load(spark, table, tmp_path):
    """Provide a function that runs the load and returns the table's film ids in insertion order."""

    def run_load(responses, **options):
        load_crawl(
            create_df(spark, "responses", responses),
            table,
            ResultFolder(str(tmp_path)),
            **options,
        )
        return [
            row[0]
            for row in table.read().orderBy("_id").select("data.filmId").collect()
        ]

    return run_load


@pytest.fixture
def crawl():
    film_ids_by_page = {1: (3, 2, 1), 2: (4, 3, 5)}
    pages = [
        make_response(page, "listing", make_listing_page(*film_ids), page=page)
        for page, film_ids in film_ids_by_page.items()
    ]
    return pages + [
        response for film_id in range(1, 7) for response in make_film_responses(film_id)
    ]


def test_assembles_complete_document_and_preserves_undeclared_fields(load, table):
    data = {
        "year": "1999",
        "facts": ["x"],
        "slogan": "Девиз",
        "genres": [{"genre": "драма"}],
    }
    payload = record(
        301,
        "Альфа",
        data,
        rating={"rating": 7.0, "votes": 9},
        budget={"grossWorld": 2**33},
        extra=None,
    )
    staff = [
        {"staffId": 5, "nameRu": "Анна", "professionKey": "ACTOR", "posterUrl": "x"},
        {"staffId": 6},
    ]
    load(
        [
            make_response(1, "listing", make_listing_page(301)),
            make_response(2, "film", payload, 301),
            make_response(
                3, "reviews", make_reviews_page(all=10, pos=7, perc="70%"), 301
            ),
            make_response(4, "staff", json.dumps(staff), 301),
        ]
    )
    (document,) = collect_rows(table.read())
    assert document["data"]["genres"] == [{"genre": "драма"}]
    assert document["budget"]["grossWorld"] == 2**33
    assert list(document["review"].values()) == [10, 7, 0, 0, "70%"]
    assert [list(credit.values()) for credit in document["persons"]] == [
        [301, 5, "Анна", None, None, None, "ACTOR", 1],
        [301, 6, None, None, None, None, None, 2],
    ]
    expected = json.loads(payload) | {
        "review": document["review"],
        "persons": document["persons"],
    }
    del expected["data"]["facts"]
    assert json.loads(document["raw_json"]) == expected
    assert '"rating":7.0' in document["raw_json"]


@pytest.mark.parametrize(
    "payload",
    [
        '{"data": {}}',
        '{\n "data": {\n  "a": "1", "b": 1, "c": "[1]", "d\\"": [\n1], "e": "#\\\\", "f": "", "g": "null", "h": null}}',
        '{"data": {"nameRu": "а", "nameRu": "б"}, "x": 1, "x": 2}',
        '{"data": {"nested": {"a": 1, "a": 2}}, "x": {"a": 1, "a": 2}}',
        '{"data": {"year": 1999, "genres": "нет"}, "rating": {"rating": NaN}, "budget": [], "persons": 1}',
    ],
)
def test_loads_edge_case_payloads_without_data_loss(load, table, payload):
    assert load(
        [
            make_response(1, "listing", make_listing_page(1)),
            make_response(2, "film", payload, 1),
            *make_film_responses(1),
        ]
    ) == [1]
    (document,) = collect_rows(table.read())
    expected = json.loads(payload, parse_constant=str) | {
        "review": document["review"],
        "persons": [],
    }
    expected["data"]["filmId"] = 1
    assert json.loads(document["raw_json"], parse_constant=str) == expected
    assert "\n" not in document["raw_json"]


def test_load_preserves_listing_order_and_is_idempotent(load, crawl):
    assert load(crawl) == [3, 2, 1, 4, 5]
    assert load(crawl) == [3, 2, 1, 4, 5]


def test_payload_with_mismatched_film_id_is_not_duplicated(load):
    responses = [
        make_response(1, "listing", make_listing_page(1)),
        make_response(2, "film", record(999), 1),
        *make_film_responses(1),
    ]
    assert load(responses) == load(responses) == [1]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {
                "listing_range": ListingRange(
                    start_page=1, start_film=3, end_page=2, end_film=2
                )
            },
            [1, 4, 3],
        ),
        (
            {"listing_range": ListingRange(start_page=2, start_film=-4, end_film=1)},
            [4, 3, 5],
        ),
        ({"listing_range": ListingRange(start_page=2, end_page=1)}, []),
        ({"max_film_id": 2}, [2, 1]),
    ],
)
def test_filters_films_by_listing_range_and_max_film_id(load, crawl, options, expected):
    assert load(crawl, **options) == expected


def test_skips_existing_films_unless_table_is_cleared(spark, load, table, crawl):
    table.write(create_df(spark, "films", [make_film(3), make_film(77)]))
    assert load(crawl) == [3, 77, 2, 1, 4, 5]
    assert load(crawl, clear=True) == [3, 2, 1, 4, 5]


def test_incomplete_films_are_reported_then_loaded_when_missing_responses_arrive(
    spark, load, tmp_path
):
    partial_crawl = [
        make_response(1, "listing", make_listing_page(1, 2, 3)),
        *make_film_responses(1),
        make_response(2, "film", record(2), 2),
    ]
    partial_crawl += [
        make_response(3, "reviews", "captcha", 2),
        make_response(4, "staff", None, 2, status=404),
    ]
    assert load(partial_crawl) == [1]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unassembled_films"))
    ) == [
        (2, "no_usable_reviews", None),
        (3, "no_usable_film,no_usable_reviews,no_usable_staff", None),
    ]
    assert load(partial_crawl + make_film_responses(2) + make_film_responses(3)) == [
        1,
        2,
        3,
    ]


def test_quarantines_invalid_film_payloads(spark, data_dir_of, tmp_path):
    # The malformed bodies are synthetic test data.
    bodies = {1: record(1), 2: '{"data": {"fi', 3: '{"message": "нет"}', 4: None}
    responses = [
        make_response(response_id, "film", body, 1)
        for response_id, body in bodies.items()
    ]
    film_payloads(
        spark,
        data_dir_of(
            responses=responses * 2 + [make_response(5, "film", "", 1, status=500)]
        ),
        tmp_path,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "refused_payloads"))
    assert collect_sorted_tuples(
        rejected_df.select("response_id", "body", "reason")
    ) == [
        (2, bodies[2], "not_a_json_object"),
        (3, bodies[3], "no_data_object"),
        (4, None, "not_a_json_object"),
    ]


def test_handles_ids_and_counts_of_any_length(load, table):
    reviews = [
        make_response(10 + n, "reviews", make_reviews_page(all=count), n)
        for n, count in ((1, 10**9), (2, 2**31))
    ]
    listing = make_response(
        1, "listing", make_listing_page(1, 2, f"{3:019}", "9" * 30), page=1
    )
    assert load(
        [
            listing,
            *reviews,
            *make_film_responses(1),
            *make_film_responses(2),
            *make_film_responses(3),
        ]
    ) == [1, 2, 3]
    assert collect_sorted_tuples(
        table.read().select("data.filmId", "review.reviewAllCount")
    ) == [(1, 10**9), (2, None), (3, 1)]


def test_report_includes_latest_site_error_message(spark, load, tmp_path):
    errors = [
        make_response(
            n, "reviews", f'<h1 class="error-message__title">Сбой &#8470;{n}</h1>', 1
        )
        for n in (2, 3)
    ]
    payload, _, staff = make_film_responses(1)
    assert (
        load(
            [
                make_response(1, "listing", make_listing_page(1), page=1),
                *errors,
                payload,
                staff,
            ]
        )
        == []
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unassembled_films"))
    ) == [(1, "no_usable_reviews", "Сбой №3")]


def test_failed_overwrite_leaves_table_readable(spark, table):
    table.write(create_df(spark, "films", [make_film(1)]))
    failing_df = spark.range(5).selectExpr(
        "if(id < 3, id, raise_error('disk full')) AS _id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df, clear=True)
    assert collect_sorted_tuples(table.read().select("data.filmId")) == [(1,)]
