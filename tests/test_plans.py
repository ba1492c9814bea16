"""Check physical plans for the properties that let queries scale, such as schema pruning and predicate pushdown."""

import re

import pytest

from reelmill.plans import (
    assemble,
    correlations,
    counts,
    crawl,
    people,
    profit,
    quality,
    ratings,
)
from reelmill.session import settings
from reelmill.sources.tables import read_responses


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1_000,
        },
    ):
        yield lambda query: get_executed_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (counts.films_by_country_year, "year country"),
        (counts.age_limit_mix_by_decade, "year ratingAgeLimits"),
        (ratings.catalogue_cube, "year country genre rating"),
        (ratings.country_rating_trend, "year country rating"),
        (people.person_careers, "year rating personId professionKey"),
        (people.approx_people_by_country, "year country personId"),
        (profit.budgets_in_usd, "_id budget currency usd_per_unit"),
        (
            profit.profit_by_genre_year,
            "year genre budget grossWorld grossRu grossUsa currency usd_per_unit",
        ),
        (
            profit.director_profit,
            "_id personId professionKey budget grossWorld grossRu grossUsa currency usd_per_unit",
        ),
        (crawl.classify_responses, "response_id kind status body"),
    ],
)
def test_scans_prune_unused_nested_fields(plan, query, fields):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan(query)))
    assert set(re.findall(r"(\w+):(?!struct|array)", read_schemas)) == set(
        fields.split()
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (crawl.listing_film_links, "EqualTo(kind,listing)"),
        (crawl.film_staff, "EqualNullSafe(status,200)"),
        (profit.profit_extremes, "IsNotNull(budget.budget)"),
        (counts.age_limit_mix_by_decade, "IsNotNull(data.ratingAgeLimits)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, query, pushed):
    assert pushed in " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan(query)))


@pytest.mark.parametrize(
    "query",
    [
        counts.films_by_genre_year,
        crawl.listing_film_links,
        crawl.listed_film_titles,
        crawl.crawl_site_errors,
        crawl.review_counts,
        crawl.film_staff,
        profit.director_profit,
    ],
)
def test_single_shuffle_and_no_python_udfs(plan, query):
    plan_text = plan(query)
    assert len(re.findall(r"\bExchange ", plan_text)) == 1
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        counts.top_countries,
        counts.coproduction_pairs,
        ratings.fill_missing_ratings,
        correlations.rank_pairs,
        correlations.rank_ellipse_outliers,
        people.director_actor_pairs,
    ],
)
def test_no_cross_joins(plan, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(query))


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan(profit.top_profit_by_country))


@pytest.mark.parametrize(
    ("query", "costly_step"),
    [
        (quality.snapshot_collection_diff, "from_json(StructField(box"),
        (crawl.listing_film_links, "regexp_extract_all("),
        (crawl.crawl_fetch_plan, "regexp_extract_all("),
        (people.person_careers, "sort_array("),
        (profit.director_profit, "zip_with("),
    ],
)
def test_expensive_expression_is_not_duplicated_in_filters(plan, query, costly_step):
    assert plan(query).count(costly_step) == 1


def test_response_deduplication_uses_hash_aggregate_without_body_column(plan):
    plan_text = plan(
        lambda *args: assemble.find_first_definitive_responses(
            build_film_requests(*args), readable_reviews_only=True
        )
    )
    aggregate_plan, _ = plan_text.split("Filter", 1)
    assert "partial_min(response_id" in aggregate_plan
    assert not re.search("body|payload|Sort", aggregate_plan)


def build_film_requests(spark, data_dir):
    return assemble.select_film_requests(
        read_responses(spark, data_dir), max_film_id=100
    )
