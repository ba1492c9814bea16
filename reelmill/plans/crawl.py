"""Parse the crawler's raw responses and work out what still needs to be fetched.

A response can be ingested twice. Deduplication runs after each body has been reduced to the few values
a report needs, so bodies are parsed map-side and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from reelmill.functions import responses as R
from reelmill.functions.evaluation import posexplode_no_inline, with_column_no_inline
from reelmill.functions.json_text import with_json_array, with_json_object
from reelmill.operators.dedupe import first_per_key
from reelmill.sources import schemas
from reelmill.sources.film_table import get_distinct_film_ids
from reelmill.sources.results import Output, resolve_result_folder
from reelmill.sources.tables import read_crawl_runs, read_films, read_responses
from reelmill.sources.workspace import materialize


def filter_by_kind(responses: DataFrame, kind: str) -> DataFrame:
    return responses.filter(col("kind") == kind)


def filter_usable_responses(responses: DataFrame, kind: str) -> DataFrame:
    return filter_by_kind(responses, kind).filter(R.is_usable())


def extract_listing_links(responses: DataFrame) -> DataFrame:
    """Return one row per film link on a usable listing: response_id, page, position (1-based), href and film_id."""
    return _explode_links(
        _parse_listing_pages(responses).distinct(), "response_id", "page"
    )


def extract_links_for_load(responses: DataFrame) -> DataFrame:
    """Like ``extract_listing_links``, but for loads: ids have no digit limit and pages are not deduplicated."""
    return _explode_links(
        _parse_listing_pages(responses), "response_id", "page", max_digits=None
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a success, missing page, throttled request, bad API key, captcha or error."""
    return (
        read_responses(spark, data_dir)
        .select("response_id", "kind", R.classify_response().alias("outcome"))
        .distinct()
    )


def crawl_site_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the message from each error page returned instead of a listing or reviews page."""
    errors = read_responses(spark, data_dir).filter(
        R.has_content() & ~R.is_captcha() & R.is_site_error()
    )
    return errors.select(
        "response_id", "run_id", "url", "fetched_at", R.error_message().alias("message")
    ).distinct()


def listing_film_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film links of every listing page, with their positions on the page and their film ids."""
    return extract_listing_links(read_responses(spark, data_dir)).select(
        "response_id", "position", "page", "href", "film_id"
    )


def listed_film_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed film's title from the first link to it, including films that the crawl cannot load."""
    exploded_links = posexplode(R.extract_titled_film_links(col("body"))).alias(
        "position", "link"
    )
    links = filter_usable_responses(read_responses(spark, data_dir), "listing").select(
        "response_id", exploded_links
    )
    film_id = R.parse_film_id(col("link.href")).alias("film_id")
    titles = links.select(film_id, "response_id", "position", "link.title").dropna(
        subset="film_id"
    )
    return first_per_key(titles, ["film_id"], ["response_id", "position"]).drop(
        "position"
    )


def listing_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's total page count, its link count, and whether it is the last page of its run."""
    body, page = col("body"), col("page")
    pages = filter_usable_responses(read_responses(spark, data_dir), "listing").select(
        "response_id",
        "run_id",
        "page",
        R.extract_page_count(body).alias("pages_total"),
        array_size(R.extract_film_links(body)).alias("links"),
    )
    is_last = coalesce(
        (page >= col("pages_total")) | (page == col("end_page")), lit(False)
    )
    return (
        pages.distinct()
        .join(read_crawl_runs(spark, data_dir), "run_id", "left")
        .select(
            "response_id",
            "run_id",
            "page",
            "pages_total",
            is_last.alias("is_last"),
            "links",
        )
    )


def listing_run_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing entries within each run's requested range, using its first usable response per page."""
    listings = filter_usable_responses(
        read_responses(spark, data_dir), "listing"
    ).select("run_id", "page", "response_id", _extract_hrefs())
    pages = first_per_key(
        listings.filter(col("page").isNotNull()), ["run_id", "page"], ["response_id"]
    )
    bounds = ["start_page", "start_film", "end_page", "end_film"]
    links = _explode_links(
        pages.join(read_crawl_runs(spark, data_dir), "run_id"),
        "run_id",
        "page",
        *bounds,
    )
    return links.filter(R.in_listing_range(*map(col, bounds))).select(
        "run_id", "page", "position", "film_id"
    )


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the review counts from each reviews page. A missing page is treated as having no reviews."""
    definitive_responses = filter_by_kind(
        read_responses(spark, data_dir), "reviews"
    ).filter(R.is_definitive_response())
    pages = with_column_no_inline(definitive_responses, "items", R.review_items())
    reviews = pages.select(
        "response_id", "film_ref", R.build_review_struct(col("items")).alias("review")
    ).distinct()
    value_columns = [
        "all_count",
        "positive_count",
        "negative_count",
        "neutral_count",
        "positive_ratio",
    ]
    flattened = reviews.select(
        "response_id", "film_ref", col("review").isNotNull(), "review.*"
    )
    return flattened.toDF("response_id", "film_ref", "valid", *value_columns)


def film_payloads(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Parse every film payload into typed columns, and quarantine bodies without film data in ``refused_payloads``."""
    ok_responses = filter_by_kind(read_responses(spark, data_dir), "film").filter(
        R.has_status(200)
    )
    has_film_data = col("payload.data").isNotNull()
    parsed = materialize(
        with_json_object(ok_responses, "payload", col("body"), schemas.PAYLOAD_SCHEMA)
        .select(
            "response_id",
            "payload",
            when(~has_film_data, struct("film_ref", "url", "body")).alias("refused"),
        )
        .dropDuplicates(["response_id"])
    )
    reason = when(col("payload").isNull(), "not_a_json_object").otherwise(
        "no_data_object"
    )
    rejected = parsed.filter(~has_film_data).select(
        "response_id", "refused.*", reason.alias("reason")
    )
    resolve_result_folder(spark, output).write("refused_payloads", rejected)
    field_paths = {
        "film_id": "data.filmId",
        "name": "data.nameRu",
        "year": "data.year",
        "age_limit": "data.ratingAgeLimits",
        "countries": "data.countries.country",
        "genres": "data.genres.genre",
        "rating": "rating.rating",
        "rating_imdb": "rating.ratingImdb",
        "critics": "rating.ratingFilmCritics",
        "budget": "budget.budget",
        "gross_world": "budget.grossWorld",
        "gross_ru": "budget.grossRu",
        "gross_usa": "budget.grossUsa",
    }
    columns = [col(f"payload.{path}").alias(name) for name, path in field_paths.items()]
    return parsed.filter(has_film_data).select("response_id", *columns)


def film_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every fetched staff list into one row per credit, numbered from 1."""
    staff_responses = filter_usable_responses(read_responses(spark, data_dir), "staff")
    staff_lists = with_json_array(
        staff_responses, "staff", col("body"), schemas.STAFF_MEMBER_SCHEMA
    )
    member_columns = [
        "person_id",
        "name_ru",
        "name_en",
        "description",
        "profession_text",
        "profession_key",
    ]
    return (
        staff_lists.select("response_id", "film_ref", "staff")
        .distinct()
        .select(
            "response_id",
            "film_ref",
            posexplode_no_inline("staff").alias("index", "member"),
        )
        .select("response_id", col("index") + 1, "film_ref", "member.*")
        .toDF("response_id", "number", "film_ref", *member_columns)
    )


def crawl_fetch_plan(
    spark: SparkSession, data_dir: str, max_film_id: int = R.MAX_FILM_ID
) -> DataFrame:
    """Classify every listed film id as already stored, too large for the source, or to be fetched."""
    listed_ids = (
        extract_listing_links(read_responses(spark, data_dir))
        .groupBy("film_id")
        .agg(
            count("*").alias("listings"),
            F.min(struct("response_id", "position")).alias("first"),
        )
        .filter(col("film_id").isNotNull())
    )
    stored_ids = get_distinct_film_ids(read_films(spark, data_dir)).withColumn(
        "stored", lit(True)
    )
    decision = (
        when(col("stored"), "stored")
        .when(col("film_id") > max_film_id, "too_large")
        .otherwise("fetch")
    )
    return listed_ids.join(stored_ids, "film_id", "left").select(
        "film_id", "listings", "first.*", decision.alias("decision")
    )


def crawl_resume_points(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compute each run's resume point: its highest listing page and the last film it requested from that page."""
    responses = read_responses(spark, data_dir)
    listings = (
        filter_by_kind(responses, "listing")
        .filter(col("page").isNotNull())
        .select(
            "run_id",
            "page",
            "response_id",
            when(R.is_usable(), _extract_hrefs()).alias("hrefs"),
        )
        .withColumns(
            {
                "pages_back": -col("page").cast("bigint"),
                "unusable": col("hrefs").isNull(),
            }
        )
    )
    last_pages = materialize(
        first_per_key(listings, ["run_id"], ["pages_back", "unusable", "response_id"])
    )
    requested_ids = responses.select(
        "run_id", R.requested_film_id().alias("film_id")
    ).distinct()
    last_positions = (
        _explode_links(last_pages, "run_id")
        .join(requested_ids, ["run_id", "film_id"], "left_semi")
        .groupBy("run_id")
        .agg(F.max("position").alias("position"))
    )
    start_page, start_film = (
        greatest(bound, lit(1)) for bound in ("start_page", "start_film")
    )
    page = coalesce("page", start_page)
    position = coalesce("position", when(page == start_page, start_film), lit(1))
    resume_points = (
        read_crawl_runs(spark, data_dir)
        .join(last_pages, "run_id", "left")
        .join(last_positions, "run_id", "left")
        .select("run_id", page.alias("page"), position.alias("position"))
    )
    return resolve_result_folder(spark, output).write(
        "crawl_resume_points", resume_points
    )


def crawl_unanswered_requests(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Find the URLs with no definitive response in any run, which the next crawl must retry."""
    failure = when(
        ~R.is_definitive_response(),
        struct("fetched_at", "response_id", "run_id", "status"),
    )
    # A URL's definitive responses all have a null failure, so they are deduplicated map-side into one row.
    attempts = (
        read_responses(spark, data_dir)
        .select("url", failure.alias("failure"))
        .distinct()
    )
    unanswered = (
        attempts.groupBy("url", "failure.run_id")
        .agg(
            count("*").alias("attempts"),
            F.min("failure.fetched_at").alias("first_at"),
            F.max("failure").alias("last"),
        )
        .groupBy("url")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").alias("runs"),
            F.min("first_at").alias("first_at"),
            F.max("last")["fetched_at"].alias("last_at"),
            F.max("last")["status"].alias("last_status"),
            bool_or(col("last").isNull()).alias("answered"),
        )
        .filter(~col("answered"))
        .drop("answered")
    )
    return resolve_result_folder(spark, output).write(
        "crawl_unanswered_requests", unanswered
    )


def _extract_hrefs() -> Column:
    return R.extract_film_links(col("body")).alias("hrefs")


def _parse_listing_pages(responses: DataFrame) -> DataFrame:
    return filter_usable_responses(responses, "listing").select(
        "response_id", "page", _extract_hrefs()
    )


def _explode_links(
    pages: DataFrame, *columns: str, max_digits: int | None = R.LONG_DIGITS
) -> DataFrame:
    links = pages.select(*columns, posexplode_no_inline("hrefs").alias("index", "href"))
    position = (col("index") + 1).alias("position")
    return links.select(
        *columns,
        position,
        "href",
        R.parse_film_id(col("href"), max_digits).alias("film_id"),
    )
