"""Crawl load job: assemble film documents from landed listings, payloads, review pages and staff lists."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    lit,
    min_by,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reelmill.functions import responses as R
from reelmill.functions.evaluation import with_column_no_inline
from reelmill.functions.json_text import (
    KEEP_NULLS_OPTIONS,
    update_json_object,
    with_json_array,
    with_json_object,
)
from reelmill.operators.joins import broadcast_if_small, fits_broadcast
from reelmill.plans.crawl import extract_links_for_load
from reelmill.session import run_concurrently
from reelmill.sources import schemas
from reelmill.sources.film_table import (
    FilmTable,
    get_distinct_film_ids,
    assign_ids_to_new_films,
)
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.tables import read_films, read_responses
from reelmill.sources.workspace import materialize

# Response kinds required to build a film document.
REQUIRED_RESPONSE_KINDS = ("film", "reviews", "staff")


@dataclass(frozen=True)
class ListingRange:
    """An inclusive range of listing entries, bounded by page and position."""

    start_page: int = 1
    start_film: int = 1
    end_page: int | None = None
    end_film: int = R.FILMS_PER_PAGE

    def holds_link(self) -> Column:
        return R.in_listing_range(*[lit(bound).cast("int") for bound in astuple(self)])


def select_film_requests(responses: DataFrame, max_film_id: int) -> DataFrame:
    """Filter to film, reviews and staff responses with status 200 or 404, adding the requested ``film_id``."""
    requests = responses.filter(
        col("kind").isin(*REQUIRED_RESPONSE_KINDS) & col("status").isin(200, 404)
    )
    return requests.withColumn("film_id", R.requested_film_id()).filter(
        col("film_id") <= max_film_id
    )


def exclude_stored_films(
    requests: DataFrame, stored_films: DataFrame, max_film_id: int
) -> DataFrame:
    """Return the ``select_film_requests`` rows for films that are not in ``stored_films``."""
    stored_ids = get_distinct_film_ids(stored_films).filter(
        col("film_id").between(0, max_film_id)
    )
    return requests.join(
        broadcast_if_small(stored_ids, at_most=max_film_id + 1), "film_id", "left_anti"
    )


def find_first_definitive_responses(
    requests: DataFrame, *, readable_reviews_only: bool
) -> DataFrame:
    """Return the lowest ``response_id`` of a definitive response per ``film_id`` and ``kind``.

    A film payload must contain a data object. For reviews and staff, a 404 is also definitive and means an
    empty result. Bodies are validated during the scan, so retries are deduplicated map-side and only ids
    are shuffled.
    """
    parsed = _parse_payloads(
        requests.filter(R.is_definitive_response()),
        schemas.DOCUMENT_KEY_SCHEMA,
        schemas.build_struct(staffId=schemas.LONG),
    )
    is_review = col("kind") == "reviews"
    if readable_reviews_only:
        is_review &= R.are_review_items_valid(R.review_items(), max_digits=None)
    valid_responses = parsed.filter(
        col("payload.data").isNotNull() | col("members").isNotNull() | is_review
    )
    return valid_responses.groupBy("film_id", "kind").agg(
        F.min("response_id").alias("response_id")
    )


def fetch_selected_responses(
    requests: DataFrame, selected_ids: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Semi-join ``requests`` to ``selected_ids``. Bodies are shuffled only if there are too many ids to broadcast."""
    return requests.join(
        broadcast_if_small(selected_ids.select("response_id"), at_most),
        "response_id",
        "left_semi",
    )


def pivot_response_parts(selected_responses: DataFrame) -> DataFrame:
    """Pivot to one row per ``film_id``, with a column for each of ``REQUIRED_RESPONSE_KINDS``.

    Each column holds the first response of that kind, parsed, or null if there is none.
    """
    parsed = _parse_payloads(
        selected_responses, schemas.PAYLOAD_SCHEMA, schemas.STAFF_MEMBER_SCHEMA
    )
    parsed = with_column_no_inline(
        parsed, "items", when(col("kind") == "reviews", R.review_items())
    )

    def first_response(kind: str, *columns: str) -> Column:
        response_id = when(col("kind") == kind, col("response_id"))
        return min_by(struct("response_id", *columns), response_id).alias(kind)

    agg_exprs = (
        first_response("film", "payload", "body"),
        first_response("reviews", "items"),
        first_response("staff", "members"),
    )
    return parsed.groupBy("film_id").agg(*agg_exprs)


def has_all_parts() -> Column:
    """Return whether a ``pivot_response_parts`` row has every part required to build a document."""
    has_film, has_reviews, has_staff = (
        col(kind).isNotNull() for kind in REQUIRED_RESPONSE_KINDS
    )
    return has_film & has_reviews & has_staff


def build_film_documents(response_parts: DataFrame) -> DataFrame:
    """Keep the complete ``pivot_response_parts`` rows and add the five top-level document fields and ``raw_json``.

    The document uses the requested film id rather than the id in its payload, so that the next load
    recognizes the film as already stored.
    """
    film_id = col("film_id")
    payload = col("film.payload")

    def build_credit(member: Column, index: Column) -> Column:
        details = [
            member[name].alias(name)
            for name in schemas.PERSON_DETAILS_SCHEMA.fieldNames()
        ]
        person_id = member["staffId"].alias("personId")
        return struct(
            film_id.alias("filmId"), person_id, *details, (index + 1).alias("number")
        )

    document_columns = {
        "data": payload["data"].withField("filmId", film_id),
        "rating": payload["rating"],
        "review": R.build_review_struct(col("reviews.items"), max_digits=None),
        "budget": payload["budget"],
        "persons": transform("staff.members", build_credit),
    }
    return (
        response_parts.filter(has_all_parts())
        .withColumns(document_columns)
        .withColumn("raw_json", _build_document_json())
    )


@dataclass(frozen=True)
class CrawlIndex:
    """An index of a crawl's new films and the responses needed to assemble them.

    ``requests`` holds the per-film responses, ``candidates`` the listed films that are not yet stored, and
    ``answers`` the ids of the first definitive responses. Only ids are materialized; bodies are fetched
    only for the selected responses.
    """

    requests: DataFrame
    candidates: DataFrame
    answers: DataFrame

    @classmethod
    def build(
        cls,
        responses: DataFrame,
        stored_films: DataFrame,
        listing_range: ListingRange | None = None,
        max_film_id: int = R.MAX_FILM_ID,
    ) -> CrawlIndex:
        def find_candidates() -> DataFrame:
            links = extract_links_for_load(responses).filter(
                col("film_id") <= max_film_id
            )
            if listing_range is not None:
                links = links.filter(listing_range.holds_link())
            listed_films = links.groupBy("film_id").agg(
                F.min(struct("response_id", "position")).alias("first_listed")
            )
            return assign_ids_to_new_films(
                listed_films, stored_films, ["first_listed"]
            ).select("film_id", "_id")

        def find_definitive_responses() -> DataFrame:
            # Skip validating stored films, but only if their ids can be broadcast; otherwise the anti join would shuffle all bodies.
            requests_to_validate = (
                exclude_stored_films(requests, stored_films, max_film_id)
                if fits_broadcast(max_film_id + 1)
                else requests
            )
            return materialize(
                find_first_definitive_responses(
                    requests_to_validate, readable_reviews_only=True
                )
            )

        requests = select_film_requests(responses, max_film_id)
        return cls(
            requests,
            *run_concurrently(
                responses.sparkSession, find_candidates, find_definitive_responses
            ),
        )

    def documents(self) -> DataFrame:
        """Build a document for each candidate whose required responses have all landed."""
        candidate_count = self.candidates.count()
        candidates = broadcast_if_small(self.candidates, at_most=candidate_count)
        selected_responses = fetch_selected_responses(
            self.requests,
            self.answers.join(candidates, "film_id", "left_semi"),
            len(REQUIRED_RESPONSE_KINDS) * candidate_count,
        )
        return build_film_documents(pivot_response_parts(selected_responses)).join(
            candidates, "film_id"
        )

    def load(
        self,
        table: FilmTable,
        reports: ResultFolder,
        *,
        clear: bool = False,
        force: bool = False,
    ) -> None:
        """Write the documents and the ``unassembled_films`` report. See ``load_crawl`` for details."""
        run_concurrently(
            table.spark,
            lambda: reports.write(
                "unassembled_films",
                _get_unassembled_films(self.candidates, self.answers, self.requests),
            ),
            lambda: table.write(self.documents(), clear=clear, force=force),
        )


def load_crawl(
    responses: DataFrame,
    table: FilmTable,
    reports: ResultFolder,
    *,
    listing_range: ListingRange | None = None,
    max_film_id: int = R.MAX_FILM_ID,
    clear: bool = False,
    force: bool = False,
) -> None:
    """Append to ``table`` every listed film that is not yet stored and whose required responses have all landed.

    Incomplete new films are written to the ``unassembled_films`` report, with their missing parts as the reason
    and the last ``site_error`` returned instead of their reviews. With ``clear``, the assembled films overwrite
    the table's documents; overwriting with an empty result requires ``force``.
    """
    index = CrawlIndex.build(
        responses, table.kept_documents(clear), listing_range, max_film_id
    )
    index.load(table, reports, clear=clear, force=force)


def assemble_films(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the landed crawl into a working copy of the film table and return the newly added films."""
    films = read_films(spark, data_dir)
    results = resolve_result_folder(spark, output)
    stored_films = FilmTable.preview_of_copy(spark, data_dir, results)
    index, table = run_concurrently(
        spark,
        lambda: CrawlIndex.build(read_responses(spark, data_dir), stored_films),
        lambda: FilmTable.working_copy(spark, data_dir, results),
    )
    index.load(table, results)
    return table.added_since(films).select(
        col("data.filmId").alias("film_id"),
        col("data.nameRu").alias("name"),
        "data.year",
        "rating.rating",
        col("review.reviewAllCount").alias("reviews"),
        array_size("persons.number").alias("persons"),
    )


def _parse_payloads(
    responses: DataFrame, payload_schema: StructType, staff_member_schema: StructType
) -> DataFrame:
    """Parse film response bodies into ``payload`` and staff response bodies into ``members``."""
    kind, body = col("kind"), col("body")
    payloads = with_json_object(
        responses,
        "payload",
        when((kind == "film") & R.has_status(200), body),
        payload_schema,
    )
    staff_json = when(kind == "staff", when(R.has_status(404), "[]").otherwise(body))
    return with_json_array(payloads, "members", staff_json, staff_member_schema)


def _get_unassembled_films(
    candidates: DataFrame, definitive_responses: DataFrame, requests: DataFrame
) -> DataFrame:
    errors = requests.filter(R.has_content() & ~R.is_captcha() & R.is_site_error())
    errors = errors.select(
        "film_id",
        struct("response_id", R.error_message().alias("message")).alias("error"),
    )
    combined = candidates.unionByName(
        definitive_responses, allowMissingColumns=True
    ).unionByName(errors, allowMissingColumns=True)
    missing_reasons = [
        when(count_if(col("kind") == kind) == 0, f"no_usable_{kind}")
        for kind in REQUIRED_RESPONSE_KINDS
    ]
    films = combined.groupBy("film_id").agg(
        when(count("_id") > 0, concat_ws(",", *missing_reasons)).alias("reason"),
        F.max("error")["message"].alias("site_error"),
    )
    return films.filter(col("reason") != "")


@cache
def _build_document_json() -> Column:
    """Build the document JSON from the raw payload, preserving fields that are not in the schema.

    Sets ``data.filmId``, drops ``data.facts``, and adds ``review`` and ``persons``.
    """
    payload_json = col("film.body")
    film_id = col("film_id").cast("string")
    data_json = update_json_object(
        from_json(payload_json, "data string")["data"],
        {"filmId": film_id},
        drop=["facts"],
    )
    review_json = coalesce(to_json("review", KEEP_NULLS_OPTIONS), lit("null"))
    return update_json_object(
        payload_json,
        {
            "data": data_json,
            "review": review_json,
            "persons": to_json("persons", KEEP_NULLS_OPTIONS),
        },
    )
