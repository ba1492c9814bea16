"""Column expressions that classify raw crawl responses and parse their pages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    rtrim,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from reelmill.functions import html

PAGE_KINDS = ("listing", "reviews")
API_KINDS = ("film", "staff")

# Marker text and CSS classes used in the source site's pages.
CAPTCHA_TEXT = "captcha"
ERROR_TITLE_CLASS = "error-message__title"
FILM_LINK_CLASS = "selection-film-item-meta__link"
PAGE_NUMBER_CLASS = "paginator__page-number"
REVIEW_LIST_CLASS = "resp_type"

# Maps the CSS class of each list item to its field in the review struct.
REVIEW_COUNT_CLASSES = {
    "all": "reviewAllCount",
    "pos": "reviewPositiveCount",
    "neg": "reviewNegativeCount",
    "neut": "reviewNeutralCount",
}
REVIEW_RATIO_CLASS = "perc"

# The size of a full listing page, and the highest film id that the source's API serves.
FILMS_PER_PAGE = 50
MAX_FILM_ID = 2_000_000

# Maximum digit counts guaranteed to fit in 64- and 32-bit integers. Reports enforce them; loads accept any length.
LONG_DIGITS = 18
INT_DIGITS = 9


def has_status(status: int) -> Column:
    """Compare the HTTP status null-safely, so a failed connection gives false rather than null."""
    return col("status").eqNullSafe(status)


def has_content() -> Column:
    return has_status(200) & col("body").isNotNull()


def is_captcha() -> Column:
    return col("kind").isin(*PAGE_KINDS) & col("body").contains(CAPTCHA_TEXT)


def is_site_error() -> Column:
    return col("kind").isin(*PAGE_KINDS) & html.has_element(
        col("body"), "h1", ERROR_TITLE_CLASS
    )


@cache
def error_message() -> Column:
    """Extract the title of a site error page, or null if it has no text."""
    return html.extract_leading_text(
        get(html.elements(col("body"), "h1", ERROR_TITLE_CLASS), 0)
    )


def is_usable() -> Column:
    """Check for valid content. Status alone is not enough, as the site serves captchas and error pages with 200."""
    return has_content() & ~is_captcha() & ~is_site_error()


def is_definitive_response() -> Column:
    """Check whether the request needs no retry because it returned usable content or a 404."""
    return has_status(404) | is_usable()


def classify_response() -> Column:
    """Classify a response as ok, absent, bad_key, throttled, captcha, site_error or error."""
    is_api_response = col("kind").isin(*API_KINDS)
    return (
        when(~col("kind").isin(*API_KINDS, *PAGE_KINDS), "error")
        .when(has_status(404), "absent")
        .when(is_api_response & has_status(401), "bad_key")
        .when(is_api_response & has_status(429), "throttled")
        .when(~has_content(), "error")
        .when(is_captcha(), "captcha")
        .when(is_site_error(), "site_error")
        .otherwise("ok")
    )


def requested_film_id() -> Column:
    """Parse ``film_ref`` as a bigint; null unless it contains only digits, with no leading zeros."""
    ref = col("film_ref")
    return when(ref.rlike(r"\A(0|[1-9][0-9]*)\z"), ref.try_cast("bigint"))


def extract_film_links(page: Column) -> Column:
    """Extract the film URLs from a listing page, in document order."""
    return html.extract_attribute_values(page, "a", FILM_LINK_CLASS, "href")


def extract_titled_film_links(page: Column) -> Column:
    """Extract the ``href`` and decoded ``title`` of each film link on a listing page, in document order."""
    return transform(
        html.elements(page, "a", FILM_LINK_CLASS),
        lambda link: struct(
            html.extract_attribute(link, "href").alias("href"),
            html.extract_text(link).alias("title"),
        ),
    )


def parse_film_id(href: Column, max_digits: int | None = LONG_DIGITS) -> Column:
    """Parse a URL's last non-empty path segment; null unless it is a bigint of at most ``max_digits`` digits."""
    segment = substring_index(rtrim(href, lit("/")), "/", -1)
    return when(_is_number(segment, max_digits), segment.try_cast("bigint"))


def extract_page_count(page: Column) -> Column:
    """Extract the page number from the last pagination link, or null if there is none."""
    label = html.extract_text(
        try_element_at(html.elements(page, "a", PAGE_NUMBER_CLASS), lit(-1))
    )
    return get(
        regexp_extract_all(label, lit(r"(?U)\A\s*([0-9]{1,9})\s*\z"), 1), 0
    ).cast("int")


def in_listing_range(
    start_page: Column, start_film: Column, end_page: Column, end_film: Column
) -> Column:
    """Check whether a link's ``page`` and ``position`` fall within a user-supplied range.

    Both bounds are inclusive. Start values are clamped to at least 1, and the end position to between 1 and
    ``FILMS_PER_PAGE``. A null end page means there is no upper bound.
    """

    def build_sort_key(page: Column, position: Column) -> Column:
        return struct(page.alias("page"), position.alias("position"))

    one = lit(1)
    link_key = build_sort_key(col("page"), col("position"))
    lower_bound = build_sort_key(greatest(start_page, one), greatest(start_film, one))
    upper_bound = build_sort_key(
        end_page, least(greatest(end_film, one), lit(FILMS_PER_PAGE))
    )
    return (link_key >= lower_bound) & (end_page.isNull() | (link_key <= upper_bound))


@cache
def review_items() -> Column:
    """Extract the ``(css_class, value)`` items from a reviews response. A 404 gives an empty array."""
    page = when(has_status(404), "").otherwise(col("body"))
    return html.extract_list_items(page, REVIEW_LIST_CLASS, "b")


def are_review_items_valid(
    items: Column, max_digits: int | None = INT_DIGITS
) -> Column:
    """Check that every review item has a value and every count is a number of at most ``max_digits`` digits."""

    def is_valid_item(item: Column) -> Column:
        is_count = item["css_class"].isin(*REVIEW_COUNT_CLASSES)
        return item["value"].isNotNull() & (
            ~is_count | _is_number(item["value"], max_digits)
        )

    return forall(items, is_valid_item)


def build_review_struct(items: Column, max_digits: int | None = INT_DIGITS) -> Column:
    """Build a document's ``review`` struct, or null if the items are invalid.

    If a class is duplicated, its last value is used. Counts that overflow a 32-bit integer are null.
    """

    def get_last_value(css_class: str, default: str) -> Column:
        matching_items = F.filter(items, lambda item: item["css_class"] == css_class)
        return coalesce(try_element_at(matching_items, lit(-1))["value"], lit(default))

    counts = [
        get_last_value(css_class, "0").try_cast("int").alias(name)
        for css_class, name in REVIEW_COUNT_CLASSES.items()
    ]
    ratio = get_last_value(REVIEW_RATIO_CLASS, "").alias("reviewAllPositiveRatio")
    return when(are_review_items_valid(items, max_digits), struct(*counts, ratio))


def _is_number(text: Column, max_digits: int | None) -> Column:
    return text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z")
