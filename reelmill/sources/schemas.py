"""Declared schemas of the stored tables and of the JSON documents inside them."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases`` followed by the named nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


DATA_SCHEMA = build_struct(
    filmId=LONG,
    nameRu=STRING,
    year=STRING,
    countries=ArrayType(build_struct(country=STRING)),
    genres=ArrayType(build_struct(genre=STRING)),
    ratingAgeLimits=INT,
)
RATING_SCHEMA = build_struct(rating=DOUBLE, ratingImdb=DOUBLE, ratingFilmCritics=STRING)
REVIEW_SCHEMA = build_struct(
    reviewAllCount=INT,
    reviewPositiveCount=INT,
    reviewNegativeCount=INT,
    reviewNeutralCount=INT,
    reviewAllPositiveRatio=STRING,
)
# Box office grosses can overflow 32 bits, so they are declared as longs rather than inferred from a sample.
BUDGET_SCHEMA = build_struct(
    budget=STRING, grossWorld=LONG, grossRu=LONG, grossUsa=LONG
)

PERSON_DETAILS_SCHEMA = build_struct(
    nameRu=STRING,
    nameEn=STRING,
    description=STRING,
    professionText=STRING,
    professionKey=STRING,
)
CREDIT_SCHEMA = build_struct(
    build_struct(filmId=LONG, personId=LONG), PERSON_DETAILS_SCHEMA, number=INT
)
STAFF_MEMBER_SCHEMA = build_struct(build_struct(staffId=LONG), PERSON_DETAILS_SCHEMA)

PAYLOAD_SCHEMA = build_struct(
    data=DATA_SCHEMA, rating=RATING_SCHEMA, budget=BUDGET_SCHEMA
)
DOCUMENT_SCHEMA = build_struct(
    data=DATA_SCHEMA,
    rating=RATING_SCHEMA,
    review=REVIEW_SCHEMA,
    budget=BUDGET_SCHEMA,
    persons=ArrayType(CREDIT_SCHEMA),
)
DOCUMENT_KEY_SCHEMA = build_struct(data=build_struct(filmId=LONG))
DOCUMENT_FIELDS = tuple(DOCUMENT_SCHEMA.fieldNames())

FILMS_SCHEMA = build_struct(build_struct(_id=LONG), DOCUMENT_SCHEMA)
RESPONSES_SCHEMA = build_struct(
    response_id=LONG,
    run_id=LONG,
    fetched_at=TIMESTAMP,
    kind=STRING,
    page=INT,
    film_ref=STRING,
    url=STRING,
    status=INT,
    body=STRING,
)
CRAWL_RUNS_SCHEMA = build_struct(
    run_id=LONG,
    started_at=TIMESTAMP,
    sort_order=STRING,
    start_page=INT,
    start_film=INT,
    end_page=INT,
    end_film=INT,
)
SNAPSHOT_LINES_SCHEMA = build_struct(file_name=STRING, line_no=LONG, line=STRING)
RATES_SCHEMA = build_struct(currency=STRING, usd_per_unit=DecimalType(18, 8))

TABLE_SCHEMAS = {
    "films": FILMS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "rates": RATES_SCHEMA,
}
