"""Data quality reports: field completeness, schema drift and reconciliation against the snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    lit,
    regexp_substr,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from reelmill.functions import fields
from reelmill.functions.money import GROSS_COLUMNS
from reelmill.operators.dedupe import first_per_key
from reelmill.operators.json_profile import profile_json
from reelmill.plans.snapshots import LINE_KEY, parse_records
from reelmill.sources import schemas
from reelmill.sources.inference import (
    TypeOverrides,
    infer_schema,
    prune_schema,
    override_types,
)
from reelmill.sources.tables import create_label_table, read_films, read_snapshot_lines

GROSS_TYPE_OVERRIDES = dict.fromkeys(GROSS_COLUMNS, "bigint")

# Fields compared between a snapshot record and the stored document.
COMPARED_FIELDS = {
    "name": "data.nameRu",
    "year": "data.year",
    "rating": "rating.rating",
    "budget": "budget.budget",
    "persons": "persons.personId",
}


def catalogue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in which each analysed field is missing, blank, malformed or usable."""

    def classify_field(
        path: str, blank_value: object = None, parsed: Column | None = None, extract=col
    ) -> Column:
        value = extract(path)
        return (
            when(value.isNull(), "missing")
            .when(value == blank_value, "blank")
            .when((value if parsed is None else parsed).isNull(), "malformed")
            .otherwise("usable")
        )

    field_states = {
        "year": classify_field("data.year", "", fields.release_year()),
        "ratingAgeLimits": classify_field("data.ratingAgeLimits"),
        "rating": classify_field("rating.rating", 0, fields.site_rating()),
        "ratingImdb": classify_field("rating.ratingImdb", 0, fields.external_rating()),
        "ratingFilmCritics": classify_field(
            "rating.ratingFilmCritics", "", fields.critics_percent()
        ),
        "reviewAllPositiveRatio": classify_field(
            "review.reviewAllPositiveRatio", "", fields.audience_percent()
        ),
        "budget": classify_field(
            "budget.budget", "", regexp_substr("budget.budget", lit("[0-9]"))
        ),
        "countries": classify_field("data.countries", 0, extract=array_size),
        "genres": classify_field("data.genres", 0, extract=array_size),
        "persons": classify_field("persons.number", 0, extract=array_size),
    }
    state_counts = [
        F.sum(when(col("state") == state, col("count")).otherwise(0)).alias(state)
        for state in ("missing", "blank", "malformed", "usable")
    ]
    combination_counts = (
        read_films(spark, data_dir)
        .groupBy(*[column.alias(name) for name, column in field_states.items()])
        .count()
    )
    return (
        combination_counts.unpivot("count", list(field_states), "field", "state")
        .unionByName(
            create_label_table(spark, field=list(field_states)),
            allowMissingColumns=True,
        )
        .groupBy("field")
        .agg(*state_counts)
    )


def snapshot_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types at each field path in the snapshot records to detect schema drift."""
    return profile_json(parse_records(read_snapshot_lines(spark, data_dir)), "record")


def scan_type_override(
    spark: SparkSession, data_dir: str, overrides: TypeOverrides = GROSS_TYPE_OVERRIDES
) -> DataFrame:
    """Read the snapshot records with an inferred schema, overriding the gross columns to 64-bit integers."""
    lines = read_snapshot_lines(spark, data_dir)
    inferred_schema = infer_schema(parse_records(lines), "record")
    pruned_schema = prune_schema(
        inferred_schema, ["data.filmId", "data.nameRu", "budget.budget", *GROSS_COLUMNS]
    )
    return parse_records(
        lines, override_types(pruned_schema, {"data.filmId": "bigint", **overrides})
    ).select(
        *LINE_KEY,
        col("document.data.filmId").alias("film_id"),
        col("document.data.nameRu").cast("string").alias("name"),
        col("document.budget.budget").cast("string").alias("budget"),
        col("document.budget.grossWorld").alias("gross_world"),
        col("document.budget.grossRu").alias("gross_ru"),
        col("document.budget.grossUsa").alias("gross_usa"),
    )


def snapshot_collection_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshots with the collection, marking each film as changed, unchanged or on one side only."""

    def deduplicate_films(
        documents: DataFrame, order_by: list[str], struct_name: str
    ) -> DataFrame:
        compared_values = struct(
            *[col(path).alias(name) for name, path in COMPARED_FIELDS.items()]
        )
        keyed = documents.select(
            col("data.filmId").alias("film_id"),
            compared_values.alias(struct_name),
            *order_by,
        )
        return first_per_key(
            keyed.filter(col("film_id").isNotNull()), ["film_id"], order_by
        ).drop(*order_by)

    schema = schemas.build_struct(
        schemas.PAYLOAD_SCHEMA,
        persons=ArrayType(schemas.build_struct(personId=schemas.LONG)),
    )
    records = parse_records(read_snapshot_lines(spark, data_dir), schema).select(
        "document.*", *LINE_KEY
    )
    snapshot, stored = col("saved"), col("stored")
    is_matched = snapshot.isNotNull() & stored.isNotNull()
    changed_fields = [
        when(is_matched & ~snapshot[name].eqNullSafe(stored[name]), name)
        for name in COMPARED_FIELDS
    ]
    state = (
        when(stored.isNull(), "only_snapshot")
        .when(snapshot.isNull(), "only_stored")
        .when(array_size("changed") > 0, "changed")
        .otherwise("same")
    )
    return (
        deduplicate_films(records, LINE_KEY, "saved")
        .join(
            deduplicate_films(read_films(spark, data_dir), ["_id"], "stored"),
            "film_id",
            "full",
        )
        .withColumn("changed", array_compact(array(*changed_fields)))
        .select("film_id", state.alias("state"), "changed")
    )
