"""Publish the collection as flat tables, and the eight main analyses as one release."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, posexplode

from reelmill.functions.fields import decade_of, release_year
from reelmill.plans import correlations, counts, forecasts, profit, ratings
from reelmill.session import run_concurrently
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.schemas import LONG, STRING, build_struct
from reelmill.sources.storage import join_path, list_complete_subfolders, is_complete
from reelmill.sources.tables import (
    read_films,
    read_or_empty,
    read_table,
    get_table_path,
    write_parquet,
)

UNKNOWN_DECADE = -1

# The flat table made from each array of a document.
ELEMENT_TABLES = {
    "country": "data.countries",
    "genre": "data.genres",
    "credit": "persons",
}

Analysis = Callable[[SparkSession, str, Output], DataFrame]

MAIN_ANALYSES: tuple[Analysis, ...] = (
    correlations.rating_correlation,
    correlations.critic_audience_correlation,
    forecasts.genre_forecast,
    profit.films_by_profit,
    counts.films_by_country,
    counts.top_countries_by_year,
    counts.films_by_age_limit_year,
    ratings.lineage_rating_by_year,
)

MANIFEST_SCHEMA = build_struct(analysis=STRING, table_name=STRING, row_count=LONG)


def flatten(films: DataFrame) -> dict[str, DataFrame]:
    """A ``film`` table of all scalar fields, and a table for each array with a row per non-null element."""
    documents = films.withColumn(
        "decade", coalesce(decade_of(release_year()), lit(UNKNOWN_DECADE))
    )
    scalars = documents.select(
        "_id", "data.*", "rating.*", "review.*", "budget.*", "decade"
    )
    tables = {"film": scalars.drop("countries", "genres")}
    for name, array in ELEMENT_TABLES.items():
        tables[name] = (
            documents.select(
                "_id", "decade", posexplode(array).alias("index", "element")
            )
            .filter(col("element").isNotNull())
            .select("_id", (col("index") + 1).alias("position"), "element.*", "decade")
        )
    return tables


def write_by_decade(
    rows: DataFrame, path: str, decades: Sequence[int] | None = None
) -> None:
    """Write a table with a folder per decade: all of it, or just ``decades``, leaving the others untouched."""
    if decades is None:
        # Without the rebalance every task would write a small file to every decade.
        writer = rows.hint("rebalance", "decade").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("decade").parquet(path, "overwrite")
        return
    # Naming each folder also empties a decade that has no rows any more, as a dynamic overwrite would not.
    for decade in decades:
        write_parquet(
            rows.filter(col("decade") == decade).drop("decade"),
            join_path(path, f"decade={decade}"),
        )


def publish_flat_tables(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    decades: Sequence[int] | None = None,
) -> DataFrame:
    """Publish flat film, country, genre and credit tables by decade; returns their sizes as written."""
    tables = flatten(read_films(spark, data_dir))
    folder = resolve_result_folder(spark, output).path
    run_concurrently(
        spark,
        *[
            partial(write_by_decade, tables[name], join_path(folder, name), decades)
            for name in tables
        ],
    )
    written = [
        read_or_empty(spark, join_path(folder, name), rows.schema).select(
            lit(name).alias("table_name"), "decade", "_id"
        )
        for name, rows in tables.items()
    ]
    by_decade = reduce(DataFrame.union, written).groupBy("table_name", "decade")
    return by_decade.agg(
        count("*").alias("row_count"), count_distinct("_id").alias("documents")
    )


def publish_all_analyses(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    analyses: Sequence[Analysis] = MAIN_ANALYSES,
) -> DataFrame:
    """Run the main analyses on one state of the collection and publish their tables; returns the manifest.

    The inputs are frozen into the release first, so a run that resumes after a stop sees the same
    state, and repeats only the analyses that left no receipt. The ``manifest`` is written last: a
    release is published once it exists.
    """
    release = ResultFolder(resolve_result_folder(spark, output).path)
    frozen = release.location("inputs")
    receipts = ResultFolder(release.location("receipts"))
    for table in ("films", "rates"):
        if not is_complete(spark, get_table_path(frozen, table)):
            # Credits are most of the collection's size, and none of these analyses reads them.
            write_parquet(
                read_table(spark, data_dir, table).drop("persons"),
                get_table_path(frozen, table),
            )

    def run(analysis: Analysis) -> str:
        name = analysis.__name__
        if not is_complete(spark, receipts.location(name)):
            analysis(spark, frozen, release.location(name))
            receipts.write(name, _build_manifest(spark, name, release.location(name)))
        return receipts.location(name)

    finished = run_concurrently(
        spark, *[partial(run, analysis) for analysis in analyses]
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(*finished)
    return release.write("manifest", manifest.orderBy("analysis", "table_name"))


def _build_manifest(spark: SparkSession, analysis: str, folder: str) -> DataFrame:
    sizes = [
        spark.read.schema("unread int")
        .parquet(join_path(folder, table))
        .agg(
            lit(analysis).alias("analysis"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
        )
        for table in list_complete_subfolders(spark, folder)
    ]
    return reduce(DataFrame.union, sizes)
