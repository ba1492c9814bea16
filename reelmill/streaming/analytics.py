"""Update analyses incrementally as documents are inserted. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from reelmill.functions.fields import release_year
from reelmill.functions.money import MONEY_TYPE
from reelmill.operators.correlation import count_value_pairs, spearman_from_counts
from reelmill.operators.ranking import top_n_per_group
from reelmill.operators.regression import pearson_from_counts
from reelmill.plans.correlations import get_measure_pairs
from reelmill.plans.counts import count_by_year_and_country
from reelmill.plans.profit import order_by_profit, compute_profits
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.schemas import DOUBLE, INT, LONG, build_struct
from reelmill.sources.tables import read_rates
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.job import StreamJob, read_backfill_stream

CORRELATION_SCHEMA = build_struct(
    pairs=LONG, mean_x=DOUBLE, mean_y=DOUBLE, pearson=DOUBLE, rho=DOUBLE
)
PROFIT_LEADERS_SCHEMA = build_struct(year=INT, rank=INT, doc_id=LONG, profit=MONEY_TYPE)


def country_year_counts_job(films: DataFrame, home: ResultFolder) -> StreamJob:
    """Build a job that counts films per year and country. State is one counter per group, regardless of input size."""
    counts = count_by_year_and_country(films)
    table = VersionedTable(
        films.sparkSession, home.location("country_year_counts"), counts.schema
    )
    return StreamJob(
        counts,
        table.commit,
        table.latest,
        home,
        "complete",
        _get_state_partition_count(films.sparkSession),
    )


def rating_correlation_job(films: DataFrame, home: ResultFolder) -> StreamJob:
    """Build a job that computes the Pearson and Spearman correlations of the two ratings.

    Each new film shifts the ranks of others, so ranks cannot be stored as state. The state is instead the
    count of each pair of rating values, from which both correlations are computed exactly.
    """
    spark = films.sparkSession
    pair_counts = count_value_pairs(get_measure_pairs(films, "rating"))
    pair_counts_table = VersionedTable(
        spark, home.location("rating_pair_counts"), pair_counts.schema
    )
    table = VersionedTable(
        spark, home.location("rating_correlation"), CORRELATION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_counts = pair_counts_table.commit(batch_df, batch_id)
        pearson_stats = pearson_from_counts(stored_counts).select(struct("*")).scalar()
        table.commit(
            spearman_from_counts(stored_counts)
            .withColumn("values", pearson_stats)
            .select("*", "values.*"),
            batch_id,
        )

    return StreamJob(
        pair_counts,
        process_batch,
        table.latest,
        home,
        "complete",
        _get_state_partition_count(films.sparkSession),
    )


def profit_leaders_job(
    films: DataFrame, rates: DataFrame, home: ResultFolder, count: int = 5
) -> StreamJob:
    """Build a job that ranks each year's most profitable films. The only state is the current top ``count`` per year."""
    profits = (
        compute_profits(films, rates, year=release_year())
        .select("year", "doc_id", "profit")
        .dropna(subset="year")
    )
    table = VersionedTable(
        films.sparkSession, home.location("profit_leaders"), PROFIT_LEADERS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = table.latest(before=batch_id).drop("rank").unionByName(batch_df)
        table.commit(
            top_n_per_group(candidates, ["year"], order_by_profit(), count), batch_id
        )

    return StreamJob(profits, process_batch, table.latest, home)


def stream_country_year_counts(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the collection into a live table of film counts per year and country."""
    home = resolve_result_folder(spark, output)
    return country_year_counts_job(
        read_backfill_stream(spark, data_dir, "films", home, ["data"]), home
    ).catch_up()


def stream_rating_correlation(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the collection into a live table of correlations between the external and site ratings."""
    home = resolve_result_folder(spark, output)
    return rating_correlation_job(
        read_backfill_stream(spark, data_dir, "films", home, ["rating"]), home
    ).catch_up()


def stream_profit_leaders(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the collection into a live table of each year's five most profitable films."""
    home = resolve_result_folder(spark, output)
    films = read_backfill_stream(
        spark, data_dir, "films", home, ["_id", "data", "budget"]
    )
    return profit_leaders_job(films, read_rates(spark, data_dir), home).catch_up()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return a small partition count: state is a few thousand counters at any scale, and only partial aggregates grow."""
    return max(4, spark.sparkContext.defaultParallelism // 16)
