"""Rank correlations between critic and audience scores, and between external and site ratings.

Spearman's rho uses average ranks, so tied values get the same rank. The scatter plot data, regression
line and covariance ellipse use ordinal ranks, with ties broken by ``_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when

from reelmill.functions import fields
from reelmill.functions.evaluation import explode_no_inline
from reelmill.operators.correlation import spearman
from reelmill.operators.ranking import with_average_ranks, with_global_row_number
from reelmill.operators.regression import (
    ELLIPSE_DEVIATIONS,
    build_covariance_ellipse,
    fit_linear_regression,
    predict_linear,
    with_rank_distance,
)
from reelmill.session import run_concurrently
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.tables import create_label_table, read_films

MEASURES: dict[str, Callable[[], Column]] = {
    "audience": fields.audience_percent,
    "critics": fields.critics_percent,
    "external": fields.external_rating,
    "gross": lambda: col("budget.grossWorld").cast("double"),
    "reviews": lambda: when(
        col("review.reviewAllCount") > 0, col("review.reviewAllCount").cast("double")
    ),
    "site": fields.site_rating,
}

# The measures on the x and y axes of each analysis.
ANALYSES = {"critic_audience": ("critics", "audience"), "rating": ("external", "site")}


def get_measure_pairs(
    films: DataFrame, analysis: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``x``, ``y`` and ``extra_cols`` for documents that have both measures."""
    x, y = (MEASURES[name]() for name in ANALYSES[analysis])
    return films.select(
        col("_id").alias("doc_id"), x.alias("x"), y.alias("y"), *extra_cols
    ).dropna(subset=["x", "y"])


def with_ordinal_ranks(pairs: DataFrame) -> DataFrame:
    """Add ``x_ordinal`` and ``y_ordinal``, unique ranks from 1 to the number of pairs."""
    return with_global_row_number(
        with_global_row_number(pairs, "x_ordinal", ["x", "doc_id"]),
        "y_ordinal",
        ["y", "doc_id"],
    )


def write_correlation(
    films: DataFrame, analysis: str, results: ResultFolder
) -> DataFrame:
    """Write the ranks with fitted values, regression line, covariance ellipse and summary for an analysis.

    Returns the single-row summary.
    """
    ranks = with_ordinal_ranks(get_measure_pairs(films, analysis))
    regression, correlation = run_concurrently(
        films.sparkSession,
        lambda: results.write(
            f"{analysis}_line", fit_linear_regression(ranks, "x_ordinal", "y_ordinal")
        ),
        lambda: spearman(ranks),
    )
    coefficients = {
        name: regression.select(name).scalar() for name in ("slope", "intercept")
    }
    tables = {
        f"{analysis}_correlation": correlation.withColumns(
            {"rho_rounded": F.round("rho", 2), **coefficients}
        ),
        f"{analysis}_ranks": ranks.withColumn(
            "fitted", predict_linear(regression, "x_ordinal")
        ),
        f"{analysis}_ellipse": build_covariance_ellipse(regression),
    }
    return results.write_all(tables)[f"{analysis}_correlation"]


def critic_audience_correlation(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compute the rank correlation and regression line between the critics' score and the share of positive reviews."""
    return write_correlation(
        read_films(spark, data_dir),
        "critic_audience",
        resolve_result_folder(spark, output),
    )


def rating_correlation(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compute the rank correlation and regression line between the external rating and the site rating."""
    return write_correlation(
        read_films(spark, data_dir), "rating", resolve_result_folder(spark, output)
    )


def rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's ordinal ranks, average ranks and fitted value for both analyses."""

    def build_scatter_data(ranks: DataFrame) -> DataFrame:
        average_ranks = with_average_ranks(
            ranks, {f"{axis}_average": (axis, f"{axis}_ordinal") for axis in "xy"}
        )
        return average_ranks.withColumn(
            "fitted",
            predict_linear(
                fit_linear_regression(ranks, "x_ordinal", "y_ordinal"), "x_ordinal"
            ),
        )

    return _union_analysis_reports(read_films(spark, data_dir), build_scatter_data)


def rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to the ordinal ranks of each analysis.

    Returns the means, covariances, coefficients and standard error of the slope.
    """
    return _union_analysis_reports(
        read_films(spark, data_dir),
        lambda ranks: fit_linear_regression(ranks, "x_ordinal", "y_ordinal"),
    )


def rank_ellipses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary points of the covariance ellipse of the ordinal ranks for both analyses."""
    return build_covariance_ellipse(rank_regression(spark, data_dir), ["analysis"])


def rank_ellipse_outliers(
    spark: SparkSession, data_dir: str, deviations: float = ELLIPSE_DEVIATIONS
) -> DataFrame:
    """Return films outside the rating covariance ellipse, whose two ranks either disagree or are both extreme."""
    pairs = get_measure_pairs(
        read_films(spark, data_dir), "rating", col("data.filmId").alias("film_id")
    )
    return (
        with_rank_distance(with_ordinal_ranks(pairs), "x_ordinal", "y_ordinal")
        .filter(col("distance") > deviations)
        .select("doc_id", "film_id", "x_ordinal", "y_ordinal", "distance")
    )


def rank_regression_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the global site rank on the global external rank for each country with at least three rated films."""
    pairs = get_measure_pairs(
        read_films(spark, data_dir),
        "rating",
        fields.distinct_countries().alias("countries"),
    )
    country_ranks = with_ordinal_ranks(pairs).withColumn(
        "country", explode_no_inline("countries")
    )
    return fit_linear_regression(
        country_ranks, "x_ordinal", "y_ordinal", ["country"]
    ).filter(col("pairs") >= 3)


def rank_correlations_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho per genre for both analyses."""
    films = read_films(spark, data_dir)
    genres = fields.distinct_genres(keep_blank=True).alias("genres")
    pairs = [
        get_measure_pairs(films, analysis, lit(analysis).alias("analysis"), genres)
        for analysis in ANALYSES
    ]
    return spearman(
        reduce(DataFrame.union, pairs).withColumn("genre", explode_no_inline("genres")),
        ["analysis", "genre"],
    )


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho for every pair of measures in a single scan, using the films that have both values."""
    name_pairs = list(combinations(sorted(MEASURES), 2))
    measure_values = read_films(spark, data_dir).select(
        *[measure().alias(name) for name, measure in MEASURES.items()]
    )
    pair_structs = array(
        *[struct(col(a).alias("x"), col(b).alias("y")) for a, b in name_pairs]
    )
    value_pairs = (
        measure_values.select(posexplode(pair_structs).alias("couple", "pair"))
        .select("couple", "pair.*")
        .dropna()
    )
    names_a, names_b = zip(*name_pairs)
    labels = create_label_table(
        spark, couple=range(len(name_pairs)), measure_a=names_a, measure_b=names_b
    )
    matrix = labels.join(spearman(value_pairs, ["couple"]), "couple", "left")
    return matrix.select(
        "measure_a", "measure_b", coalesce("pairs", lit(0)).alias("pairs"), "rho"
    )


def _union_analysis_reports(
    films: DataFrame, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to the ordinal ranks of each analysis and union the results with an ``analysis`` column."""

    def build_labelled_report(analysis: str) -> DataFrame:
        return report_fn(with_ordinal_ranks(get_measure_pairs(films, analysis))).select(
            lit(analysis).alias("analysis"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            films.sparkSession,
            *[partial(build_labelled_report, name) for name in ANALYSES],
        ),
    )
