"""Convert budgets to US dollars and compute profit (gross minus budget) with exact decimal arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    try_sum,
    when,
)

from reelmill.functions import money
from reelmill.functions.evaluation import explode_no_inline, with_column_no_inline
from reelmill.functions.fields import (
    distinct_countries,
    distinct_genres,
    distinct_person_ids,
    film_label,
    release_year,
)
from reelmill.operators.correlation import bin_by_quantile, spearman
from reelmill.operators.ranking import top, top_n_per_group, with_global_row_number
from reelmill.session import run_concurrently
from reelmill.sources.results import Output, resolve_result_folder
from reelmill.sources.tables import create_label_table, read_films, read_rates
from reelmill.sources.workspace import materialize

FRANCHISE = "Мстители"


def order_by_profit() -> list[Column]:
    return [desc("profit"), asc("doc_id")]


def convert_budgets(
    films: DataFrame, rates: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return doc_id, currency, amount, outcome, budget_usd and ``extra_columns`` for each document with a budget.

    ``outcome`` is excluded, no_amount, no_rate or converted; only converted rows have a ``budget_usd``.
    ``rates`` has no join hint because Spark broadcasts it based on its size. Also supports streaming input.
    """
    raw_budget = col("budget.budget")
    parsed = struct(
        money.parse_budget_currency(raw_budget).alias("currency"),
        money.parse_budget_amount(raw_budget).alias("amount"),
    )
    is_excluded = col("currency").isin(*money.EXCLUDED_CURRENCIES)
    outcome = (
        when(is_excluded, "excluded")
        .when(col("amount").isNull(), "no_amount")
        .when(col("usd_per_unit").isNull(), "no_rate")
        .otherwise("converted")
    )
    budget_usd = when(
        ~is_excluded, money.convert_to_usd(col("amount"), col("usd_per_unit"))
    )
    return (
        with_column_no_inline(
            films.filter(raw_budget.isNotNull()).withColumns(extra_columns),
            "parsed",
            parsed,
        )
        .select(col("_id").alias("doc_id"), "parsed.*", *extra_columns)
        .join(rates, "currency", "left")
        .select(
            "doc_id",
            "currency",
            "amount",
            outcome.alias("outcome"),
            budget_usd.alias("budget_usd"),
            *extra_columns,
        )
    )


def compute_profits(
    films: DataFrame,
    rates: DataFrame,
    grosses: Sequence[str] = money.GROSS_COLUMNS,
    **extra_columns: Column,
) -> DataFrame:
    """Compute the profit of each document with a converted budget and a known gross.

    Returns doc_id, ``extra_columns``, budget_usd, gross and profit. By default the Russian and US grosses
    are added to the worldwide gross. Pass ``grosses`` to use only the worldwide gross.
    """
    budgets = convert_budgets(
        films.filter(money.has_gross(grosses)),
        rates,
        gross=money.total_gross(grosses),
        **extra_columns,
    )
    return _subtract_budgets(budgets, *extra_columns)


def _subtract_budgets(budgets: DataFrame, *extra_columns: str) -> DataFrame:
    gross = col("gross")
    # Leave one digit of precision headroom so Spark does not reduce the scale of the result.
    profit = (gross - col("budget_usd").cast("decimal(37,8)")).cast(money.MONEY_TYPE)
    return budgets.filter(col("outcome") == "converted").select(
        "doc_id",
        *extra_columns,
        "budget_usd",
        gross.try_cast("bigint").alias("gross"),
        profit.alias("profit"),
    )


def budgets_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each budget into currency and amount, and convert it to US dollars or report why it was skipped."""
    return convert_budgets(read_films(spark, data_dir), read_rates(spark, data_dir))


def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the budgets included in the profit ranking per currency. Unused exchange rates are also listed."""
    raw_budget = col("budget.budget")
    currency_counts = (
        read_films(spark, data_dir)
        .filter(raw_budget.isNotNull())
        .groupBy(money.parse_budget_currency(raw_budget).alias("currency"))
        .agg(
            F.count("*").alias("budgets"),
            count_if(money.has_gross()).alias("with_gross"),
            count_if(
                money.has_gross() & money.parse_budget_amount(raw_budget).isNotNull()
            ).alias("complete"),
        )
    )
    has_rate = col("usd_per_unit").isNotNull()
    is_excluded = col("currency").isin(*money.EXCLUDED_CURRENCIES)
    return (
        currency_counts.join(read_rates(spark, data_dir), "currency", "full")
        .select(
            "currency",
            has_rate.alias("has_rate"),
            is_excluded.alias("excluded"),
            "budgets",
            "with_gross",
            when(has_rate & ~is_excluded, col("complete")).alias("ranked"),
        )
        .fillna(0)
    )


def films_by_profit(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    grosses: Sequence[str] = money.GROSS_COLUMNS,
) -> DataFrame:
    """Rank all films by profit, and write budgets with no amount or exchange rate to a separate table."""
    films = read_films(spark, data_dir)
    rates = read_rates(spark, data_dir)
    result_folder = resolve_result_folder(spark, output)
    gross = when(money.has_gross(grosses), money.total_gross(grosses))
    budgets = materialize(
        convert_budgets(
            films, rates, film=film_label(), gross=gross, text=col("budget.budget")
        )
    )
    profits = _subtract_budgets(budgets.dropna(subset="gross"), "film")
    unconverted = budgets.filter("outcome IN ('no_amount', 'no_rate')").select(
        "doc_id", "text", "currency", "outcome"
    )
    ranking, _ = run_concurrently(
        spark,
        lambda: result_folder.write(
            "films_by_profit",
            with_global_row_number(profits, "rank", order_by_profit()),
        ),
        lambda: result_folder.write("unconverted_budgets", unconverted),
    )
    return ranking


def profit_extremes(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` most profitable and ``count`` least profitable films."""
    profits = _read_profits(spark, data_dir, film=film_label()).select(
        "doc_id", "film", "profit"
    )
    top_films = top(profits, order_by_profit(), count).withColumn("side", lit("top"))
    bottom_films = top(profits, ["profit", "doc_id"], count).withColumn(
        "side", lit("bottom")
    )
    return top_films.union(bottom_films).select(
        "side", "rank", "doc_id", "film", "profit"
    )


def profit_by_title(
    spark: SparkSession, data_dir: str, title: str = FRANCHISE
) -> DataFrame:
    """Return films whose name contains ``title``, with their profit rank among the matches and overall."""
    name = col("data.nameRu")
    # Null out non-matching names to reduce the data shuffled by the global sort.
    profits = _read_profits(
        spark, data_dir, name=when(name.contains(title), name)
    ).select("doc_id", "name", "profit")
    matches = with_global_row_number(profits, "overall_rank", order_by_profit()).filter(
        col("name").isNotNull()
    )
    return with_global_row_number(matches, "rank", ["overall_rank"]).select(
        "doc_id", "name", "profit", "rank", "overall_rank"
    )


def profit_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum budget, gross and profit by genre and year. A film counts in full for each of its genres."""
    return (
        _read_profits(
            spark,
            data_dir,
            year=release_year(),
            genres=distinct_genres(keep_blank=True),
        )
        .filter(col("year").isNotNull())
        .withColumn("genre", explode_no_inline("genres"))
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("films"),
            count_if(col("profit") > 0).alias("profitable"),
            *[
                try_sum(column).alias(column)
                for column in ("budget_usd", "gross", "profit")
            ],
        )
    )


def top_profit_by_country(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most profitable films per country. A co-production counts in full for each of its countries."""
    profits = _read_profits(
        spark, data_dir, name=col("data.nameRu"), countries=distinct_countries()
    )
    country_profits = profits.withColumn("country", explode_no_inline("countries"))
    top_films = top_n_per_group(country_profits, ["country"], order_by_profit(), count)
    return top_films.select("country", "rank", "doc_id", "name", "profit")


def director_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's total profit, number of loss-making films and most profitable film."""
    return (
        _read_profits(spark, data_dir, directors=distinct_person_ids("DIRECTOR"))
        .withColumn("person_id", explode_no_inline("directors"))
        .groupBy("person_id")
        .agg(
            F.count("*").alias("films"),
            count_if(col("profit") < 0).alias("losses"),
            try_sum("profit").alias("profit"),
            min_by("doc_id", struct(-col("profit"), "doc_id")).alias("best_doc_id"),
        )
    )


def approx_profit_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5_000
) -> DataFrame:
    """Approximate profit percentiles 1 to 99 in one pass, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    quantiles = percentile_approx(col("profit").cast("double"), probabilities, accuracy)
    return (
        _read_profits(spark, data_dir)
        .agg(F.count("*").alias("films"), quantiles.alias("quantiles"))
        .select("films", posexplode("quantiles").alias("index", "profit"))
        .select((col("index") + 1).alias("percentile"), "films", "profit")
    )


def approx_budget_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlation of budget with gross and profit, using quantile bins to avoid sorting."""
    measures = ["gross", "profit"]
    amounts = materialize(
        _read_profits(spark, data_dir).select(
            *[col(c).cast("double") for c in ("budget_usd", *measures)]
        )
    )
    pairs = bin_by_quantile(amounts, amounts.columns).unpivot(
        col("budget_usd").alias("x"), measures, "measure", "y"
    )
    correlations = create_label_table(spark, measure=measures).join(
        spearman(pairs, ["measure"]), "measure", "left"
    )
    return correlations.select(
        "measure", coalesce("pairs", lit(0)).alias("films"), "rho"
    )


def _read_profits(
    spark: SparkSession, data_dir: str, **extra_columns: Column
) -> DataFrame:
    return compute_profits(
        read_films(spark, data_dir), read_rates(spark, data_dir), **extra_columns
    )
