"""Registry of the reports and jobs that run against a data directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import (
    assemble,
    backup,
    correlations,
    counts,
    crawl,
    forecasts,
    maintenance,
    network,
    people,
    profit,
    publish,
    quality,
    rating_model,
    ratings,
    snapshots,
    transfer,
)
from reelmill.sources.results import ResultFolder
from reelmill.sources.tables import read_table, get_table_path
from reelmill.streaming import analytics, ingest, monitoring
from reelmill.streaming.job import StreamJob, read_landing_folder

_QUERY_FUNCTIONS = (
    assemble.assemble_films,
    backup.restore_films,
    backup.rebuild_from_snapshots,
    backup.dump_films,
    backup.merge_snapshots,
    correlations.critic_audience_correlation,
    correlations.rating_correlation,
    correlations.rank_pairs,
    correlations.rank_regression,
    correlations.rank_ellipses,
    correlations.rank_ellipse_outliers,
    correlations.rank_regression_by_country,
    correlations.rank_correlations_by_genre,
    correlations.rank_correlation_matrix,
    counts.films_by_country,
    counts.top_countries,
    counts.export_country_counts,
    counts.top_countries_by_year,
    counts.films_by_country_year,
    counts.country_lists_by_year,
    counts.leading_country_spells,
    counts.coproduction_pairs,
    counts.films_by_age_limit_year,
    counts.age_limit_mix_by_decade,
    counts.films_by_genre_year,
    counts.dimension_values,
    crawl.classify_responses,
    crawl.crawl_site_errors,
    crawl.listing_film_links,
    crawl.listed_film_titles,
    crawl.listing_page_totals,
    crawl.listing_run_window,
    crawl.review_counts,
    crawl.film_payloads,
    crawl.film_staff,
    crawl.crawl_fetch_plan,
    crawl.crawl_resume_points,
    crawl.crawl_unanswered_requests,
    forecasts.genre_forecast,
    forecasts.genre_forecast_drift,
    forecasts.genre_model_orders,
    forecasts.genre_forecast_backtest,
    forecasts.country_genre_forecast,
    maintenance.dedupe_collection,
    maintenance.upsert_latest_ratings,
    maintenance.rating_history,
    maintenance.update_counts_after_restore,
    network.collaboration_components,
    network.collaboration_distance,
    network.person_influence,
    people.person_careers,
    people.director_actor_pairs,
    people.approx_people_by_country,
    people.approx_busiest_people,
    profit.budgets_in_usd,
    profit.currency_coverage,
    profit.films_by_profit,
    profit.profit_extremes,
    profit.profit_by_title,
    profit.profit_by_genre_year,
    profit.top_profit_by_country,
    profit.director_profit,
    profit.approx_profit_quantiles,
    profit.approx_budget_correlations,
    publish.publish_flat_tables,
    publish.publish_all_analyses,
    quality.catalogue_completeness,
    quality.snapshot_field_types,
    quality.scan_type_override,
    quality.snapshot_collection_diff,
    rating_model.predict_rating_from_creators,
    ratings.lineage_rating_by_year,
    ratings.country_rating_trend,
    ratings.catalogue_cube,
    ratings.fill_missing_ratings,
    snapshots.validate_snapshots,
    snapshots.snapshot_quarantine,
    transfer.copy_document_store,
    analytics.stream_country_year_counts,
    analytics.stream_rating_correlation,
    analytics.stream_profit_leaders,
    ingest.stream_restore_films,
    ingest.stream_assemble_films,
    monitoring.stream_crawl_health,
    monitoring.stream_crawl_stalls,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}

# Streaming job name -> (job factory, streaming source table, *static tables).
LIVE_JOBS = {
    "country-year-counts": (analytics.country_year_counts_job, "films"),
    "rating-correlation": (analytics.rating_correlation_job, "films"),
    "profit-leaders": (analytics.profit_leaders_job, "films", "rates"),
    "crawl-health": (monitoring.crawl_health_job, "responses"),
    "crawl-stalls": (monitoring.crawl_stalls_job, "responses"),
    "assemble": (ingest.assemble_job, "responses", "films"),
}


def create_live_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    job_folder: ResultFolder,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Create the named streaming job, which reads files as they arrive in its source table's directory."""
    job_factory, source_table, *static_tables = LIVE_JOBS[name]
    stream_df = read_landing_folder(
        spark, get_table_path(data_dir, source_table), source_table, files_per_batch
    )
    return job_factory(
        stream_df,
        *[read_table(spark, data_dir, table) for table in static_tables],
        job_folder,
    )
