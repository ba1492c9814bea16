"""Check that every report expressible in SQL matches the schema and rows of its reference query.

Each report is compared on sample data, empty tables, and edge-case data spread across many partitions.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from reelmill.plans import (
    assemble,
    assemble_sql,
    backup,
    backup_sql,
    correlations,
    correlations_sql,
    counts,
    counts_sql,
    crawl,
    crawl_sql,
    forecasts,
    forecasts_sql,
    maintenance,
    maintenance_sql,
    network,
    network_sql,
    people,
    people_sql,
    profit,
    profit_sql,
    publish,
    publish_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    snapshots,
    snapshots_sql,
)
from reelmill.streaming import (
    analytics,
    analytics_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.session import large_input_paths

REFERENCE_SQL = {
    assemble.assemble_films: assemble_sql.ASSEMBLED_FILMS,
    backup.restore_films: backup_sql.RESTORED_FILMS,
    backup.rebuild_from_snapshots: backup_sql.REBUILD_LOAD_LOG,
    backup.merge_snapshots: backup_sql.MERGED_RECORDS,
    correlations.critic_audience_correlation: correlations_sql.CRITIC_AUDIENCE_CORRELATION,
    correlations.rating_correlation: correlations_sql.RATING_CORRELATION,
    correlations.rank_pairs: correlations_sql.RANK_PAIRS,
    correlations.rank_regression: correlations_sql.RANK_REGRESSION,
    correlations.rank_ellipses: correlations_sql.RANK_ELLIPSES,
    correlations.rank_ellipse_outliers: correlations_sql.RANK_ELLIPSE_OUTLIERS,
    correlations.rank_regression_by_country: correlations_sql.RANK_REGRESSION_BY_COUNTRY,
    correlations.rank_correlations_by_genre: correlations_sql.RANK_CORRELATIONS_BY_GENRE,
    correlations.rank_correlation_matrix: correlations_sql.RANK_CORRELATION_MATRIX,
    counts.films_by_country: counts_sql.FILMS_BY_COUNTRY,
    counts.top_countries: counts_sql.TOP_COUNTRIES,
    counts.export_country_counts: counts_sql.COUNTRY_COUNT_CELLS,
    counts.top_countries_by_year: counts_sql.TOP_COUNTRIES_BY_YEAR,
    counts.films_by_country_year: counts_sql.FILMS_BY_COUNTRY_YEAR,
    counts.country_lists_by_year: counts_sql.COUNTRY_LISTS_BY_YEAR,
    counts.leading_country_spells: counts_sql.LEADING_COUNTRY_SPELLS,
    counts.coproduction_pairs: counts_sql.COPRODUCTION_PAIRS,
    counts.films_by_age_limit_year: counts_sql.FILMS_BY_AGE_LIMIT_YEAR,
    counts.age_limit_mix_by_decade: counts_sql.AGE_LIMIT_MIX_BY_DECADE,
    counts.films_by_genre_year: counts_sql.FILMS_BY_GENRE_YEAR,
    counts.dimension_values: counts_sql.DIMENSION_VALUES,
    crawl.classify_responses: crawl_sql.RESPONSE_OUTCOMES,
    crawl.crawl_site_errors: crawl_sql.SITE_ERROR_MESSAGES,
    crawl.listing_film_links: crawl_sql.LISTING_FILM_LINKS,
    crawl.listed_film_titles: crawl_sql.LISTED_FILM_TITLES,
    crawl.listing_page_totals: crawl_sql.LISTING_PAGE_TOTALS,
    crawl.listing_run_window: crawl_sql.LISTING_RUN_WINDOW,
    crawl.review_counts: crawl_sql.REVIEW_COUNTS,
    crawl.film_payloads: crawl_sql.FILM_PAYLOADS,
    crawl.film_staff: crawl_sql.FILM_STAFF,
    crawl.crawl_fetch_plan: crawl_sql.CRAWL_FETCH_PLAN,
    crawl.crawl_resume_points: crawl_sql.CRAWL_RESUME_POINTS,
    crawl.crawl_unanswered_requests: crawl_sql.CRAWL_UNANSWERED_REQUESTS,
    forecasts.genre_forecast_drift: forecasts_sql.GENRE_FORECAST_DRIFT,
    maintenance.dedupe_collection: maintenance_sql.KEPT_DOCUMENTS,
    maintenance.upsert_latest_ratings: maintenance_sql.LATEST_RATINGS,
    maintenance.rating_history: maintenance_sql.RATING_HISTORY,
    maintenance.update_counts_after_restore: maintenance_sql.COUNTS_AFTER_RESTORE,
    network.person_influence: network_sql.PERSON_INFLUENCE,
    people.person_careers: people_sql.PERSON_CAREERS,
    people.director_actor_pairs: people_sql.DIRECTOR_ACTOR_PAIRS,
    profit.budgets_in_usd: profit_sql.BUDGETS_IN_USD,
    profit.currency_coverage: profit_sql.CURRENCY_COVERAGE,
    profit.films_by_profit: profit_sql.FILMS_BY_PROFIT,
    profit.profit_extremes: profit_sql.PROFIT_EXTREMES,
    profit.profit_by_title: profit_sql.PROFIT_BY_TITLE,
    profit.profit_by_genre_year: profit_sql.PROFIT_BY_GENRE_YEAR,
    profit.top_profit_by_country: profit_sql.TOP_PROFIT_BY_COUNTRY,
    profit.director_profit: profit_sql.DIRECTOR_PROFIT,
    publish.publish_flat_tables: publish_sql.FLAT_TABLE_SIZES,
    quality.catalogue_completeness: quality_sql.CATALOGUE_COMPLETENESS,
    quality.snapshot_field_types: quality_sql.SNAPSHOT_FIELD_TYPES,
    quality.scan_type_override: quality_sql.RECORDS_WITH_LONG_GROSSES,
    quality.snapshot_collection_diff: quality_sql.SNAPSHOT_COLLECTION_DIFF,
    ratings.lineage_rating_by_year: ratings_sql.LINEAGE_RATING_BY_YEAR,
    ratings.country_rating_trend: ratings_sql.COUNTRY_RATING_TREND,
    ratings.catalogue_cube: ratings_sql.CATALOGUE_CUBE,
    ratings.fill_missing_ratings: ratings_sql.ESTIMATED_RATINGS,
    snapshots.validate_snapshots: snapshots_sql.SNAPSHOT_VERDICTS,
    snapshots.snapshot_quarantine: snapshots_sql.REFUSED_LINES,
    analytics.stream_country_year_counts: counts_sql.FILMS_BY_COUNTRY_YEAR,
    analytics.stream_rating_correlation: analytics_sql.RATING_CORRELATIONS,
    analytics.stream_profit_leaders: analytics_sql.PROFIT_LEADERS,
    ingest.stream_assemble_films: ingest_sql.ASSEMBLED_ANSWERS,
    monitoring.stream_crawl_health: monitoring_sql.CRAWL_HEALTH,
    monitoring.stream_crawl_stalls: monitoring_sql.CRAWL_STALLS,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(spark, request):
    """Yield a comparison future for each selected query on one dataset, running them concurrently to save time."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    queries = [
        params["query"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    with (
        large_input_paths(spark) if request.param == "awkward" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(comparisons, query):
    comparisons[query].result()
