"""Map each job whose output can be expressed in SQL to its reference query."""

from lodgelens.plans import (
    aspects,
    aspects_sql,
    base_tables,
    base_tables_sql,
    behaviour,
    behaviour_sql,
    cities,
    cities_sql,
    city_names,
    city_names_sql,
    cleaning,
    cleaning_sql,
    consolidation,
    consolidation_sql,
    deliveries,
    deliveries_sql,
    enrichment,
    enrichment_sql,
    galleries,
    galleries_sql,
    languages,
    languages_sql,
    live_mart,
    live_mart_sql,
    loading,
    loading_sql,
    mart,
    mart_sql,
    metrics,
    metrics_sql,
    opinions,
    opinions_sql,
    origins,
    origins_sql,
    places,
    places_sql,
    refresh,
    refresh_sql,
    score_feed,
    score_feed_sql,
    scorers,
    scorers_sql,
    scoring,
    scoring_sql,
    suggestions,
    suggestions_sql,
    vocabulary,
    vocabulary_sql,
)
from lodgelens.streaming import (
    alerts,
    alerts_sql,
    photos,
    photos_sql,
    reviews,
    reviews_sql,
    totals,
    totals_sql,
)

REFERENCE_SQL_BY_JOB = {
    base_tables.create_base_tables: base_tables_sql.COLUMN_PROFILE,
    loading.load_hotels: loading_sql.LOADED_HOTELS,
    loading.load_reviews: loading_sql.LOADED_REVIEWS,
    loading.load_and_rate_hotels: loading_sql.LOADED_AND_RATED_HOTELS,
    loading.merge_hotel_ratings: loading_sql.RERATED_HOTELS,
    deliveries.review_load_quarantine: deliveries_sql.QUARANTINE_REASONS,
    deliveries.load_coercion_report: deliveries_sql.CELL_COUNTS,
    deliveries.review_delivery_upsert: deliveries_sql.REVIEWS_AFTER_DELIVERY,
    deliveries.hotel_delivery_upsert: deliveries_sql.HOTELS_AFTER_DELIVERY,
    cleaning.review_dedup: cleaning_sql.CURRENT_REVIEWS,
    cleaning.photo_dedup: cleaning_sql.CURRENT_PHOTOS,
    cleaning.orphan_hotel_ids: cleaning_sql.ORPHAN_HOTEL_IDS,
    metrics.hotel_metrics_rebuild: metrics_sql.REBUILT_METRICS,
    metrics.upsert_hotel_metrics: metrics_sql.UPSERTED_METRICS,
    metrics.metrics_reconcile: metrics_sql.RECONCILED_METRICS,
    scorers.vi_lexicon_score: scorers_sql.LEXICON_SCORES,
    scorers.en_compound_score: scorers_sql.COMPOUND_SCORES,
    scorers.phrase_lexicon_score: scorers_sql.PHRASE_SCORES,
    scorers.scorer_accuracy: scorers_sql.ACCURACY_BY_LANGUAGE,
    scoring.score_reviews: scoring_sql.SCORED_REVIEWS,
    scoring.sentiment_refresh: scoring_sql.METRICS_AFTER_SCORING,
    scoring.sentiment_trial_run: scoring_sql.TRIAL_SCORES,
    scoring.score_backfill: scoring_sql.BACKFILLED_SCORES,
    score_feed.merge_review_scores: score_feed_sql.MERGED_SCORES,
    score_feed.score_change_report: score_feed_sql.LABEL_CHANGES,
    origins.country_stats: origins_sql.COUNTRY_COUNTS,
    origins.country_stats_regional: origins_sql.REGIONAL_COUNTRY_COUNTS,
    origins.language_code_audit: origins_sql.LANGUAGE_VALUES,
    origins.origin_mix: origins_sql.ORIGIN_MIX,
    origins.city_origin_trend: origins_sql.CITY_ORIGINS_BY_YEAR,
    mart.dashboard_mart: mart_sql.DASHBOARD_MART,
    mart.mart_incremental_refresh: mart_sql.REFRESHED_MART,
    mart.hotel_search: mart_sql.HOTELS_OF_PLACE,
    refresh.full_refresh: refresh_sql.MART_FROM_SHEETS,
    refresh.delivery_refresh: refresh_sql.MART_AFTER_DELIVERY,
    live_mart.create_live_mart: live_mart_sql.MART_OF_STORED_METRICS,
    live_mart.live_mart_view: live_mart_sql.MART_SNAPSHOTS,
    consolidation.consolidate_listings: consolidation_sql.CONSOLIDATED_HOTELS,
    suggestions.also_liked_hotels: suggestions_sql.ALSO_LIKED,
    enrichment.enrich_photos: enrichment_sql.PHOTOS_FOR_ALL_HOTELS,
    enrichment.enrich_photos_batch: enrichment_sql.PHOTOS_FOR_FIRST_HOTELS,
    enrichment.enrich_missing_photos: enrichment_sql.BACKFILLED_PHOTOS,
    enrichment.upgrade_fallback_photos: enrichment_sql.OWN_PHOTOS_AFTER_FALLBACKS,
    enrichment.hotels_without_own_photo: enrichment_sql.HOTELS_WITHOUT_OWN_PHOTO,
    enrichment.search_work_list: enrichment_sql.PENDING_SEARCHES,
    enrichment.search_results_flatten: enrichment_sql.PHOTO_CANDIDATES,
    galleries.hotel_gallery: galleries_sql.GALLERIES,
    galleries.photo_coverage: galleries_sql.COVERAGE_BY_CITY,
    galleries.photo_credits: galleries_sql.PHOTOGRAPHER_CREDITS,
    cities.compare_cities: cities_sql.CITY_COMPARISON,
    cities.city_top_hotels: cities_sql.BEST_HOTELS,
    cities.hotel_vs_city: cities_sql.HOTEL_STANDINGS,
    cities.stay_seasonality: cities_sql.STAYS_BY_MONTH,
    cities.dashboard_totals: cities_sql.FILTER_TOTALS,
    city_names.city_spellings: city_names_sql.CITY_SPELLINGS,
    city_names.infer_missing_cities: city_names_sql.SUGGESTED_CITIES,
    places.hotel_position_check: places_sql.MISPLACED_HOTELS,
    places.hotel_map_cells: places_sql.MAP_CELLS,
    places.hotels_nearby: places_sql.NEAREST_HOTELS,
    places.hotel_districts: places_sql.DISTRICTS,
    places.duplicate_listings: places_sql.DUPLICATE_GROUPS,
    behaviour.review_trend: behaviour_sql.MONTHLY_TREND,
    behaviour.hotel_rolling_rating: behaviour_sql.ROLLING_RATINGS,
    behaviour.reviewer_cohorts: behaviour_sql.COHORTS,
    behaviour.review_bursts: behaviour_sql.BURSTS,
    opinions.rating_sentiment_agreement: opinions_sql.STARS_BY_LABEL,
    opinions.hotel_rating_sentiment_gap: opinions_sql.STAR_SENTIMENT_GAPS,
    opinions.helpful_reviews: opinions_sql.MOST_HELPFUL_REVIEWS,
    aspects.aspect_ratings: aspects_sql.ASPECT_RATINGS,
    aspects.aspect_sentiment: aspects_sql.ASPECT_SCORES,
    vocabulary.review_term_counts: vocabulary_sql.TERM_COUNTS,
    vocabulary.hotel_praise_and_complaints: vocabulary_sql.PRAISE_AND_COMPLAINTS,
    languages.language_profiles: languages_sql.NGRAM_PROFILES,
    reviews.stream_review_load: reviews_sql.LATEST_DELIVERED_REVIEWS,
    reviews.stream_review_scores: reviews_sql.LABELLED_SCORES,
    reviews.stream_score_merge: reviews_sql.UPDATED_SCORES,
    totals.stream_hotel_metrics: totals_sql.CURRENT_REVIEW_METRICS,
    totals.stream_country_stats: totals_sql.LIVE_COUNTRY_COUNTS,
    totals.stream_city_weeks: totals_sql.WEEKLY_CITY_TOTALS,
    alerts.stream_negative_runs: alerts_sql.NEGATIVE_REVIEW_RUNS,
    photos.stream_best_photo: photos_sql.COVER_PHOTOS,
    photos.stream_search_outcomes: photos_sql.HOURLY_SEARCH_OUTCOMES,
}
