"""DuckDB SQL equivalents of the ``scoring`` plans."""

from lodgelens.plans.metrics_sql import upserted_metrics_sql
from lodgelens.plans.scorers_sql import rescored_reviews_sql

_RESCORED = rescored_reviews_sql("hotel_reviews")

SCORED_REVIEWS = (
    f"SELECT review_id, hotel_id, route, sentiment_score, ingested_at FROM {_RESCORED}"
)

METRICS_AFTER_SCORING = f"""
    SELECT * EXCLUDE action
    FROM ({upserted_metrics_sql(f"{_RESCORED} WHERE (SELECT count(text) FROM hotel_reviews) > 0")})"""

TRIAL_SCORES = f"""
    SELECT review_id, hotel_id, language, rating, created_date, stored_score, route,
        sentiment_score AS new_score
    FROM {_RESCORED} WHERE route IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY review_id) <= 500"""

BACKFILLED_SCORES = f"""
    SELECT review_id, hotel_id,
        date_trunc('month', make_timestamp(epoch_us(ingested_at)))::DATE AS load_month,
        route, sentiment_score
    FROM {_RESCORED} WHERE route IS NOT NULL AND stored_score IS NULL"""
