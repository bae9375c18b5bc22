"""DuckDB SQL for the expected output of the ``reviews`` streams after all files are processed."""

from lodgelens.plans.score_feed_sql import LATEST_SCORE_UPDATES
from lodgelens.plans.scoring_sql import rescored_reviews_sql
from lodgelens.plans.shared_sql import label, latest_per_key_sql, typed_reviews

LATEST_DELIVERED_REVIEWS = latest_per_key_sql(typed_reviews(), "review_id")

LABELLED_SCORES = f"""
    SELECT review_id, hotel_id, ingested_at, route, sentiment_score,
        {label("sentiment_score")} AS sentiment_label
    FROM {rescored_reviews_sql("hotel_reviews")} WHERE route IS NOT NULL"""

UPDATED_SCORES = f"""
    SELECT review_id, hotel_id,
        if(scored_at IS NULL, sentiment_score, new_score) AS sentiment_score,
        scored_at
    FROM hotel_reviews LEFT JOIN {LATEST_SCORE_UPDATES} USING (review_id)"""
