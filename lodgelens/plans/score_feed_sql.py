"""DuckDB SQL equivalents of the ``score_feed`` plans."""

from lodgelens.plans.shared_sql import label

LATEST_SCORE_UPDATES = """(
    SELECT review_id, sentiment_score AS new_score, scored_at FROM score_updates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY review_id ORDER BY scored_at DESC, sentiment_score DESC NULLS LAST))"""

MERGED_SCORES = f"""
    SELECT review_id, hotel_id,
        if(scored_at IS NULL, sentiment_score, new_score) AS sentiment_score,
        ingested_at, scored_at IS NOT NULL AS matched
    FROM hotel_reviews LEFT JOIN {LATEST_SCORE_UPDATES} USING (review_id)"""

LABEL_CHANGES = f"""
    SELECT {label("sentiment_score", "Unscored")} AS old_label,
        {label("new_score", "Unscored")} AS new_label,
        count(*) AS review_count, count(DISTINCT hotel_id) AS hotel_count,
        avg(abs(new_score - sentiment_score)) AS mean_abs_change
    FROM hotel_reviews JOIN {LATEST_SCORE_UPDATES} USING (review_id) GROUP BY ALL"""
