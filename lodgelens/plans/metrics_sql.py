"""DuckDB SQL equivalents of the ``metrics`` jobs."""

from lodgelens.plans import shared_sql as sql


def upserted_metrics_sql(reviews: str) -> str:
    return f"""
    WITH fresh AS ({sql.metrics(reviews)})
    SELECT *, if(hotel_id IN (SELECT hotel_id FROM prior_metrics), 'updated', 'inserted') AS action
    FROM fresh
    UNION ALL
    SELECT *, NULL, NULL, 'kept' FROM prior_metrics ANTI JOIN fresh USING (hotel_id)"""


UPSERTED_METRICS = upserted_metrics_sql("hotel_reviews")
REBUILT_METRICS = sql.RATED_METRICS

RECONCILED_METRICS = """
    WITH ids AS (SELECT hotel_id FROM prior_metrics UNION SELECT hotel_id FROM hotel_reviews)
    SELECT ids.hotel_id, p.review_count AS stored_count, p.average_rating AS stored_rating,
        count(r.hotel_id) AS all_count, count(review_id) AS id_count, count(rating) AS rated_count,
        avg(rating) AS average_rating, avg(rating) - p.average_rating AS rating_change,
        CASE WHEN stored_count IS NULL THEN 'not_stored' WHEN all_count = 0 THEN 'no_reviews'
            WHEN stored_count NOT IN (all_count, id_count, rated_count) THEN 'count_differs'
            ELSE 'count_matches' END AS status
    FROM ids
    LEFT JOIN prior_metrics p ON ids.hotel_id = p.hotel_id
    LEFT JOIN hotel_reviews r ON ids.hotel_id = r.hotel_id
    WHERE ids.hotel_id IS NOT NULL
    GROUP BY ids.hotel_id, p.review_count, p.average_rating"""
