"""DuckDB reference SQL for the output of the ``totals`` streams after all files are processed."""

from lodgelens.plans.origins_sql import LABELLED_REVIEWS
from lodgelens.plans.shared_sql import CITIES, metrics

LIVE_COUNTRY_COUNTS = f"""
    SELECT hotel_id, country_label, count(*) AS review_count, max(ingested_at) AS last_ingested_at
    FROM {LABELLED_REVIEWS} GROUP BY ALL"""

CURRENT_REVIEW_METRICS = metrics("""(
    SELECT * FROM hotel_reviews WHERE review_id IS NOT NULL
    QUALIFY hotel_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC, hotel_id DESC NULLS LAST, rating DESC NULLS LAST,
            sentiment_score DESC NULLS LAST))""")

WEEKLY_CITY_TOTALS = f"""
    SELECT city, date_trunc('week', created_date)::DATE AS week_start, count(*) AS review_count,
        avg(rating) AS average_rating, count(*) FILTER (sentiment_score < -0.3) AS negative_count,
        count(*) FILTER (make_timestamp(epoch_us(ingested_at))::DATE - created_date > 7)
            AS late_count
    FROM hotel_reviews LEFT JOIN {CITIES} USING (hotel_id)
    WHERE created_date IS NOT NULL GROUP BY ALL"""
