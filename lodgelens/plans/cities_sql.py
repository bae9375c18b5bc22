"""DuckDB reference queries for ``cities``."""

from lodgelens.plans.shared_sql import (
    CITIES,
    MEAN_AGGREGATES,
    RATED_METRICS,
    country,
    trim,
)

CITY_COMPARISON = f"""
    SELECT parent_geo AS city, count(*) AS hotel_count, count(m.review_count) AS rated_hotels,
        ifnull(sum(m.review_count), 0)::BIGINT AS review_count,
        avg(m.average_rating) AS city_avg_rating, avg(average_sentiment) AS city_avg_sentiment,
        avg(positive_ratio) AS city_avg_positive_ratio,
        sum(m.average_rating * m.review_count) / sum(m.review_count) AS weighted_rating
    FROM hotels_core LEFT JOIN ({RATED_METRICS}) m USING (hotel_id) GROUP BY parent_geo"""

BEST_HOTELS = f"""
    SELECT city,
        row_number() OVER (
            PARTITION BY city ORDER BY average_rating DESC, review_count DESC, hotel_id
        )::INT AS position,
        hotel_id, review_count, average_rating, average_sentiment,
        count(*) OVER (PARTITION BY city) AS competitors
    FROM ({RATED_METRICS}) JOIN {CITIES} USING (hotel_id)
    WHERE city IS NOT NULL AND review_count >= 5 QUALIFY position <= 10"""

HOTEL_STANDINGS = f"""
    SELECT hotel_id, city, average_rating, positive_ratio,
        count(*) OVER (PARTITION BY city) AS city_hotels,
        avg(average_rating) OVER (PARTITION BY city) AS city_avg_rating,
        rank() OVER (PARTITION BY city ORDER BY average_rating DESC) AS rating_rank,
        rank() OVER (PARTITION BY city ORDER BY positive_ratio DESC) AS positive_rank,
        (rank() OVER (PARTITION BY city ORDER BY average_rating) - 1) / nullif(city_hotels - 1, 0)
            AS better_than
    FROM ({RATED_METRICS}) JOIN {CITIES} USING (hotel_id) WHERE city IS NOT NULL"""

STAYS_BY_MONTH = f"""
    SELECT city, month(stay_date)::INT AS stay_month, count(*) AS stay_count,
        count(*) / sum(count(*)) OVER (PARTITION BY city) AS share, avg(rating) AS average_rating,
        median(created_date - stay_date) FILTER (created_date >= stay_date) AS median_delay_days
    FROM hotel_reviews JOIN {CITIES} USING (hotel_id)
    WHERE city IS NOT NULL AND stay_date IS NOT NULL GROUP BY city, stay_month"""

FILTER_TOTALS = f"""
    SELECT grouping(city, country_label, trip_type)::INT AS totalled,
        city, country_label, trip_type,
        count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count, {MEAN_AGGREGATES}
    FROM (
        SELECT city, {country()} AS country_label,
            upper(nullif({trim("trip_type")}, '')) AS trip_type,
            user_id, rating, sentiment_score
        FROM hotel_reviews LEFT JOIN {CITIES} USING (hotel_id))
    GROUP BY CUBE (city, country_label, trip_type) HAVING count(*) > 0"""
