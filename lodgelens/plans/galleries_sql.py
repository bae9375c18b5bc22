"""DuckDB SQL reference queries for ``galleries``."""

from lodgelens.plans.shared_sql import CITIES

GALLERIES = """
    SELECT hotel_id,
        row_number() OVER (
            PARTITION BY hotel_id ORDER BY is_fallback, best_rank, likes DESC, url_regular
        )::INT AS position,
        hotel_name, url_regular, is_fallback, best_rank, likes, last_fetched_at
    FROM (
        SELECT hotel_id, url_regular, bool_and(is_fallback) AS is_fallback,
            min(result_rank) AS best_rank, max(ifnull(likes, 0)) AS likes,
            max(fetched_at) AS last_fetched_at
        FROM hotel_photos WHERE url_regular IS NOT NULL GROUP BY ALL)
    JOIN (SELECT hotel_id, min(name) AS hotel_name FROM hotels_core GROUP BY ALL)
        USING (hotel_id)"""

COVERAGE_BY_CITY = f"""
    SELECT city, count(DISTINCT hotel_id) AS hotel_count,
        count(DISTINCT hotel_id) FILTER (NOT is_fallback) AS with_own_photo,
        count(DISTINCT hotel_id) FILTER (url_regular IS NOT NULL) - with_own_photo AS fallback_only,
        hotel_count - with_own_photo - fallback_only AS without_photo,
        count(DISTINCT url_regular) AS distinct_images
    FROM {CITIES}
    LEFT JOIN (SELECT * FROM hotel_photos WHERE url_regular IS NOT NULL) USING (hotel_id)
    GROUP BY city"""

PHOTOGRAPHER_CREDITS = """
    SELECT photographer_username,
        first(photographer_name ORDER BY fetched_at DESC, photographer_name)
            FILTER (photographer_name IS NOT NULL) AS photographer_name,
        count(DISTINCT photo_id) AS photo_count, count(DISTINCT hotel_id) AS hotel_count,
        (sum(ifnull(likes, 0)) FILTER (place = 1))::BIGINT AS total_likes
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY photographer_username, photo_id ORDER BY ifnull(likes, 0) DESC) AS place
        FROM hotel_photos WHERE photo_id IS NOT NULL)
    GROUP BY photographer_username"""
