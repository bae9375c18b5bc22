"""DuckDB SQL reference query for ``consolidation``."""

from lodgelens.plans.places_sql import DUPLICATE_GROUPS
from lodgelens.plans.shared_sql import metrics


def _remap_ids_sql(table: str) -> str:
    return f"""
        SELECT t.* REPLACE (house AS hotel_id), t.hotel_id <> house AS moved
        FROM {table} t JOIN houses ON t.hotel_id = houses.hotel_id"""


CONSOLIDATED_HOTELS = f"""
    WITH houses AS MATERIALIZED (
        SELECT DISTINCT hotel_id, ifnull(canonical_id, hotel_id) AS house
        FROM hotels_core LEFT JOIN ({DUPLICATE_GROUPS}) USING (hotel_id)
        WHERE hotel_id IS NOT NULL),
    reviews AS ({_remap_ids_sql("hotel_reviews")}),
    photos AS ({_remap_ids_sql("hotel_photos")})
    SELECT house AS hotel_id, listing_count,
        (SELECT count(*) FROM reviews r WHERE r.hotel_id = house AND moved) AS moved_reviews,
        (SELECT count(*) FROM photos p WHERE p.hotel_id = house AND moved) AS moved_photos,
        ifnull(review_count, 0) AS review_count, average_rating, average_sentiment, positive_ratio,
        (
            SELECT url_regular FROM photos p WHERE p.hotel_id = house AND url_regular IS NOT NULL
            ORDER BY ifnull(likes, 0) DESC, photo_id NULLS LAST, url_regular LIMIT 1) AS photo_url
    FROM (SELECT house, count(*) AS listing_count FROM houses GROUP BY house)
    LEFT JOIN ({metrics("reviews WHERE rating IS NOT NULL")}) m ON m.hotel_id = house"""
