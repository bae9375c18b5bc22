"""DuckDB SQL equivalents of the ``loading`` jobs."""

from lodgelens.plans.shared_sql import RUN_AT, TYPED_HOTELS, typed_reviews


def _rated_hotels_sql(hotels: str, reviews: str, merged_at: str) -> str:
    return f"""
    WITH totals AS (
        SELECT hotel_id, count(review_id) AS reviews, sum(rating) AS total,
            nullif(count(rating), 0) AS n,
            abs(total) * 100 // n AS quotient, abs(total) * 100 % n AS remainder,
            2 * remainder > n OR (2 * remainder = n AND quotient % 2 = 1) AS goes_up
        FROM {reviews} GROUP BY hotel_id)
    SELECT h.* REPLACE (
        if(t.hotel_id IS NULL, h.average_rating, sign(total) * (quotient + goes_up::INT) / 100)
            AS average_rating,
        coalesce(t.reviews, h.review_count) AS review_count,
        if(t.hotel_id IS NULL, h.last_updated, {merged_at}) AS last_updated)
    FROM {hotels} h LEFT JOIN totals t ON h.hotel_id = t.hotel_id"""


LOADED_HOTELS = TYPED_HOTELS
LOADED_REVIEWS = typed_reviews()
LOADED_AND_RATED_HOTELS = _rated_hotels_sql(
    f"({LOADED_HOTELS})", f"({LOADED_REVIEWS})", "TIMESTAMPTZ '2026-01-01 00:05:00+00'"
)
RERATED_HOTELS = _rated_hotels_sql("hotels_core", "hotel_reviews", RUN_AT)
