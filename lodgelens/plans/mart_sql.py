"""DuckDB SQL equivalents of the ``mart`` jobs."""

from lodgelens.plans import shared_sql as sql


def _filled(measure: str) -> str:
    city_avg = (
        f"if(parent_geo IS NULL, NULL, avg(m.{measure}) OVER (PARTITION BY parent_geo))"
    )
    return f"ifnull(m.{measure}, {city_avg}) AS {measure}_filled"


def _format_coordinate(column: str) -> str:
    return rf"regexp_replace({column}::VARCHAR::DECIMAL(38, 6)::VARCHAR, '\.?0+$', '')"


def mart_sql(hotels: str, metrics: str, photos: str) -> str:
    return f"""
    SELECT * EXCLUDE cover, round(positive_ratio_filled * 100, 1) AS positive_pct,
        cover AS photo_url,
        repeat('★', 1 + len(list_filter(
            [2, 3, 4, 4.5], lambda step: step <= average_rating_filled)))
            AS rating_stars,
        {sql.label("average_sentiment_filled")} AS sentiment_label
    FROM (
        SELECT hotel_id, name AS hotel_name, parent_geo AS city, parent_geo_id, latitude, longitude,
            {_format_coordinate("latitude")} || ',' || {_format_coordinate("longitude")} AS lat_long,
            ifnull(m.review_count, 0) AS review_count,
            {_filled("average_rating")}, {_filled("average_sentiment")},
            {_filled("positive_ratio")},
            (
                SELECT url_regular FROM {photos} p
                WHERE p.hotel_id = h.hotel_id AND url_regular IS NOT NULL
                ORDER BY ifnull(likes, 0) DESC, photo_id NULLS LAST, url_regular LIMIT 1) AS cover
        FROM {hotels} h LEFT JOIN ({metrics}) m USING (hotel_id))"""


DASHBOARD_MART = mart_sql("hotels_core", sql.RATED_METRICS, "hotel_photos")

REFRESHED_MART = f"""
    WITH touched AS (
        SELECT hotel_id FROM hotel_reviews
        WHERE rating IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00')
    SELECT mart.*, ifnull(
        hotel_id IN (SELECT hotel_id FROM touched) OR (
            (own.average_rating IS NULL OR own.average_sentiment IS NULL)
            AND city IN (SELECT parent_geo FROM hotels_core SEMI JOIN touched USING (hotel_id))),
        false) AS refreshed
    FROM ({DASHBOARD_MART}) mart LEFT JOIN ({sql.RATED_METRICS}) own USING (hotel_id)"""

HOTELS_OF_PLACE = f"""
    SELECT hotel_id, hotel_name, city, latitude, longitude, review_count, average_rating_filled,
        rating_stars
    FROM ({DASHBOARD_MART})
    WHERE {sql.folded("city")} = 'lam vinh khue'"""
