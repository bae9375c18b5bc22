"""DuckDB reference queries for ``cleaning``."""

CURRENT_REVIEWS = """
    SELECT review_id, hotel_id, rating, created_date, text, sentiment_score, ingested_at,
        count(*) OVER versions AS copies, min(ingested_at) OVER versions AS first_ingested_at
    FROM hotel_reviews WHERE review_id IS NOT NULL
    WINDOW versions AS (PARTITION BY review_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC, text DESC NULLS LAST, hotel_id DESC NULLS LAST,
            rating DESC NULLS LAST, created_date DESC NULLS LAST,
            sentiment_score DESC NULLS LAST)"""

CURRENT_PHOTOS = """
    SELECT hotel_id, photo_id, query_used, result_rank, url_regular, likes, fetched_at,
        count(*) OVER records AS copies, min(fetched_at) OVER records AS first_fetched_at
    FROM hotel_photos WHERE photo_id IS NOT NULL
    WINDOW records AS (PARTITION BY hotel_id, photo_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hotel_id, photo_id
        ORDER BY fetched_at DESC, result_rank, query_used,
            likes DESC NULLS LAST, url_regular DESC NULLS LAST)"""

ORPHAN_HOTEL_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, hotel_id, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM {table}) AS share_of_table
    FROM {table} ANTI JOIN hotels_core USING (hotel_id) GROUP BY hotel_id"""
    for table in ("hotel_reviews", "hotel_photos", "prior_metrics")
)
