"""DuckDB SQL for the expected output of the ``photos`` streams after all files are processed."""

from lodgelens.plans.enrichment_sql import IS_OBJECT, RESULTS

COVER_PHOTOS = """
    SELECT hotel_id, photo_url, photo_id, likes, last_fetched_at
    FROM (SELECT hotel_id, max(fetched_at) AS last_fetched_at FROM hotel_photos GROUP BY hotel_id)
    LEFT JOIN (
        SELECT hotel_id, url_regular AS photo_url, photo_id, ifnull(likes, 0) AS likes
        FROM hotel_photos WHERE url_regular IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY hotel_id ORDER BY ifnull(likes, 0) DESC, photo_id NULLS LAST, url_regular)
    ) USING (hotel_id)"""

HOURLY_SEARCH_OUTCOMES = f"""
    SELECT to_timestamp(floor(epoch_us(requested_at) / 3600e6) * 3600) AS hour_start,
        count(*) AS request_count,
        count(*) FILTER (status_code = 200 AND len({RESULTS}) > 0) AS hits,
        count(*) FILTER (status_code = 200 AND {IS_OBJECT}) - hits AS no_results,
        count(*) FILTER (status_code = 200 AND NOT {IS_OBJECT}) AS broken,
        count(*) FILTER (status_code <> 200) AS refused,
        count(*) - count(status_code) AS timeouts
    FROM photo_searches GROUP BY hour_start"""
