"""DuckDB SQL reference queries for ``enrichment``."""

from lodgelens.plans.shared_sql import RUN_AT, trim

IS_OBJECT = "ifnull(if(json_valid(body), json_type(body) = 'OBJECT', false), false)"
RESULTS = f"ifnull(json_extract(if({IS_OBJECT}, body, '{{}}'), '$.results[*]'), [])"

_PHOTO_DETAILS = """
    photo ->> '$.urls.regular' AS url_regular, photo ->> '$.urls.thumb' AS url_thumb,
    photo ->> '$.user.name' AS photographer_name,
    photo ->> '$.user.username' AS photographer_username,
    photo ->> '$.links.html' AS photo_page, photo ->> '$.color' AS color,
    ifnull((photo ->> '$.likes')::BIGINT, 0) AS likes"""

_SEARCHABLE_HOTELS = """
    SELECT hotel_id, name, parent_geo FROM hotels_core
    WHERE hotel_id IS NOT NULL AND name IS NOT NULL"""


def _fallback_queries_sql(hotels_sql: str) -> str:
    """Build SQL for the four queries per hotel row ``n``; ``results`` is null if no request succeeded."""
    return f"""(
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS n, hotel_id, name, parent_geo,
            list_transform(
                [concat(name, ' ', parent_geo), name,
                    concat(parent_geo, ' hotel'), 'hotel interior'],
                lambda query: {trim("query")}) AS queries
        FROM ({hotels_sql}) WHERE hotel_id IS NOT NULL AND name IS NOT NULL),
    answers AS (
        SELECT query_text, {RESULTS} AS results FROM photo_searches WHERE status_code = 200
        QUALIFY 1 = row_number() OVER (
            PARTITION BY query_text ORDER BY requested_at DESC, request_id DESC))
    SELECT *
    FROM (SELECT *, unnest(queries) AS query_text, unnest([1, 2, 3, 4]) AS rung FROM numbered)
    LEFT JOIN answers USING (query_text))"""


def matched_photos_sql(hotels_sql: str) -> str:
    return f"""
    SELECT photo ->> '$.id' AS photo_id, hotel_id, query_text AS query_used, result_rank,
        {_PHOTO_DETAILS}, {RUN_AT} AS fetched_at,
        query_text NOT IN (queries[1], queries[2]) AS is_fallback
    FROM (
        SELECT *, unnest(results) AS photo, generate_subscripts(results, 1) AS result_rank
        FROM (
            SELECT * FROM {_fallback_queries_sql(hotels_sql)} WHERE len(results) > 0
            QUALIFY rung = min(rung) OVER (PARTITION BY n)))
    WHERE result_rank <= 3"""


PHOTOS_FOR_ALL_HOTELS = matched_photos_sql(_SEARCHABLE_HOTELS)

PHOTOS_FOR_FIRST_HOTELS = matched_photos_sql(
    f"{_SEARCHABLE_HOTELS} ORDER BY hotel_id, name, parent_geo NULLS FIRST LIMIT 20"
)

BACKFILLED_PHOTOS = matched_photos_sql(
    f"""
    SELECT * FROM ({_SEARCHABLE_HOTELS}) ANTI JOIN hotel_photos USING (hotel_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY hotel_id ORDER BY name, parent_geo NULLS LAST)"""
)

_WITH_ONLY_FALLBACKS = f"""
    SELECT * FROM ({_SEARCHABLE_HOTELS})
    SEMI JOIN hotel_photos USING (hotel_id)
    ANTI JOIN (SELECT hotel_id FROM hotel_photos WHERE NOT is_fallback) USING (hotel_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY hotel_id ORDER BY name, parent_geo NULLS LAST)"""

OWN_PHOTOS_AFTER_FALLBACKS = f"""
    SELECT * FROM ({matched_photos_sql(_WITH_ONLY_FALLBACKS)}) WHERE NOT is_fallback"""

HOTELS_WITHOUT_OWN_PHOTO = f"""
    SELECT hotel_id, name, parent_geo,
        CASE min(hit) WHEN 3 THEN 'city' WHEN 4 THEN 'generic' ELSE 'none' END AS fallback,
        arg_min(query_text, hit) AS query_used
    FROM (SELECT *, if(len(results) > 0, rung, NULL) AS hit FROM {_fallback_queries_sql(_SEARCHABLE_HOTELS)})
    GROUP BY hotel_id, name, parent_geo HAVING ifnull(min(hit), 5) > 2"""

PENDING_SEARCHES = f"""
    SELECT query_text, count(DISTINCT hotel_id) AS hotel_count, min(rung) AS best_rung,
        (SELECT count(*) FROM photo_searches s WHERE s.query_text = stops.query_text)
            AS failed_requests
    FROM (
        SELECT * FROM {_fallback_queries_sql(_SEARCHABLE_HOTELS)} WHERE results IS NULL OR len(results) > 0
        QUALIFY rung = min(rung) OVER (PARTITION BY n)) stops
    WHERE results IS NULL GROUP BY query_text"""

PHOTO_CANDIDATES = f"""
    SELECT request_id, result_rank, query_text, photo ->> '$.id' AS photo_id, {_PHOTO_DETAILS}
    FROM (
        SELECT *, unnest(results) AS photo, generate_subscripts(results, 1) AS result_rank
        FROM (SELECT *, {RESULTS} AS results FROM photo_searches WHERE status_code = 200))"""
