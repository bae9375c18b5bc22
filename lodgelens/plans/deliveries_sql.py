"""DuckDB SQL reference queries for ``deliveries``."""

from lodgelens.plans import shared_sql as sql

QUARANTINE_REASONS = f"""
    WITH typed AS ({sql.typed_reviews()}),
    known AS (SELECT hotel_id FROM hotels_core UNION SELECT hotel_id FROM ({sql.TYPED_HOTELS}))
    SELECT row_no, review_id, 'no_review_id' AS reason FROM typed WHERE review_id IS NULL
    UNION ALL SELECT row_no, review_id, 'no_hotel_id' FROM typed WHERE hotel_id IS NULL
    UNION ALL SELECT row_no, review_id, 'unknown_hotel'
        FROM typed ANTI JOIN known USING (hotel_id) WHERE hotel_id IS NOT NULL
    UNION ALL SELECT row_no, review_id, 'no_rating' FROM typed WHERE rating IS NULL
    UNION ALL SELECT row_no, review_id, 'rating_out_of_range'
        FROM typed WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT row_no, review_id, 'bad_date' FROM typed JOIN raw_reviews USING (row_no)
        WHERE (created_date IS NULL AND {sql.trim("createddate")} <> '')
            OR (stay_date IS NULL AND {sql.trim("staydate")} <> '')
    UNION ALL SELECT row_no, review_id, 'superseded' FROM typed t WHERE EXISTS (
        SELECT 1 FROM typed later
        WHERE later.review_id = t.review_id AND later.row_no > t.row_no)"""

_CELL_PARSERS = {
    ("raw_hotels", "locationid"): sql.as_id,
    ("raw_hotels", "parentgeoid"): sql.as_id,
    ("raw_hotels", "latitude"): sql.as_double,
    ("raw_hotels", "longitude"): sql.as_double,
    ("raw_reviews", "id"): sql.as_id,
    ("raw_reviews", "locationid"): sql.as_id,
    ("raw_reviews", "rating"): sql.as_integer,
    ("raw_reviews", "helpfulvotes"): sql.as_integer,
    ("raw_reviews", "createddate"): sql.as_date,
    ("raw_reviews", "staydate"): sql.as_date,
}

CELL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{sheet}' AS sheet, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (blank) AS blank_count, count(loaded) AS loaded_count,
        row_count - blank_count - loaded_count AS unreadable_count,
        min(row_no) FILTER (NOT blank AND loaded IS NULL) AS first_unreadable_row
    FROM (
        SELECT row_no, coalesce({sql.trim(column)}, '') = '' AS blank, {parse(column)} AS loaded
        FROM {sheet})""" for (sheet, column), parse in _CELL_PARSERS.items())

REVIEWS_AFTER_DELIVERY = f"""
    WITH winners AS ({sql.latest_per_key_sql(sql.typed_reviews(), "review_id")})
    SELECT *, 'kept' AS action FROM hotel_reviews ANTI JOIN winners USING (review_id)
    UNION ALL
    SELECT * EXCLUDE row_no,
        if(review_id IN (SELECT review_id FROM hotel_reviews), 'replaced', 'inserted')
    FROM winners"""

HOTELS_AFTER_DELIVERY = f"""
    WITH winners AS ({sql.latest_per_key_sql(sql.TYPED_HOTELS, "hotel_id")}),
    compared AS (
        SELECT h, w, w.hotel_id IS NOT NULL AND (
            h.name IS DISTINCT FROM w.name OR h.parent_geo IS DISTINCT FROM w.parent_geo
            OR h.parent_geo_id IS DISTINCT FROM w.parent_geo_id
            OR h.latitude IS DISTINCT FROM w.latitude
            OR h.longitude IS DISTINCT FROM w.longitude) AS differs
        FROM hotels_core h LEFT JOIN winners w ON h.hotel_id = w.hotel_id)
    SELECT unnest(h), 'kept' AS action FROM compared WHERE NOT differs
    UNION ALL
    SELECT h.hotel_id, w.name, w.parent_geo, w.parent_geo_id, w.latitude, w.longitude,
        h.average_rating, h.review_count, h.source, h.created_at, {sql.RUN_AT}, 'updated'
    FROM compared WHERE differs
    UNION ALL
    SELECT * EXCLUDE row_no, 'inserted' FROM winners ANTI JOIN hotels_core USING (hotel_id)"""
