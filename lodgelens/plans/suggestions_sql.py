"""DuckDB SQL equivalent of the ``suggestions`` plan, using a self-join of likes on ``user_id``."""

ALSO_LIKED = """
    WITH likes AS (
        SELECT *, count(*) OVER (PARTITION BY hotel_id) AS fans
        FROM (
            SELECT DISTINCT user_id, hotel_id
            FROM hotel_reviews SEMI JOIN hotels_core USING (hotel_id)
            WHERE rating IN (4, 5) AND user_id IS NOT NULL)),
    pairs AS (
        SELECT a.hotel_id, b.hotel_id AS other_hotel_id, count(*) AS shared_fans,
            count(*) / sqrt(a.fans * b.fans) AS similarity
        FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id
        GROUP BY a.hotel_id, b.hotel_id, a.fans, b.fans HAVING count(*) >= 2)
    SELECT hotel_id,
        row_number() OVER (
            PARTITION BY hotel_id
            ORDER BY round(similarity, 9) DESC, shared_fans DESC, other_hotel_id)::INT AS position,
        other_hotel_id, shared_fans, similarity
    FROM pairs QUALIFY position <= 10"""
