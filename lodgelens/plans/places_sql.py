"""DuckDB SQL equivalents of the ``places`` plans, using brute-force pairwise comparison."""

from lodgelens.plans.shared_sql import RATED_METRICS, VALID_POSITION

_POSITIONS = f"""(
    SELECT hotel_id, latitude, longitude FROM hotels_core
    WHERE hotel_id IS NOT NULL AND {VALID_POSITION}
    QUALIFY 1 = row_number() OVER (PARTITION BY hotel_id ORDER BY latitude, longitude))"""


def _distance(latitude: str = "a.latitude", longitude: str = "a.longitude") -> str:
    """Build SQL for the haversine distance in metres from the given coordinates to row ``b``."""
    return f"""2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.latitude - {latitude}) / 2) ** 2
        + cos(radians({latitude})) * cos(radians(b.latitude))
            * sin(radians(b.longitude - {longitude}) / 2) ** 2)))"""


def _connected_components_sql(nodes: str, join_condition: str) -> str:
    """Build SQL that maps each hotel to the smallest id in its connected component."""
    return f"""(
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT a.hotel_id, b.hotel_id AS other
        FROM {nodes} a JOIN {nodes} b ON {join_condition}),
    reached AS (
        SELECT * FROM links
        UNION
        SELECT r.hotel_id, links.other FROM reached r JOIN links ON r.other = links.hotel_id)
    SELECT hotel_id, min(other) AS smallest FROM reached GROUP BY hotel_id)"""


MISPLACED_HOTELS = f"""
    SELECT hotel_id, name, parent_geo, a.latitude, a.longitude,
        CASE WHEN a.latitude IS NULL OR a.longitude IS NULL THEN 'missing'
            WHEN valid THEN if(b.latitude IS NOT NULL AND {_distance()} > 50000, 'far', NULL)
            WHEN abs(a.latitude) <= 90 OR abs(a.latitude) > 180 OR abs(a.longitude) > 90
                THEN 'invalid'
            WHEN {_distance("a.longitude", "a.latitude")} <= 50000 THEN 'swapped'
            ELSE 'invalid' END AS problem
    FROM (SELECT *, {VALID_POSITION} AS valid FROM hotels_core) a
    LEFT JOIN (
        SELECT parent_geo, median(latitude) AS latitude, median(longitude) AS longitude
        FROM hotels_core WHERE {VALID_POSITION} GROUP BY parent_geo) b USING (parent_geo)
    WHERE problem IS NOT NULL"""

MAP_CELLS = f"""
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
        floor(longitude * cells_per_degree)::BIGINT AS cell_x, count(*) AS hotel_count,
        avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
        ifnull(sum(review_count), 0)::BIGINT AS review_count, avg(average_rating) AS average_rating
    FROM {_POSITIONS} LEFT JOIN ({RATED_METRICS}) USING (hotel_id),
        (VALUES (1), (8), (64)) AS grids (cells_per_degree)
    GROUP BY ALL"""

NEAREST_HOTELS = f"""
    SELECT hotel_id,
        row_number() OVER (PARTITION BY hotel_id ORDER BY round(distance_m, 3), neighbour_id)::INT
            AS position,
        neighbour_id, distance_m
    FROM (
        SELECT a.hotel_id, b.hotel_id AS neighbour_id, {_distance()} AS distance_m
        FROM {_POSITIONS} a JOIN {_POSITIONS} b ON a.hotel_id <> b.hotel_id)
    WHERE distance_m <= 1000 QUALIFY position <= 5"""

DISTRICTS = f"""
    SELECT hotel_id, smallest AS district_id, count(*) OVER district AS district_size,
        avg(latitude) OVER district AS centre_latitude,
        avg(longitude) OVER district AS centre_longitude
    FROM {_connected_components_sql(_POSITIONS, f"{_distance()} <= 300")} JOIN {_POSITIONS} USING (hotel_id)
    WINDOW district AS (PARTITION BY smallest)"""

_HOTELS_WITH_NAME_KEY = rf"""(
    SELECT *, regexp_replace(lower(name), '[^\p{{L}}\p{{N}}]', '', 'g') AS name_key FROM hotels_core
    WHERE hotel_id IS NOT NULL AND name_key <> '' AND {VALID_POSITION})"""

DUPLICATE_GROUPS = f"""
    SELECT hotel_id, smallest AS canonical_id, count(*) OVER (PARTITION BY smallest) AS group_size
    FROM {_connected_components_sql(_HOTELS_WITH_NAME_KEY, f"a.name_key = b.name_key AND {_distance()} <= 150")}
    QUALIFY group_size > 1"""
