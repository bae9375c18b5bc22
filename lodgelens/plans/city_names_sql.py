"""DuckDB reference queries for ``city_names``."""

from lodgelens.plans.shared_sql import VALID_POSITION, folded, trim

CITY_SPELLINGS = f"""
    SELECT place, city, listing_count,
        first(city) OVER (PARTITION BY place ORDER BY listing_count DESC, city) AS usual_spelling,
        sum(listing_count) OVER (PARTITION BY place)::BIGINT AS place_listings
    FROM (
        SELECT {folded("parent_geo")} AS place, parent_geo AS city, count(*) AS listing_count
        FROM hotels_core GROUP BY ALL)
    WHERE place <> '' QUALIFY count(*) OVER (PARTITION BY place) > 1"""


def _city_candidates_sql(rank: int, evidence: str, join_condition: str) -> str:
    return f"""
    SELECT a.n, a.hotel_id, {rank} AS rank, '{evidence}' AS evidence, b.parent_geo AS city,
        count(*) AS listing_count
    FROM listings a JOIN listings b ON {join_condition}
    WHERE b.has_city AND NOT a.placed AND a.hotel_id IS NOT NULL GROUP BY ALL"""


def _same_cell(cells_per_degree: int) -> str:
    return f"""a.valid AND b.valid
        AND floor(a.latitude * {cells_per_degree}) = floor(b.latitude * {cells_per_degree})
        AND floor(a.longitude * {cells_per_degree}) = floor(b.longitude * {cells_per_degree})"""


SUGGESTED_CITIES = f"""
    WITH listings AS MATERIALIZED (
        SELECT *, row_number() OVER () AS n, {VALID_POSITION} AS valid,
            nullif({trim("parent_geo_id")}, '') AS city_id,
            ifnull({trim("parent_geo")} <> '', false) AS has_city,
            bool_or(has_city) OVER (PARTITION BY hotel_id) AS placed
        FROM hotels_core)
    SELECT hotel_id, city, evidence, listing_count
    FROM (
        {_city_candidates_sql(0, "city_id", "a.city_id = b.city_id")}
        UNION ALL {_city_candidates_sql(1, "neighbourhood", _same_cell(64))}
        UNION ALL {_city_candidates_sql(2, "area", _same_cell(8))})
    QUALIFY 1 = row_number() OVER (PARTITION BY hotel_id ORDER BY rank, listing_count DESC, city)"""
