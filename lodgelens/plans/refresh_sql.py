"""DuckDB SQL equivalents of the ``refresh`` plans."""

from lodgelens.plans.deliveries_sql import HOTELS_AFTER_DELIVERY, REVIEWS_AFTER_DELIVERY
from lodgelens.plans.enrichment_sql import matched_photos_sql
from lodgelens.plans.mart_sql import mart_sql
from lodgelens.plans.scoring_sql import rescored_reviews_sql
from lodgelens.plans.shared_sql import TYPED_HOTELS, metrics, typed_reviews

MART_FROM_SHEETS = mart_sql(
    f"({TYPED_HOTELS})",
    metrics(rescored_reviews_sql(f"({typed_reviews()})")),
    f"({matched_photos_sql(TYPED_HOTELS)})",
)

_HOTELS_WITHOUT_PHOTOS = """
    SELECT * FROM merged_hotels ANTI JOIN hotel_photos USING (hotel_id) WHERE name IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY hotel_id ORDER BY name, parent_geo NULLS LAST)"""

MART_AFTER_DELIVERY = f"""
    WITH merged_hotels AS MATERIALIZED ({HOTELS_AFTER_DELIVERY}),
    merged_reviews AS MATERIALIZED ({REVIEWS_AFTER_DELIVERY}),
    rated_reviews AS (
        SELECT hotel_id, rating, ifnull(stored_score, sentiment_score) AS sentiment_score
        FROM {rescored_reviews_sql("merged_reviews")} WHERE rating IS NOT NULL),
    all_photos AS MATERIALIZED (
        FROM hotel_photos UNION ALL BY NAME FROM ({matched_photos_sql(_HOTELS_WITHOUT_PHOTOS)}))
    {mart_sql("merged_hotels", metrics("rated_reviews"), "all_photos")}"""
