"""DuckDB SQL equivalents of the ``live_mart`` jobs."""

from lodgelens.plans.enrichment_sql import PHOTOS_FOR_ALL_HOTELS
from lodgelens.plans.mart_sql import mart_sql
from lodgelens.plans.metrics_sql import UPSERTED_METRICS

_OLD_METRICS = """
    SELECT *, NULL::DOUBLE AS average_sentiment, NULL::DOUBLE AS positive_ratio
    FROM prior_metrics"""
_ALL_PHOTOS = f"(FROM hotel_photos UNION ALL BY NAME FROM ({PHOTOS_FOR_ALL_HOTELS}))"

MART_OF_STORED_METRICS = mart_sql("hotels_core", _OLD_METRICS, "hotel_photos")

MART_SNAPSHOTS = f"""
    SELECT 'start' AS reading, * FROM ({MART_OF_STORED_METRICS})
    UNION ALL SELECT 'metrics', * FROM ({mart_sql("hotels_core", UPSERTED_METRICS, "hotel_photos")})
    UNION ALL SELECT 'photos', * FROM ({mart_sql("hotels_core", UPSERTED_METRICS, _ALL_PHOTOS)})"""
