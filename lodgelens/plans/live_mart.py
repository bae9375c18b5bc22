"""Expose the mart as a view that reflects writes to its source tables without republishing.

Every query of the view re-joins hotels, metrics and photos, but does not scan reviews. The
materialized mart is cheaper for frequent reads; the view is never stale.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgelens.clock import DEFAULT_RUN_AT
from lodgelens.functions.geo import COORDINATE_DECIMALS
from lodgelens.functions.labels import LOWEST_BAND, SENTIMENT_THRESHOLD, STAR_BANDS
from lodgelens.operators.mart import CITY_AVERAGES
from lodgelens.plans.enrichment import enrich_photos
from lodgelens.plans.metrics import (
    get_metrics_table,
    upsert_hotel_metrics,
    read_metrics_with_full_schema,
)
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

LIVE_VIEW = "hotel_dashboard_live"


def create_live_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace ``hotel_dashboard_live``, the mart as a view over the stored tables.

    Measures come from the metrics table, whose schema is extended with any missing columns.
    Returns the view's current rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    metrics_table = get_metrics_table(warehouse)
    metrics = read_metrics_with_full_schema(metrics_table)
    if not metrics_table.version or metrics.columns != metrics_table.schema.names:
        metrics_table.replace(metrics)
    warehouse.adopt("hotels_core", "hotel_metrics", "hotel_photos")
    warehouse.create_view(LIVE_VIEW, _build_mart_query(warehouse.namespace))
    return spark.table(f"{warehouse.namespace}.{LIVE_VIEW}")


def live_mart_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Update the metrics and photos tables, snapshotting the live view after each step.

    Returns the union of three full snapshots, identified by ``reading``: the initial state
    ('start'), after ``upsert_hotel_metrics`` ('metrics') and after ``enrich_photos`` ('photos').
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    job_args = (spark, data_dir, warehouse.root.path)
    steps = {
        "start": lambda: create_live_mart(*job_args),
        "metrics": lambda: upsert_hotel_metrics(*job_args),
        "photos": lambda: enrich_photos(*job_args, run_at=run_at),
    }
    snapshots = []
    for name, run_step in steps.items():
        run_step()
        view_df = spark.table(f"{warehouse.namespace}.{LIVE_VIEW}")
        snapshots.append(stage(view_df.select(lit(name).alias("reading"), "*")).frame)
    return reduce(DataFrame.unionByName, snapshots)


def _format_coordinate(column: str) -> str:
    formatted = f"format_string('%.{COORDINATE_DECIMALS}f', round({column}, {COORDINATE_DECIMALS}))"
    return f"if({column} IS NULL, NULL, regexp_replace({formatted}, '[.]?0+$', ''))"


def _build_mart_query(namespace: str) -> str:
    """Return ``build_mart`` as Spark SQL, since only SQL views re-resolve tables on each query."""
    avg_exprs = ", ".join(
        f"avg({measure}) AS {city_avg}" for measure, city_avg in CITY_AVERAGES.items()
    )
    fill_exprs = ", ".join(
        f"ifnull({measure}, {city_avg}) AS {measure}_filled"
        for measure, city_avg in CITY_AVERAGES.items()
    )
    band_cases = " ".join(
        f"WHEN average_rating_filled >= {min_rating} THEN '{stars}'"
        for min_rating, stars in STAR_BANDS.items()
    )
    # As in lookup_join, a derived copy of the join key lets Spark split skewed city partitions.
    return f"""
    WITH listings AS (
        SELECT hotel_id, name AS hotel_name, parent_geo AS city, parent_geo_id, latitude, longitude,
            m.review_count, m.average_rating, m.average_sentiment, m.positive_ratio
        FROM {namespace}.hotels_core LEFT JOIN {namespace}.hotel_metrics m USING (hotel_id)),
    cities AS (
        SELECT greatest(city, city) AS averaged_city, {avg_exprs} FROM listings GROUP BY city),
    covers AS (
        SELECT hotel_id,
            min(struct(~ifnull(likes, 0), photo_id IS NULL, photo_id, url_regular)) AS cover
        FROM {namespace}.hotel_photos WHERE url_regular IS NOT NULL GROUP BY hotel_id)
    SELECT hotel_id, hotel_name, city, parent_geo_id, latitude, longitude,
        concat({_format_coordinate("latitude")}, ',', {_format_coordinate("longitude")}) AS lat_long,
        ifnull(review_count, 0) AS review_count,
        average_rating_filled, average_sentiment_filled, positive_ratio_filled,
        round(positive_ratio_filled * 100, 1) AS positive_pct,
        cover.url_regular AS photo_url,
        CASE {band_cases} ELSE '{LOWEST_BAND}' END AS rating_stars,
        CASE WHEN average_sentiment_filled > {SENTIMENT_THRESHOLD} THEN 'Positive'
            WHEN average_sentiment_filled < -{SENTIMENT_THRESHOLD} THEN 'Negative'
            ELSE 'Neutral' END AS sentiment_label
    FROM (
        SELECT *, {fill_exprs}
        FROM listings LEFT JOIN covers USING (hotel_id) LEFT JOIN cities ON city = averaged_city)"""
