"""Merge duplicate hotel listings into one canonical hotel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from lodgelens.operators.joins import broadcast_if_small, lookup_join
from lodgelens.operators.metrics import compute_rated_review_metrics
from lodgelens.operators.photos import cover_photos
from lodgelens.plans.metrics import get_metrics_table
from lodgelens.plans.places import group_duplicate_listings
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

# Tables whose hotel_id is remapped, and the column that counts the remapped rows of each.
_MOVED_COUNT_COLUMNS = {
    "hotel_reviews": "moved_reviews",
    "hotel_photos": "moved_photos",
}


def consolidate_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    link_m: float = 150
) -> DataFrame:
    """Merge duplicate listings, with their reviews and photos, into each group's smallest id.

    Listings are grouped as in ``duplicate_listings``. Non-canonical ids are removed from the hotels
    table and recorded in ``retired_listings``, and the metrics are rebuilt. The id mapping is
    written first, so an interrupted run resumes with the same mapping. A later run remaps nothing.

    Returns each remaining hotel with its listing count, moved row counts, metrics and cover photo.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    hotels = warehouse.table("hotels_core")
    retired = warehouse.own_table("retired_listings")
    finished_runs = warehouse.journal("consolidate_listings")
    run_id = finished_runs.length + 1
    if not retired.has_noted({"run": run_id}):
        _record_id_mappings(warehouse, retired, run_id, link_m)
    retired_rows = retired.read().filter(col("run") == run_id)
    id_mapping = broadcast_if_small(retired_rows.select("hotel_id", "canonical_id"))

    for name in _MOVED_COUNT_COLUMNS:
        _rewrite_retired_ids(warehouse.table(name), id_mapping)
    remaining = hotels.replace(
        lookup_join(hotels.read(), id_mapping, "hotel_id", "left_anti")
    )
    reviews = warehouse.read("hotel_reviews")
    metrics = get_metrics_table(warehouse).replace(
        compute_rated_review_metrics(reviews)
    )

    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in _MOVED_COUNT_COLUMNS.values()
    ]
    run_stats = (
        retired_rows.agg(count("*").alias("retired_listings"), *totals).first().asDict()
    )
    warehouse.report("consolidate_listings", **run_stats)
    finished_runs.add(run_stats)

    merge_counts = retired_rows.groupBy(col("canonical_id").alias("hotel_id")).agg(
        (count("*") + 1).alias("listing_count"), *totals
    )
    covers = cover_photos(warehouse.read("hotel_photos")).select(
        "hotel_id", "photo_url"
    )
    return (
        remaining.frame.select("hotel_id")
        .filter(isnotnull("hotel_id"))
        .distinct()
        .join(merge_counts, "hotel_id", "left")
        .join(metrics.frame, "hotel_id", "left")
        .join(covers, "hotel_id", "left")
        .fillna(1, "listing_count")
        .fillna(0, [*_MOVED_COUNT_COLUMNS.values(), "review_count"])
    )


def _record_id_mappings(
    warehouse: Warehouse, retired: Table, run_id: int, link_m: float
) -> None:
    """Record the ids to retire with their row counts, and repoint earlier mappings that target them."""
    hotels = warehouse.read("hotels_core")
    groups = group_duplicate_listings(hotels, link_m).select("hotel_id", "canonical_id")
    id_mapping = stage(groups.filter(col("hotel_id") != col("canonical_id"))).frame
    retired_rows = id_mapping.withColumn("run", lit(run_id))
    for name, count_column in _MOVED_COUNT_COLUMNS.items():
        counts = (
            warehouse.read(name).groupBy("hotel_id").agg(count("*").alias(count_column))
        )
        retired_rows = retired_rows.join(counts, "hotel_id", "left").fillna(
            0, count_column
        )
    if retired.exists():
        still_retired = retired.read().join(
            hotels.select("hotel_id"), "hotel_id", "left_anti"
        )
        retired_rows = retired_rows.unionByName(
            _remap_ids(still_retired, "canonical_id", id_mapping)
        )
    retired.replace(retired_rows, notes={"run": run_id})


def _rewrite_retired_ids(table: Table, id_mapping: DataFrame) -> None:
    """Rewrite the partitions that contain retired ids, checking that no rows are lost."""
    affected = table.touched_by(
        lookup_join(table.read(), id_mapping, "hotel_id", "left_semi")
    )
    remapped = _remap_ids(affected.rows, "hotel_id", id_mapping)
    table.replace(remapped, affected, expected_rows=affected.rows.count())


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, id_mapping.toDF(column, "_target"), column)
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
