"""Deduplication and orphan detection for warehouse tables after repeated loads."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, struct

from lodgelens.operators.joins import lookup_join, split_by_keys
from lodgelens.operators.ranking import greatest_per_key, top_per_group
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

# Among duplicates of a review, the row that sorts highest on these columns is the current version.
_REVIEW_PRECEDENCE_COLUMNS = (
    "ingested_at",
    "text",
    "hotel_id",
    "rating",
    "created_date",
    "sentiment_score",
)


def _quarantine_rows(table: Table, condition: Column, quarantine: Table) -> int:
    """Append matching rows to ``quarantine`` and return the count. Idempotent per table version."""
    commit_metadata = {"taken_from_version": table.version}
    if quarantine.has_noted(commit_metadata):
        return 0
    return quarantine.append(table.read().filter(condition), notes=commit_metadata).rows


def review_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the reviews table, keeping the latest version of each review.

    Rows without an id are quarantined in ``reviews_without_id``. Returns each review with its
    original row count (``copies``) and earliest ingestion time.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = warehouse.table("hotel_reviews")
    quarantined_count = _quarantine_rows(
        reviews, isnull("review_id"), warehouse.table("reviews_without_id")
    )
    deduplicated = _deduplicate_reviews(reviews.read().filter(isnotnull("review_id")))
    audit_columns = ["copies", "first_ingested_at"]
    written = reviews.replace(deduplicated, trace=audit_columns)
    warehouse.report("review_dedup", kept=written.rows, set_aside=quarantined_count)
    output_columns = (
        "hotel_id",
        "rating",
        "created_date",
        "text",
        "sentiment_score",
        "ingested_at",
    )
    return written.frame.select("review_id", *output_columns, *audit_columns)


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest row for each review.

    Most reviews have one row, so finding the duplicate ids first avoids shuffling most of the text.
    """
    duplicate_ids = stage(reviews.groupBy("review_id").count().filter(col("count") > 1))
    duplicate_rows, unique_rows = split_by_keys(
        reviews, duplicate_ids.frame, "review_id", duplicate_ids.rows
    )
    latest = greatest_per_key(
        duplicate_rows,
        ["review_id"],
        _REVIEW_PRECEDENCE_COLUMNS,
        copies=count("*"),
        first_ingested_at=F.min("ingested_at"),
    )
    audit_defaults = {"copies": lit(1), "first_ingested_at": col("ingested_at")}
    return latest.unionByName(unique_rows.withColumns(audit_defaults))


def photo_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the photos table, keeping the latest record per hotel and photo.

    Rows without a photo id are quarantined in ``photos_without_id``. Returns each record with its
    original row count (``copies``) and earliest fetch time.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    photos = warehouse.table("hotel_photos")
    quarantined_count = _quarantine_rows(
        photos, isnull("photo_id"), warehouse.table("photos_without_id")
    )
    valid_photos = photos.read().filter(isnotnull("photo_id"))
    keys = ["hotel_id", "photo_id"]
    order = [
        desc("fetched_at"),
        "result_rank",
        "query_used",
        desc("likes"),
        desc("url_regular"),
    ]
    latest = top_per_group(
        valid_photos, keys, [*order, struct(*valid_photos.columns)], 1
    )
    audit_stats = valid_photos.groupBy(*keys).agg(
        count("*").alias("copies"), F.min("fetched_at").alias("first_fetched_at")
    )
    audit_columns = ["copies", "first_fetched_at"]
    deduplicated = latest.join(audit_stats, keys).select(
        *valid_photos.columns, *audit_columns
    )
    written = photos.replace(deduplicated, trace=audit_columns)
    warehouse.report("photo_dedup", kept=written.rows, set_aside=quarantined_count)
    output_columns = ("query_used", "result_rank", "url_regular", "likes", "fetched_at")
    return written.frame.select(*keys, *output_columns, *audit_columns)


def orphan_hotel_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("hotel_reviews", "hotel_photos", "prior_metrics"),
) -> DataFrame:
    """Find rows whose hotel is missing from ``hotels_core`` and that never reach the mart.

    Returns one row per table and hotel id (including null), with its row count and share of the
    table. ``tables`` can name any tables with a ``hotel_id`` column; missing tables are skipped.
    """
    warehouse = Warehouse(spark, data_dir)
    references = [
        table.read().select(lit(name).alias("table_name"), "hotel_id")
        for name in tables
        if (table := warehouse.table(name)).exists()
    ]
    by_hotel = reduce(DataFrame.unionByName, references).groupBy(
        "table_name", "hotel_id"
    )
    counts = stage(by_hotel.agg(count("*").alias("row_count"))).frame
    table_counts = counts.groupBy("table_name").agg(
        F.sum("row_count").alias("table_rows")
    )
    known_ids = warehouse.read("hotels_core").select("hotel_id").distinct()
    unmatched = counts.join(known_ids, "hotel_id", "left_anti")
    orphans = lookup_join(unmatched, table_counts, "table_name", "inner")
    share = col("row_count") / col("table_rows")
    return orphans.select(
        "table_name", "hotel_id", "row_count", share.alias("share_of_table")
    )
