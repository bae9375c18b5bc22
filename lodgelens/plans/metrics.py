"""Upsert, rebuild and reconcile the per-hotel metrics table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, when

from lodgelens import schemas
from lodgelens.operators.merge import count_actions, upsert
from lodgelens.operators.metrics import (
    compute_all_review_metrics,
    compute_rated_review_metrics,
)
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import WriteResult


def get_metrics_table(warehouse: Warehouse) -> Table:
    """Return the metrics table, initially backed by ``prior_metrics`` from an earlier load."""
    return warehouse.table("hotel_metrics", formerly="prior_metrics")


def read_metrics_with_full_schema(table: Table) -> DataFrame:
    """Read the table with all four measure columns, creating it empty if it does not exist."""
    if not table.exists():
        table.create(schemas.METRICS)
    return schemas.add_missing_columns(table.read(), schemas.METRICS)


def upsert_metrics(warehouse: Warehouse) -> WriteResult:
    """Upsert metrics computed from all stored reviews; the result includes an ``action`` column."""
    table = get_metrics_table(warehouse)
    target = read_metrics_with_full_schema(table)
    source = compute_all_review_metrics(warehouse.read("hotel_reviews"))
    action_counts = count_actions("updated", "inserted", "kept")
    return table.replace(
        upsert(target, source, "hotel_id"), trace=["action"], **action_counts
    )


def upsert_hotel_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the metrics table from all stored reviews, including unrated ones.

    Missing sentiment columns are added, and hotels without reviews keep their row. Returns the
    table with each row's ``action``: 'updated', 'inserted' or 'kept'.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    write_result = upsert_metrics(warehouse)
    warehouse.report("upsert_hotel_metrics", **write_result.figures)
    return write_result.frame


def hotel_metrics_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the metrics table from the reviews that have a rating.

    Computes the review count, mean rating, mean sentiment and positive ratio per hotel.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    metrics = compute_rated_review_metrics(warehouse.read("hotel_reviews"))
    write_result = get_metrics_table(warehouse).replace(metrics)
    warehouse.report("hotel_metrics_rebuild", hotels=write_result.rows)
    return write_result.frame


def metrics_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hotel's stored metrics against its reviews.

    The load counts reviews with an ID, the sentiment job counts all reviews, and the rebuild counts
    rated reviews. A stored count is flagged as a mismatch only if it equals none of the three.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = (
        get_metrics_table(warehouse)
        .read()
        .select(
            "hotel_id",
            col("review_count").alias("stored_count"),
            col("average_rating").alias("stored_rating"),
        )
    )
    count_cols = {"all_count": "*", "id_count": "review_id", "rated_count": "rating"}
    actual = (
        warehouse.read("hotel_reviews")
        .groupBy("hotel_id")
        .agg(
            *(count(column).alias(name) for name, column in count_cols.items()),
            avg("rating").alias("average_rating"),
        )
    )
    status = (
        when(isnull("stored_count"), "not_stored")
        .when(col("all_count") == 0, "no_reviews")
        .when(col("stored_count").isin(*map(col, count_cols)), "count_matches")
        .otherwise("count_differs")
    )
    return (
        stored.join(actual, "hotel_id", "full")
        .filter(isnotnull("hotel_id"))
        .fillna(0, list(count_cols))
        .withColumn("rating_change", col("average_rating") - col("stored_rating"))
        .withColumn("status", status)
    )
