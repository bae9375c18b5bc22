"""Ingest batches of sentiment scores from an external model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct, count_if, lit

from lodgelens.functions.labels import sentiment_label
from lodgelens.operators import joins
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.merge import update_matches
from lodgelens.operators.scores import winning_updates
from lodgelens.sources.tables import Table, read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import WriteResult, stage


def write_scores(reviews: Table, scores: DataFrame) -> tuple[WriteResult, DataFrame]:
    """Apply ``scores`` (one row per review id), rewriting only the affected partitions.

    Returns the write result, whose rows carry a ``matched`` flag, and the rows of the unaffected
    partitions.
    """
    columns = ["review_id", "sentiment_score"]
    scores, _, stats = stage(
        scores.select(columns), bytes=joins.estimate_broadcast_bytes(columns)
    )
    affected_partitions = reviews.touched_by(scores)
    source = joins.broadcast_if_within_limit(scores, stats["bytes"])
    write_result = reviews.replace(
        update_matches(affected_partitions.rows, source, "review_id"),
        affected_partitions,
        clustered=reviews.version > 0 and stats["bytes"] <= joins.MOST_BROADCAST_BYTES,
        trace=["matched"],
        reviews_matched=count_if("matched"),
    )
    return write_result, affected_partitions.others


def merge_review_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored reviews with their latest score from ``score_updates``, even if it is null.

    Updates for unknown reviews are not inserted; they are written to ``unmatched_score_updates``.
    Returns every review with a ``matched`` flag.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.table("hotel_reviews")
    updates = warehouse.read("score_updates")
    write_result, unaffected_rows = write_scores(table, winning_updates(updates))
    matched_ids = write_result.frame.filter("matched").select("review_id").distinct()
    unmatched_updates = lookup_join(updates, matched_ids, "review_id", "left_anti")
    unmatched_result = warehouse.table("unmatched_score_updates").replace(
        unmatched_updates
    )
    warehouse.report(
        "merge_review_scores",
        **write_result.figures,
        updates_unmatched=unmatched_result.rows
    )
    reviews = write_result.frame.unionByName(
        unaffected_rows.withColumn("matched", lit(False))
    )
    return reviews.select(
        "review_id", "hotel_id", "sentiment_score", "ingested_at", "matched"
    )


def score_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sentiment label transitions that merging ``score_updates`` would cause."""
    updates = winning_updates(read_table(spark, data_dir, "score_updates"))
    new_scores = updates.select("review_id", col("sentiment_score").alias("new_score"))
    return (
        lookup_join(
            read_table(spark, data_dir, "hotel_reviews"),
            new_scores,
            "review_id",
            "inner",
        )
        .groupBy(
            sentiment_label("sentiment_score", unscored="Unscored").alias("old_label"),
            sentiment_label("new_score", unscored="Unscored").alias("new_label"),
        )
        .agg(
            count("*").alias("review_count"),
            countDistinct("hotel_id").alias("hotel_count"),
            avg(F.abs(col("new_score") - col("sentiment_score"))).alias(
                "mean_abs_change"
            ),
        )
    )
