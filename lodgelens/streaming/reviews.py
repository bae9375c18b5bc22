"""Streaming jobs that ingest and score individual reviews."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from lodgelens import schemas
from lodgelens.clock import DEFAULT_RUN_AT
from lodgelens.functions.cells import as_id
from lodgelens.functions.labels import sentiment_label
from lodgelens.operators.ingest import deduplicate_keep_last, parse_reviews
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.scores import winning_updates
from lodgelens.operators.sentiment.routing import ReviewScorer, is_scorable
from lodgelens.plans.score_feed import write_scores
from lodgelens.sources.sheets import source_file_path, read_parquet_sheet
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage
from lodgelens.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamSource, Pace
from lodgelens.streaming.sinks import upsert_batch, filter_by_batch_keys

REVIEW_SCORES_SCHEMA = """
    review_id string, hotel_id string, ingested_at timestamp,
    route string, sentiment_score double, sentiment_label string
"""


def stream_review_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "current_reviews",
    run_at: datetime = DEFAULT_RUN_AT,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming review sheets into a table with one row per review.

    Headers are matched and validated as in ``load_reviews``. The row with the highest ``row_no``
    is kept, regardless of arrival order. Rows without an ID are deduplicated and quarantined in
    ``streamed_reviews_without_id``. If this stream is the warehouse's only source of reviews,
    ``table`` can be set to ``hotel_reviews``, which the other jobs read.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    # A stream has a fixed schema but headers vary by file, so batches contain only file paths.
    source = StreamSource(
        warehouse,
        "stream_review_load",
        "raw_reviews",
        lambda df: df.select(source_file_path()),
    )
    reviews_table = warehouse.own_table(table, range_key="review_id")
    if not reviews_table.exists():
        reviews_table.create(
            StructType([schemas.REVIEW_SHEET["row_no"], *schemas.REVIEWS])
        )
    quarantine_table = source.open_sink(
        "streamed_reviews_without_id", schemas.REVIEW_SHEET.toDDL()
    )

    def process_batch(batch: MicroBatch) -> None:
        file_paths = [row.file for row in batch.added.distinct().collect()]
        if not file_paths:
            return
        raw_df = read_parquet_sheet(spark, file_paths, schemas.REVIEW_SHEET)
        staged_rejects = stage(raw_df.filter(as_id("id").isNull()))
        upsert_batch(
            quarantine_table, staged_rejects, ["row_no"], lambda df: df.distinct()
        )
        staged_reviews = stage(
            parse_reviews(raw_df, run_at).filter(isnotnull("review_id"))
        )
        upsert_batch(
            reviews_table,
            staged_reviews,
            ["review_id"],
            lambda df: deduplicate_keep_last(df, "review_id"),
        )

    source.run(process_batch, pace)
    return reviews_table.read()


def stream_review_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score reviews as they arrive and append each to ``review_scores`` exactly once."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    null_score = lit(None).cast("double").alias("sentiment_score")

    def select_scorable_reviews(reviews_df: DataFrame) -> DataFrame:
        scorable_df = reviews_df.filter(is_scorable())
        return scorable_df.select(
            "review_id", "hotel_id", "ingested_at", "language", "text", null_score
        )

    source = StreamSource(
        warehouse, "stream_review_scores", "hotel_reviews", select_scorable_reviews
    )
    scores_table = source.open_sink("review_scores", REVIEW_SCORES_SCHEMA)
    scorer = ReviewScorer(warehouse.read("english_lexicon"))

    def process_batch(batch: MicroBatch) -> None:
        commit_metadata = {"batch": batch.number}
        if not scores_table.has_noted(commit_metadata):
            new_df = (
                repartition_small_scan(batch.added)
                if batch.removed is None
                else batch.arrivals()
            )
            scored_df = scorer.rescore(new_df).withColumn(
                "sentiment_label", sentiment_label()
            )
            scores_table.append(scored_df, notes=commit_metadata)

    source.run(process_batch, pace)
    return scores_table.read()


def stream_score_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge incoming external scores into the stored reviews, ignoring stale updates.

    ``applied_scores`` tracks the current update for each review. Returns every review with its
    score and, if the score came from the external feed, its ``scored_at``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews_table = warehouse.table("hotel_reviews")
    source = StreamSource(warehouse, "stream_score_merge", "score_updates")
    applied_table = source.open_sink(
        "applied_scores", schemas.SCORE_UPDATES.toDDL(), "review_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        staged_updates = stage(winning_updates(batch.arrivals()))
        upsert_batch(applied_table, staged_updates, ["review_id"], winning_updates)
        if staged_updates.rows:
            latest_df = filter_by_batch_keys(
                applied_table.touched_by(staged_updates.frame).rows,
                staged_updates,
                "review_id",
            )
            write_scores(reviews_table, latest_df)

    source.run(process_batch, pace)
    scores_df = reviews_table.read().select("review_id", "hotel_id", "sentiment_score")
    return lookup_join(
        scores_df, applied_table.read().select("review_id", "scored_at"), "review_id"
    )
