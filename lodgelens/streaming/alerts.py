"""Alerts for hotels that receive negative reviews in close succession."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, datediff, lag, lit, when

from lodgelens.functions.labels import is_negative
from lodgelens.functions.nulls import all_not_null
from lodgelens.operators.joins import lookup_join, prefilter
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage
from lodgelens.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamSource, Pace

NEGATIVE_REVIEWS_SCHEMA = (
    "hotel_id string, created_date date, review_id string, sentiment_score double"
)
NEGATIVE_RUNS_SCHEMA = """
    hotel_id string, first_date date, last_date date, review_count bigint, worst_score double
"""
_DAY_KEY = ["hotel_id", "created_date"]
_RUN_KEY = ["hotel_id", "first_date"]


def stream_negative_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    longest_gap_days: int = 7,
    min_reviews: int = 3,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``negative_runs``, with one alert per run of negative reviews for a hotel.

    A run is a session of reviews with gaps of at most ``longest_gap_days``. A late review can
    extend a run or merge two, so negative reviews are stored, without their text, in
    ``negative_reviews``. Only the runs affected by a batch are recomputed. A review that was
    once negative stays in its run, even if it is later edited or rescored.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    columns = [*_DAY_KEY, "review_id", "sentiment_score"]

    def filter_negative_reviews(reviews_df: DataFrame) -> DataFrame:
        return reviews_df.filter(is_negative() & all_not_null(*columns)).select(
            *columns
        )

    source = StreamSource(
        warehouse, "stream_negative_runs", "hotel_reviews", filter_negative_reviews
    )
    history_table = source.open_sink(
        "negative_reviews", NEGATIVE_REVIEWS_SCHEMA, "hotel_id"
    )
    alerts_table = source.open_sink("negative_runs", NEGATIVE_RUNS_SCHEMA, "hotel_id")

    def process_batch(batch: MicroBatch) -> None:
        # Appending a replayed batch is safe because runs count distinct reviews.
        new_df, new_count, _ = history_table.append(batch.arrivals())
        if not new_count:
            return
        history_df = prefilter(
            history_table.touched_by(new_df).rows, new_df, "hotel_id", new_count
        )
        run_days_df = stage(
            _get_affected_run_days(history_df, new_df, longest_gap_days)
        ).frame
        runs_df = _aggregate_runs(history_df, run_days_df).filter(
            col("review_count") >= min_reviews
        )
        # A recomputed run supersedes any existing alert that starts on one of its days.
        selection = alerts_table.touched_by(new_df)
        unchanged_df = selection.rows.join(
            run_days_df.select(*_DAY_KEY).toDF(*_RUN_KEY), _RUN_KEY, "left_anti"
        )
        alerts_table.replace(unchanged_df.unionByName(runs_df), selection)

    source.run(process_batch, pace)
    return alerts_table.read()


def _get_affected_run_days(
    history_df: DataFrame, new_df: DataFrame, longest_gap_days: int
) -> DataFrame:
    """Return the days of all runs that contain a new review, each with its run's ``first_date``.

    The window functions process one row per hotel and day, regardless of review volume.
    """
    history_days_df = history_df.select(*_DAY_KEY, lit(False).alias("arrived"))
    flagged_days_df = history_days_df.union(new_df.select(*_DAY_KEY, lit(True)))
    date_window = Window.partitionBy("hotel_id").orderBy("created_date")
    gap_days = datediff("created_date", lag("created_date").over(date_window))
    run_start = when(
        gap_days.isNull() | (gap_days > longest_gap_days), col("created_date")
    )
    return (
        flagged_days_df.groupBy(*_DAY_KEY)
        .agg(F.max("arrived").alias("arrived"))
        .withColumn("start", run_start)
        .withColumn("first_date", F.max("start").over(date_window))
        .withColumn("touched", F.max("arrived").over(Window.partitionBy(*_RUN_KEY)))
        .filter("touched")
        .select(*_DAY_KEY, "first_date")
    )


def _aggregate_runs(reviews_df: DataFrame, run_days_df: DataFrame) -> DataFrame:
    grouped_by_run = lookup_join(reviews_df, run_days_df, _DAY_KEY, "inner").groupBy(
        *_RUN_KEY
    )
    return grouped_by_run.agg(
        F.max("created_date").alias("last_date"),
        countDistinct("review_id").alias("review_count"),
        F.min("sentiment_score").alias("worst_score"),
    )
