"""Per-hotel review metrics, in three variants because the jobs count reviews differently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull

from lodgelens.functions.measures import (
    exact_rounded_mean,
    review_measure_columns,
    review_total_aggs,
)


def compute_load_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the metrics stored with each hotel: count of non-null review ids and mean rating."""
    return (
        reviews.filter(isnotnull("hotel_id"))
        .groupBy("hotel_id")
        .agg(
            count("review_id").alias("review_count"),
            exact_rounded_mean("rating").alias("average_rating"),
        )
    )


def compute_all_review_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the four hotel metrics over all reviews. A null ``hotel_id`` forms its own group."""
    return (
        reviews.groupBy("hotel_id")
        .agg(*review_total_aggs())
        .select("hotel_id", *review_measure_columns())
    )


def compute_rated_review_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the four hotel metrics over reviews with a non-null rating."""
    return compute_all_review_metrics(reviews.filter(isnotnull("rating")))
