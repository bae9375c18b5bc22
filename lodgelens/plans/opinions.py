"""Review analytics: rating-sentiment agreement, most helpful reviews and bias-adjusted ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from lodgelens.functions.labels import (
    has_valid_rating,
    is_negative,
    is_positive,
    is_rated_high,
    is_rated_low,
    sentiment_label,
)
from lodgelens.functions.language import language_group
from lodgelens.functions.measures import share_of_group
from lodgelens.functions.nulls import all_not_null
from lodgelens.operators.joins import broadcast_if_small, lookup_join
from lodgelens.operators.offsets import fit_adjusted_ratings
from lodgelens.operators.ranking import greatest_per_key, top_per_group
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import UnfinishedJob, Warehouse


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate star ratings and sentiment labels per language group to show disagreement."""
    return (
        read_table(spark, data_dir, "hotel_reviews")
        .groupBy(
            language_group("language").alias("language_group"),
            "rating",
            sentiment_label(unscored="Unscored").alias("sentiment_label"),
        )
        .agg(count("*").alias("review_count"))
        .select("*", share_of_group("review_count", "language_group", "rating"))
    )


def hotel_rating_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating-sentiment correlation per hotel and count contradictory reviews."""
    reviews = read_table(spark, data_dir, "hotel_reviews")
    valid_reviews = reviews.filter(all_not_null("hotel_id", "sentiment_score")).filter(
        has_valid_rating()
    )
    rating = col("rating")
    score = col("sentiment_score")
    # In ANSI mode, Spark's corr fails on zero variance, which includes single-review groups.
    has_variance = (F.min(rating) < F.max(rating)) & (F.min(score) < F.max(score))
    correlation = try_divide(
        covar_pop(rating, score), stddev_pop(rating) * stddev_pop(score)
    )
    contradiction_count = col("high_but_negative") + col("low_but_positive")
    return (
        valid_reviews.groupBy("hotel_id")
        .agg(
            count("*").alias("review_count"),
            when(has_variance, correlation).alias("correlation"),
            count_if(is_rated_high() & is_negative()).alias("high_but_negative"),
            count_if(is_rated_low() & is_positive()).alias("low_but_positive"),
        )
        .withColumn("contradiction_share", contradiction_count / col("review_count"))
    )


def helpful_reviews(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Select each hotel's most helpful positive and negative reviews for display.

    Reviews are ranked without the text column, which is joined back for the top rows only.
    """
    group_cols = ["hotel_id", "sentiment_label"]
    candidates = (
        read_table(spark, data_dir, "hotel_reviews")
        .filter(all_not_null("hotel_id", "review_id"))
        .filter(
            (is_positive() | is_negative()) & col("text").rlike(r"\P{IsWhite_Space}")
        )
        .withColumn("sentiment_label", sentiment_label())
        .withColumn("votes", coalesce("helpful_votes", lit(0)))
        .select(*group_cols, "review_id", "votes", "created_date", "text")
    )
    ranking_df = candidates.drop("text")
    deduplicated = greatest_per_key(
        ranking_df, [*group_cols, "review_id"], by=["votes", "created_date"]
    )
    order_by = [desc("votes"), desc("created_date"), "review_id"]
    top_reviews = broadcast_if_small(
        top_per_group(deduplicated, group_cols, order_by, top)
    )
    return (
        lookup_join(
            candidates, top_reviews, ranking_df.columns, "inner", match_nulls=True
        )
        .groupBy(*group_cols, "position", "review_id", "votes", "created_date")
        .agg(F.min("text").alias("text"))
    )


def reviewer_adjusted_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 5.0,
    tolerance: float = 0.0005,
    most_steps: int = 200,
) -> DataFrame:
    """Compute hotel ratings adjusted for reviewer bias and small sample sizes.

    Hotel and reviewer estimates are shrunk towards the global mean, as if each had ``penalty``
    additional average reviews. The job reports whether the fit converged within the relative
    ``tolerance``, and fails if it has not after ``most_steps`` iterations.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = warehouse.read("hotel_reviews").filter(
        all_not_null("hotel_id", "user_id")
    )
    fit = fit_adjusted_ratings(
        reviews.filter(has_valid_rating()), penalty, tolerance, most_steps
    )
    warehouse.report(
        "reviewer_adjusted_ratings",
        converged=fit.converged,
        steps=fit.steps,
        error_bound=fit.error_bound,
    )
    if not fit.converged:
        raise UnfinishedJob(
            f"after {fit.steps} steps, ratings may be off by {fit.error_bound:.2g}"
        )
    return fit.ratings
