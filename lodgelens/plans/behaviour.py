"""Time-series reports on review activity.

Reviews are pre-aggregated by day, month or year before window functions are applied. Window
partition size is therefore bounded by the date range, not by the reviews per hotel or reviewer.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    countDistinct,
    isnotnull,
    lit,
    trunc,
    try_divide,
    unix_date,
    year,
)

from lodgelens.functions import measures
from lodgelens.functions.dates import month_number
from lodgelens.functions.nulls import all_not_null
from lodgelens.sources.tables import read_table

BURST_DAYS, BASELINE_DAYS = 3, 90


def _total(column: str, frame: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(frame), lit(0))


def _review_month() -> Column:
    return trunc("created_date", "month").alias("review_month")


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume, rating and sentiment by month."""
    reviews = read_table(spark, data_dir, "hotel_reviews").filter(
        isnotnull("created_date")
    )
    monthly_totals = reviews.groupBy(_review_month()).agg(
        countDistinct("hotel_id").alias("hotel_count"),
        countDistinct("user_id").alias("reviewer_count"),
        *measures.review_total_aggs(),
    )
    window = Window.orderBy(month_number("review_month"))
    review_count, *means = measures.review_measure_columns()
    return monthly_totals.select(
        "review_month",
        review_count,
        "hotel_count",
        "reviewer_count",
        *means,
        _total("review_count", window.rangeBetween(-12, -12)).alias("year_ago_count"),
        _total("review_count", window).alias("cumulative_count"),
    )


def hotel_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's trailing 12-month rating with that of the preceding 12 months."""
    reviews = read_table(spark, data_dir, "hotel_reviews")
    rated = reviews.filter(all_not_null("hotel_id", "created_date", "rating"))
    monthly_totals = rated.groupBy("hotel_id", _review_month()).agg(
        *measures.rating_total_aggs()
    )
    window = Window.partitionBy("hotel_id").orderBy("month_number")

    def build_rolling_columns(prefix: str, start: int, end: int) -> list[Column]:
        frame = window.rangeBetween(start, end)
        count = _total("rating_count", frame)
        rating = try_divide(F.sum("rating_sum").over(frame), count)
        return [count.alias(f"{prefix}_count"), rating.alias(f"{prefix}_rating")]

    return monthly_totals.withColumn(
        "month_number", month_number("review_month")
    ).select(
        "hotel_id",
        "review_month",
        *build_rolling_columns("month", 0, 0),
        *build_rolling_columns("trailing", -11, 0),
        *build_rolling_columns("earlier", -23, -12),
    )


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention and average rating per reviewer cohort (year of first review)."""
    reviews = read_table(spark, data_dir, "hotel_reviews")
    cohorts = (
        reviews.filter(all_not_null("user_id", "created_date"))
        .groupBy("user_id", year("created_date").alias("review_year"))
        .agg(F.count("*").alias("review_count"), *measures.rating_total_aggs())
        .withColumn(
            "cohort_year", F.min("review_year").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_year", "review_year")
        .agg(
            F.count("*").alias("reviewer_count"),
            *measures.sums("review_count", *measures.RATING_TOTAL_COLUMNS),
        )
    )
    cohort_size = F.max("reviewer_count").over(Window.partitionBy("cohort_year"))
    return cohorts.select(
        "cohort_year",
        "review_year",
        "reviewer_count",
        "review_count",
        measures.average_rating(),
        (col("reviewer_count") / cohort_size).alias("retention"),
    )


def review_bursts(
    spark: SparkSession, data_dir: str, *, min_reviews: int = 6, min_rise: int = 5
) -> DataFrame:
    """Flag days when a hotel's review volume spikes, which may indicate a review campaign.

    A burst is at least ``min_reviews`` reviews in three days, with a daily rate at least
    ``min_rise`` times that of the preceding 90 days.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    daily_counts = (
        reviews.filter(all_not_null("hotel_id", "review_id", "created_date"))
        .groupBy("hotel_id", col("created_date").alias("burst_date"))
        .agg(countDistinct("review_id").alias("reviews"))
        .withColumn("day", unix_date("burst_date"))
    )
    window = Window.partitionBy("hotel_id").orderBy("day")
    recent_window = window.rangeBetween(1 - BURST_DAYS, 0)
    baseline_window = window.rangeBetween(1 - BURST_DAYS - BASELINE_DAYS, -BURST_DAYS)
    rolling_counts = daily_counts.select(
        "hotel_id",
        "burst_date",
        _total("reviews", recent_window).alias("recent_count"),
        _total("reviews", baseline_window).alias("baseline_count"),
    )
    scaled_recent_count = col("recent_count") * BASELINE_DAYS
    is_spike = scaled_recent_count >= col("baseline_count") * BURST_DAYS * min_rise
    return rolling_counts.filter((col("recent_count") >= min_reviews) & is_spike)
