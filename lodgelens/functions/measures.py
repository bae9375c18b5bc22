"""Aggregate expressions over review rows."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, pmod, try_divide

from lodgelens.functions.labels import is_positive

RATING_TOTAL_COLUMNS = ("rating_sum", "rating_count")
REVIEW_TOTAL_COLUMNS = (
    "review_count",
    *RATING_TOTAL_COLUMNS,
    "score_sum",
    "score_count",
    "positive_count",
)


def rating_total_aggs() -> list[Column]:
    """Sum and count ratings. The sum is a double, as unvalidated ratings could overflow bigint."""
    return [
        F.sum(col("rating").cast("double")).alias("rating_sum"),
        F.count("rating").alias("rating_count"),
    ]


def review_total_aggs() -> list[Column]:
    """Return the sums and counts for the four review measures. Unlike means, they are additive."""
    return [
        F.count("*").alias("review_count"),
        *rating_total_aggs(),
        F.sum("sentiment_score").alias("score_sum"),
        F.count("sentiment_score").alias("score_count"),
        count_if(is_positive()).alias("positive_count"),
    ]


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in columns]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return try_divide(col(numerator).cast("double"), denominator)


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return each row's ``share`` of its group total. Meant for small groups of aggregated rows."""
    return (
        col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
    ).alias("share")


def average_rating() -> Column:
    """Compute the mean rating from the output of ``rating_total_aggs``."""
    return safe_divide("rating_sum", "rating_count").alias("average_rating")


def review_measure_columns() -> list[Column]:
    """Derive the measures from ``review_total_aggs``. Unscored reviews count as not positive."""
    return [
        col("review_count"),
        average_rating(),
        safe_divide("score_sum", "score_count").alias("average_sentiment"),
        safe_divide("positive_count", "review_count").alias("positive_ratio"),
    ]


def exact_rounded_mean(column: str) -> Column:
    """Compute the exact mean of an integer column, rounded half-even to two decimal places.

    Uses integer arithmetic, since floating-point error can push a tie in either direction.
    """
    scaled_sum = F.sum(col(column).cast("decimal(20,0)")) * 100
    count = nullif(F.count(column), lit(0))
    remainder = pmod(scaled_sum, count)
    quotient = ((scaled_sum - remainder) / count).cast("decimal(24,0)")
    round_up = remainder * 2 + pmod(quotient, lit(2)) > count
    return ((quotient + round_up.cast("int")) / 100).cast("double")
