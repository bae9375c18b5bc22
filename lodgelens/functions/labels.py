"""Rating bands and sentiment labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

# Scores whose absolute value does not exceed this threshold are neutral.
SENTIMENT_THRESHOLD = 0.3

# Minimum mean rating for each star band. Lower or null ratings get one star.
STAR_BANDS = {4.5: "★★★★★", 4.0: "★★★★", 3.0: "★★★", 2.0: "★★"}
LOWEST_BAND = "★"


def is_positive(score: str = "sentiment_score") -> Column:
    return col(score) > SENTIMENT_THRESHOLD


def is_negative(score: str = "sentiment_score") -> Column:
    return col(score) < -SENTIMENT_THRESHOLD


def has_valid_rating() -> Column:
    """Check whether a review's rating is between one and five stars, inclusive."""
    return col("rating").between(1, 5)


def is_rated_high() -> Column:
    return col("rating").isin(4, 5)


def is_rated_low() -> Column:
    return col("rating").isin(1, 2)


def sentiment_label(
    score: str = "sentiment_score", unscored: str = "Neutral"
) -> Column:
    """Label a score 'Positive', 'Negative' or 'Neutral'; null scores get the ``unscored`` label."""
    return (
        when(isnull(score), unscored)
        .when(is_positive(score), "Positive")
        .when(is_negative(score), "Negative")
        .otherwise("Neutral")
    )


def rating_stars(rating: str) -> Column:
    """Map a mean rating to its star band."""
    bands = (
        when(col(rating) >= min_rating, stars)
        for min_rating, stars in STAR_BANDS.items()
    )
    return coalesce(*bands, lit(LOWEST_BAND))
