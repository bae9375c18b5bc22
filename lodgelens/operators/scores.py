"""Score updates from an external model for stored reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from lodgelens.operators.ranking import greatest_per_key

# When a review has multiple updates, the greatest values in these columns take precedence.
_PRECEDENCE_COLUMNS = ("scored_at", "sentiment_score")


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per review. A null score is a valid update that clears the score."""
    return greatest_per_key(
        updates.filter(isnotnull("review_id")), ["review_id"], by=_PRECEDENCE_COLUMNS
    )
