"""Item-to-item hotel recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, struct

from lodgelens.functions.labels import is_rated_high
from lodgelens.functions.nulls import all_not_null
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import top_per_group
from lodgelens.operators.shared_fans import compute_hotel_similarity
from lodgelens.sources.tables import read_table

# Round similarities before ranking so that floating-point error doesn't break ties.
_SIMILARITY_DECIMALS = 9


def also_liked_hotels(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """For each hotel in ``hotels_core``, recommend other hotels that its fans also liked.

    A fan is a user who rated the hotel four or five stars at least once. Pairs need at least two
    shared fans and are ranked by cosine similarity of their fan sets, then shared fans, then id.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    likes = reviews.filter(is_rated_high() & all_not_null("user_id", "hotel_id"))
    hotel_ids = read_table(spark, data_dir, "hotels_core").select("hotel_id").distinct()
    pairs = compute_hotel_similarity(
        lookup_join(likes, hotel_ids, "hotel_id", "left_semi")
    )

    keys = ("hotel_id", "other_hotel_id")
    swapped = struct(*(col(key).alias(name) for key, name in zip(reversed(keys), keys)))
    directed = pairs.select(
        inline(array(struct(*keys), swapped)), "shared_fans", "similarity"
    )
    order_by = [
        F.round("similarity", _SIMILARITY_DECIMALS).desc(),
        desc("shared_fans"),
        keys[1],
    ]
    return top_per_group(directed, ["hotel_id"], order_by, top).select(
        "hotel_id", "position", "other_hotel_id", "shared_fans", "similarity"
    )
