"""Item-item hotel similarity from shared likes, avoiding pair explosion from very active users.

Two hotels with two users in common still share one after each excludes its most active user.
Candidate pairs are therefore generated only from the remaining users, and an account that likes
every hotel generates none. Of the two excluded users, only the less active one can like both
hotels, which is checked with a single lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lodgelens.operators.joins import lookup_join
from lodgelens.staging import stage

_HOTELS_PER_BLOCK = 256


def compute_hotel_similarity(likes: DataFrame) -> DataFrame:
    """Compute cosine ``similarity`` for each unique hotel pair with at least two ``shared_fans``.

    ``likes`` must have non-null ``user_id`` and ``hotel_id`` columns and may contain duplicates.
    """
    likes = stage(likes.select("user_id", "hotel_id").distinct()).frame
    user_counts = likes.groupBy("user_id").agg(count("*").alias("liked"))
    likes_with_counts = stage(lookup_join(likes, user_counts, "user_id", "inner")).frame
    hotel_stats = stage(
        likes_with_counts.groupBy("hotel_id").agg(
            count("*").alias("fans"), F.max(struct("liked", "user_id")).alias("busiest")
        )
    ).frame
    candidate_likes = lookup_join(
        likes_with_counts.filter(col("liked") > 1), hotel_stats, "hotel_id", "inner"
    )
    pairs = _count_pairs(
        candidate_likes.filter(col("user_id") != col("busiest.user_id"))
    )

    other_hotel_stats = hotel_stats.toDF(
        "other_hotel_id", "other_fans", "other_busiest"
    )
    lookup_hotel_id = when(
        col("busiest") <= col("other_busiest"), col("other_hotel_id")
    )
    join_keys = {
        "user_id": least("busiest", "other_busiest")["user_id"],
        "unchecked_id": lookup_hotel_id.otherwise(col("hotel_id")),
    }
    likes_lookup = likes.toDF("user_id", "unchecked_id").withColumn(
        "likes_both", lit(1)
    )
    shared_count = col("counted") + coalesce("likes_both", lit(0))
    return (
        pairs.join(hotel_stats, "hotel_id")
        .join(other_hotel_stats, "other_hotel_id")
        .withColumns(join_keys)
        .join(likes_lookup, list(join_keys), "left")
        .filter(shared_count > 1)
        .select(
            "hotel_id",
            "other_hotel_id",
            shared_count.alias("shared_fans"),
            (shared_count / sqrt(col("fans") * col("other_fans"))).alias("similarity"),
        )
    )


def _count_pairs(likes: DataFrame) -> DataFrame:
    """Count users per hotel pair. A blocked self-join spreads each user's pairs across tasks."""
    num_blocks = ceil(col("liked") / _HOTELS_PER_BLOCK)
    left = likes.select(
        "user_id",
        "hotel_id",
        pmod(xxhash64("hotel_id"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    right = left.toDF("user_id", "other_hotel_id", "other_block", "block")
    return (
        left.join(right, ["user_id", "block", "other_block"])
        .filter(col("hotel_id") < col("other_hotel_id"))
        .groupBy("hotel_id", "other_hotel_id")
        .agg(count("*").alias("counted"))
    )
