"""Reports on the stored photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from lodgelens.operators.hotels import get_hotel_cities
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import with_running_weight
from lodgelens.sources.tables import read_table


def hotel_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hotel's distinct images in display order: non-fallback first, then by rank."""
    images = (
        read_table(spark, data_dir, "hotel_photos")
        .filter(isnotnull("url_regular"))
        .groupBy("hotel_id", "url_regular")
        .agg(
            bool_and("is_fallback").alias("is_fallback"),
            F.min("result_rank").alias("best_rank"),
            F.max(coalesce("likes", lit(0))).alias("likes"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    sort_keys = ["is_fallback", "best_rank", desc("likes"), "url_regular"]
    ranked = with_running_weight(images, ["hotel_id"], sort_keys, lit(1))
    hotels = read_table(spark, data_dir, "hotels_core")
    hotel_names = hotels.groupBy("hotel_id").agg(F.min("name").alias("hotel_name"))
    position = (col("weight_before") + 1).cast("int").alias("position")
    joined = lookup_join(ranked, hotel_names, "hotel_id", "inner")
    return joined.select(
        "hotel_id", position, "hotel_name", *images.drop("hotel_id").columns
    )


def photo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hotels per city with a hotel-specific photo, only fallbacks, or no photos."""
    cities = get_hotel_cities(read_table(spark, data_dir, "hotels_core"))
    photos = read_table(spark, data_dir, "hotel_photos").filter(
        isnotnull("url_regular")
    )
    fallback_flags = photos.groupBy("hotel_id").agg(
        bool_and("is_fallback").alias("all_fallbacks")
    )
    coverage = (
        cities.join(fallback_flags, "hotel_id", "left")
        .groupBy("city")
        .agg(
            count("*").alias("hotel_count"),
            count_if(~col("all_fallbacks")).alias("with_own_photo"),
            count_if("all_fallbacks").alias("fallback_only"),
            count_if(isnull("all_fallbacks")).alias("without_photo"),
        )
    )
    image_counts = (
        lookup_join(photos, cities, "hotel_id", "inner")
        .groupBy("city")
        .agg(countDistinct("url_regular").alias("distinct_images"))
    )
    return lookup_join(coverage, image_counts, "city", match_nulls=True).fillna(
        0, "distinct_images"
    )


def photo_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photographers to credit, with their latest name and photo, hotel and like counts."""
    photographer_key = "photographer_username"
    photos = read_table(spark, data_dir, "hotel_photos").filter(isnotnull("photo_id"))
    name_by_recency = struct(
        (-unix_micros("fetched_at")).alias("age"), "photographer_name"
    )
    photographer_stats = (
        photos.groupBy(photographer_key, "photo_id")
        .agg(
            F.max(coalesce("likes", lit(0))).alias("likes"),
            F.min(when(isnotnull("photographer_name"), name_by_recency)).alias(
                "naming"
            ),
        )
        .groupBy(photographer_key)
        .agg(
            F.min("naming")["photographer_name"].alias("photographer_name"),
            count("*").alias("photo_count"),
            F.sum("likes").alias("total_likes"),
        )
    )
    hotel_counts = photos.groupBy(photographer_key).agg(
        countDistinct("hotel_id").alias("hotel_count")
    )
    return lookup_join(
        photographer_stats, hotel_counts, photographer_key, "inner", match_nulls=True
    ).select(
        photographer_key,
        "photographer_name",
        "photo_count",
        "hotel_count",
        "total_likes",
    )
