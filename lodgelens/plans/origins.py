"""Traveller origin statistics, inferred from each review's declared language."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    year,
)

from lodgelens.functions.language import (
    country_label,
    declared_route,
    primary_code,
    usable_code,
)
from lodgelens.functions.measures import safe_divide, share_of_group, sums
from lodgelens.operators.hotels import with_city
from lodgelens.operators.origins import count_reviews_by_country, with_country_label
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import Warehouse


def country_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``hotel_country_stats``, the review counts per hotel and traveller origin.

    Only language codes of up to four letters are counted; regional codes like 'en-US' are excluded.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = count_reviews_by_country(warehouse.read("hotel_reviews"))
    write_result = warehouse.table("hotel_country_stats").replace(counts)
    warehouse.report("country_stats", hotel_country_stats=write_result.rows)
    return write_result.frame


def country_stats_regional(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``hotel_country_stats_regional``, which also counts regional codes like 'en-US'.

    ``recovered_count`` is the number of reviews in each group that ``country_stats`` excludes.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = (
        with_country_label(warehouse.read("hotel_reviews"), primary_code("language"))
        .groupBy("hotel_id", "country_label")
        .agg(
            count("*").alias("review_count"),
            count_if(col("language").rlike("[-_]")).alias("recovered_count"),
        )
    )
    return warehouse.table("hotel_country_stats_regional").replace(counts).frame


def language_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traveller origin and scorer that each declared language value maps to."""
    return (
        read_table(spark, data_dir, "hotel_reviews")
        .groupBy("language")
        .agg(count("*").alias("review_count"), count("text").alias("with_text"))
        .withColumn("lang_code", usable_code("language"))
        .withColumn("country_label", country_label("lang_code"))
        .withColumn("scorer", coalesce(declared_route("language"), lit("detect")))
    )


def origin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review share and average rating per hotel and origin, and flag the top origin."""
    reviews = read_table(spark, data_dir, "hotel_reviews").filter(isnotnull("hotel_id"))
    rank_window = Window.partitionBy("hotel_id").orderBy(
        desc("review_count"), "country_label"
    )
    return count_reviews_by_country(
        reviews, avg("rating").alias("average_rating")
    ).select(
        "hotel_id",
        "country_label",
        "review_count",
        share_of_group("review_count", "hotel_id"),
        "average_rating",
        (row_number().over(rank_window) == 1).alias("is_top"),
    )


def city_origin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per city, year and traveller origin, with year-over-year growth."""
    reviews = read_table(spark, data_dir, "hotel_reviews").filter(
        isnotnull("created_date")
    )
    counts_by_hotel = (
        with_country_label(reviews)
        .groupBy("hotel_id", year("created_date").alias("review_year"), "country_label")
        .agg(count("*").alias("review_count"))
    )
    year_window = Window.partitionBy("city", "country_label").orderBy("review_year")
    previous_year_window = year_window.rangeBetween(-1, -1)
    previous_count = coalesce(F.sum("review_count").over(previous_year_window), lit(0))
    return (
        with_city(counts_by_hotel, read_table(spark, data_dir, "hotels_core"))
        .groupBy("city", "review_year", "country_label")
        .agg(*sums("review_count"))
        .select("*", share_of_group("review_count", "city", "review_year"))
        .withColumn("previous_count", previous_count)
        .withColumn("growth", safe_divide("review_count", "previous_count") - 1)
    )
