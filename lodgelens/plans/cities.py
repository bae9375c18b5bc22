"""City-level reports and hotel rankings within each city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    month,
    percentile,
    try_divide,
    upper,
    when,
)

from lodgelens.functions import measures
from lodgelens.functions.language import country_label, usable_code
from lodgelens.functions.text import trim_to_null
from lodgelens.operators.cube import cube_distinct_counts, for_every_subset
from lodgelens.operators.hotels import with_city
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.mart import city_average_aggs, join_listing_metrics
from lodgelens.operators.metrics import compute_rated_review_metrics
from lodgelens.operators.ranking import top_per_group, value_distribution
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage


def _read_rated_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics for each hotel that has a city and rated reviews."""
    metrics = compute_rated_review_metrics(read_table(spark, data_dir, "hotel_reviews"))
    return with_city(metrics, read_table(spark, data_dir, "hotels_core"))


def compare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cities by hotel count, review count and the averages the mart uses for imputation.

    Those averages weight all hotels equally; ``weighted_rating`` weights all reviews equally.
    """
    metrics = compute_rated_review_metrics(read_table(spark, data_dir, "hotel_reviews"))
    listings = join_listing_metrics(read_table(spark, data_dir, "hotels_core"), metrics)
    total_reviews = F.sum("review_count")
    return listings.groupBy("city").agg(
        count("*").alias("hotel_count"),
        count("review_count").alias("rated_hotels"),
        coalesce(total_reviews, lit(0)).alias("review_count"),
        *city_average_aggs(),
        (F.sum(col("average_rating") * col("review_count")) / total_reviews).alias(
            "weighted_rating"
        ),
    )


def city_top_hotels(
    spark: SparkSession, data_dir: str, *, top: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Rank each city's top-rated hotels, among those with ``min_reviews`` or more rated reviews."""
    output_columns = ("hotel_id", "review_count", "average_rating", "average_sentiment")
    hotels = _read_rated_hotels(spark, data_dir).filter(
        col("review_count") >= min_reviews
    )
    eligible = stage(hotels.select("city", *output_columns)).frame
    city_counts = eligible.groupBy("city").agg(count("*").alias("competitors"))
    order = [desc("average_rating"), desc("review_count"), "hotel_id"]
    top_hotels = top_per_group(eligible, ["city"], order, top)
    return top_hotels.join(city_counts, "city").select(
        "city", "position", *output_columns, "competitors"
    )


def hotel_vs_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hotel within its city by rating and by its share of positive reviews.

    Ties share a rank. ``better_than`` is the share of the city's other hotels rated lower.
    """
    metric_columns = ["average_rating", "positive_ratio"]
    hotels = stage(
        _read_rated_hotels(spark, data_dir).select("hotel_id", "city", *metric_columns)
    ).frame
    unpivoted = hotels.unpivot("city", metric_columns, "measure", "value")
    distribution = value_distribution(unpivoted, ["city", "measure"], "value")
    rank = col("group_weight") - col("weight_before") - col("weight") + 1
    rating_ranks = distribution.filter(col("measure") == "average_rating").select(
        "city",
        col("value").alias("average_rating"),
        rank.alias("rating_rank"),
        try_divide("weight_before", col("group_weight") - 1).alias("better_than"),
    )
    positive_ranks = distribution.filter(col("measure") == "positive_ratio").select(
        "city", col("value").alias("positive_ratio"), rank.alias("positive_rank")
    )
    city_stats = hotels.groupBy("city").agg(
        count("*").alias("city_hotels"), avg("average_rating").alias("city_avg_rating")
    )
    enriched = lookup_join(hotels, city_stats, "city", "inner")
    ranked = lookup_join(enriched, rating_ranks, ["city", "average_rating"], "inner")
    ranked = lookup_join(ranked, positive_ranks, ["city", "positive_ratio"], "inner")
    return ranked.select(
        *enriched.columns, "rating_rank", "positive_rank", "better_than"
    )


def stay_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay volume, average rating and median review delay by city and month of stay."""
    stays = read_table(spark, data_dir, "hotel_reviews").filter(isnotnull("stay_date"))
    delay = datediff("created_date", "stay_date")
    # Compute the median from a histogram of delays in days, which stays small even for big cities.
    by_delay = (
        with_city(stays, read_table(spark, data_dir, "hotels_core"))
        .withColumns(
            {"stay_month": month("stay_date"), "delay": when(delay >= 0, delay)}
        )
        .groupBy("city", "stay_month", "delay")
        .agg(count("*").alias("stay_count"), *measures.rating_total_aggs())
    )
    by_month = by_delay.groupBy("city", "stay_month").agg(
        percentile("delay", 0.5, col("stay_count")).alias("median_delay_days"),
        *measures.sums("stay_count", *measures.RATING_TOTAL_COLUMNS),
    )
    return by_month.select(
        "city",
        "stay_month",
        "stay_count",
        measures.share_of_group("stay_count", "city"),
        measures.average_rating(),
        "median_delay_days",
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dashboard_totals``, a cube of review totals by city, origin and trip type.

    Rolled-up dimensions are null. The ``totalled`` grouping id distinguishes them from unknown
    values: it is a bitmask with 4 for city, 2 for origin and 1 for trip type.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = warehouse.read("hotel_reviews").withColumn(
        "lang_code", usable_code("language")
    )
    dimensions = {
        "city": col("city"),
        "country_label": country_label("lang_code"),
        "trip_type": upper(trim_to_null("trip_type")),
    }
    reviews = with_city(
        reviews, warehouse.read("hotels_core"), required=False
    ).withColumns(dimensions)
    base_totals = reviews.groupBy(*dimensions).agg(*measures.review_total_aggs())
    reviewer_counts = cube_distinct_counts(
        reviews, list(dimensions), "user_id", "reviewer_count"
    )
    review_count, *means = measures.review_measure_columns()
    totals = (
        for_every_subset(base_totals, list(dimensions))
        .withColumn("reviewer_count", lit(0))
        .unionByName(reviewer_counts, allowMissingColumns=True)
        .groupBy("totalled", *dimensions)
        .agg(*measures.sums("reviewer_count", *measures.REVIEW_TOTAL_COLUMNS))
        .select("totalled", *dimensions, review_count, "reviewer_count", *means)
    )
    return warehouse.table("dashboard_totals").replace(totals).frame
