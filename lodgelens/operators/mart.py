"""Build the denormalized data mart used by the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from lodgelens import schemas
from lodgelens.functions.geo import lat_long
from lodgelens.functions.labels import rating_stars, sentiment_label
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.photos import cover_photos
from lodgelens.staging import stage

# Maps each measure to the city average used to impute its nulls.
CITY_AVERAGES = {
    "average_rating": "city_avg_rating",
    "average_sentiment": "city_avg_sentiment",
    "positive_ratio": "city_avg_positive_ratio",
}

MART_COLUMNS = (
    "hotel_id",
    "hotel_name",
    "city",
    "parent_geo_id",
    "latitude",
    "longitude",
    "lat_long",
    "review_count",
    "average_rating_filled",
    "average_sentiment_filled",
    "positive_ratio_filled",
    "positive_pct",
    "photo_url",
    "rating_stars",
    "sentiment_label",
)


def join_listing_metrics(hotels: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rename the hotel columns to match the mart schema and left join the hotel metrics."""
    listings = hotels.select(
        "hotel_id",
        col("name").alias("hotel_name"),
        col("parent_geo").alias("city"),
        "parent_geo_id",
        "latitude",
        "longitude",
    )
    aligned_metrics = schemas.add_missing_columns(metrics, schemas.METRICS).select(
        schemas.METRICS.names
    )
    return listings.join(aligned_metrics, "hotel_id", "left")


def build_listings_with_photos(
    hotels: DataFrame, metrics: DataFrame, photos: DataFrame
) -> DataFrame:
    """Return the listings with their metrics and cover ``photo_url``."""
    covers = cover_photos(photos).select("hotel_id", "photo_url")
    return join_listing_metrics(hotels, metrics).join(covers, "hotel_id", "left")


def city_average_aggs() -> list[Column]:
    """Return aggregates that average a city's listings, without weighting by review count."""
    return [avg(measure).alias(city_avg) for measure, city_avg in CITY_AVERAGES.items()]


def with_city_averages(listings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add the city averages and any extra city-level aggregates to each listing.

    Uses a join because a window would put all listings of the largest city in one task.
    """
    city_stats = listings.groupBy("city").agg(*city_average_aggs(), *extra_aggs)
    return lookup_join(listings, city_stats, "city")


def with_display_measures(listings: DataFrame) -> DataFrame:
    """Impute nulls with city averages and derive the percentage, stars and sentiment label."""
    filled = {
        f"{measure}_filled": coalesce(measure, city_avg)
        for measure, city_avg in CITY_AVERAGES.items()
    }
    return listings.withColumns(filled).withColumns(
        {
            "review_count": coalesce("review_count", lit(0)),
            "positive_pct": F.round(col("positive_ratio_filled") * 100, 1),
            "rating_stars": rating_stars("average_rating_filled"),
            "sentiment_label": sentiment_label("average_sentiment_filled"),
        }
    )


def build_mart(hotels: DataFrame, metrics: DataFrame, photos: DataFrame) -> DataFrame:
    """Build one mart row per ``hotels`` row.

    ``metrics`` has one row per hotel and may lack the sentiment columns. The hotel-level joins
    are staged first so they run only once, since the city averages also read their result.
    """
    listings = stage(build_listings_with_photos(hotels, metrics, photos)).frame
    mart = with_display_measures(with_city_averages(listings)).withColumn(
        "lat_long", lat_long()
    )
    return mart.select(*MART_COLUMNS)
