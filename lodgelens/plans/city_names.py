"""Data quality reports for inconsistent and missing city names.

The mart imputes missing values from hotels with exactly the same city name. A hotel whose city is
missing or has a rare spelling gets no imputed value, or one based on very few hotels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    floor,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from lodgelens.functions.geo import is_valid_position
from lodgelens.functions.text import fold_place, trim_to_null
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import top_per_group
from lodgelens.sources.tables import read_table
from lodgelens.staging import stage

# Grid cells of about 2 km and 14 km. Hotels in the same cell are likely to be in the same city.
CELLS_PER_DEGREE = {"neighbourhood": 64, "area": 8}


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants of each city with multiple spellings, alongside the most common one.

    Names that differ only in case, padding and accents are normalised to the same ``place``.
    """
    hotels = read_table(spark, data_dir, "hotels_core")
    spellings = stage(
        hotels.groupBy(col("parent_geo").alias("city"))
        .agg(count("*").alias("listing_count"))
        .withColumn("place", fold_place("city"))
        .filter(col("place") != "")
    ).frame
    most_common = min_by("city", struct(-col("listing_count"), "city"))
    places = spellings.groupBy("place").agg(
        most_common.alias("usual_spelling"),
        F.sum("listing_count").alias("place_listings"),
    )
    return (
        lookup_join(spellings, places, "place", "inner")
        .filter(col("listing_count") < col("place_listings"))
        .select("place", "city", "listing_count", "usual_spelling", "place_listings")
    )


def infer_missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a city for each hotel that has none in any of its rows.

    Uses the most common city among listings with the same city id, falling back to the same
    'neighbourhood' and then 'area' grid cell. ``evidence`` is the match type and ``listing_count``
    is the number of matching listings with that city. Unmatched hotels are omitted.
    """
    hotels = read_table(spark, data_dir, "hotels_core")
    has_city = trim_to_null("parent_geo").isNotNull()
    join_keys = ["rank", "evidence", "clue"]
    city_counts = (
        hotels.filter(has_city)
        .select(col("parent_geo").alias("city"), inline(_city_match_keys()))
        .groupBy(*join_keys, "city")
        .agg(count("*").alias("listing_count"))
    )
    order = ["rank", desc("listing_count"), "city"]
    city_lookup = top_per_group(city_counts, join_keys, order, 1).drop("position")

    ids_with_city = hotels.filter(has_city).select("hotel_id").distinct()
    rows_without_city = hotels.filter(isnotnull("hotel_id") & ~has_city)
    unresolved = lookup_join(rows_without_city, ids_with_city, "hotel_id", "left_anti")
    candidates = lookup_join(
        unresolved.select("hotel_id", inline(_city_match_keys())),
        city_lookup,
        join_keys,
        "inner",
    )
    best_matches = top_per_group(candidates, ["hotel_id"], order, 1)
    return best_matches.select("hotel_id", "city", "evidence", "listing_count")


def _city_match_keys() -> Column:
    """Build an array of keys for matching listings in the same city, most reliable first."""

    def build_cell_key(cells_per_degree: int) -> Column:
        indices = (
            floor(col(axis) * cells_per_degree) for axis in ("latitude", "longitude")
        )
        return when(is_valid_position(), concat_ws(" ", *indices))

    cell_keys = {
        name: build_cell_key(resolution)
        for name, resolution in CELLS_PER_DEGREE.items()
    }
    match_keys = {"city_id": trim_to_null("parent_geo_id"), **cell_keys}
    return array(
        *(
            struct(
                lit(rank).alias("rank"), lit(name).alias("evidence"), key.alias("clue")
            )
            for rank, (name, key) in enumerate(match_keys.items())
        )
    )
