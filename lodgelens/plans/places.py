"""Geospatial validation and analysis of hotel locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    when,
)

from lodgelens.functions.geo import distance_m, is_valid_position
from lodgelens.operators.hotels import get_hotel_positions
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.metrics import compute_rated_review_metrics
from lodgelens.operators.nearest import find_nearest_neighbours
from lodgelens.operators.proximity import cluster_by_proximity
from lodgelens.operators.ranking import exact_median
from lodgelens.sources.tables import read_table

MAP_CELLS_PER_DEGREE = (1, 8, 64)


def hotel_position_check(
    spark: SparkSession, data_dir: str, *, far_m: float = 50_000
) -> DataFrame:
    """List the hotels whose position is 'missing', 'swapped', 'invalid' or 'far' from their city.

    A city's centre is the median of its hotels' valid coordinates, which is robust to outliers.
    """
    hotels = read_table(spark, data_dir, "hotels_core")
    coord_cols = ("latitude", "longitude")
    centre_cols = ("centre_latitude", "centre_longitude")
    valid_hotels = hotels.filter(isnotnull("parent_geo") & is_valid_position())
    unpivoted = valid_hotels.unpivot("parent_geo", list(coord_cols), "axis", "degrees")
    centres = (
        exact_median(unpivoted, ["parent_geo", "axis"], "degrees")
        .groupBy("parent_geo")
        .pivot("axis", list(coord_cols))
        .agg(F.max("median"))
        .toDF("parent_geo", *centre_cols)
    )
    swapped_cols = coord_cols[::-1]
    valid_if_swapped = is_valid_position(*swapped_cols) & (
        distance_m(swapped_cols, centre_cols) <= far_m
    )
    problem = (
        when(isnull("latitude") | isnull("longitude"), "missing")
        .when(
            ~is_valid_position(), when(valid_if_swapped, "swapped").otherwise("invalid")
        )
        .when(distance_m(coord_cols, centre_cols) > far_m, "far")
    )
    checked = lookup_join(hotels, centres, "parent_geo").withColumn("problem", problem)
    return checked.filter(isnotnull("problem")).select(
        "hotel_id", "name", "parent_geo", *coord_cols, "problem"
    )


def hotel_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hotels and their ratings by grid cell at each of the three map zoom levels."""
    positions = get_hotel_positions(read_table(spark, data_dir, "hotels_core"))
    metrics = compute_rated_review_metrics(read_table(spark, data_dir, "hotel_reviews"))
    cells_per_degree = col("cells_per_degree")
    return (
        positions.join(metrics, "hotel_id", "left")
        .withColumn("cells_per_degree", explode(lit(list(MAP_CELLS_PER_DEGREE))))
        .groupBy(
            cells_per_degree,
            floor(col("latitude") * cells_per_degree).alias("cell_y"),
            floor(col("longitude") * cells_per_degree).alias("cell_x"),
        )
        .agg(
            F.count("*").alias("hotel_count"),
            avg("latitude").alias("mean_latitude"),
            avg("longitude").alias("mean_longitude"),
            coalesce(F.sum("review_count"), lit(0)).alias("review_count"),
            avg("average_rating").alias("average_rating"),
        )
    )


def hotels_nearby(
    spark: SparkSession, data_dir: str, *, count: int = 5, within_m: float = 1_000
) -> DataFrame:
    """Find up to ``count`` nearest neighbours of each hotel within ``within_m`` metres."""
    positions = get_hotel_positions(read_table(spark, data_dir, "hotels_core"))
    return find_nearest_neighbours(positions, count, within_m)


def hotel_districts(
    spark: SparkSession, data_dir: str, *, link_m: float = 300
) -> DataFrame:
    """Cluster hotels into districts: connected components with edges of up to ``link_m`` metres."""
    positions = get_hotel_positions(read_table(spark, data_dir, "hotels_core"))
    clusters = cluster_by_proximity(positions, link_m).withColumnRenamed(
        "group_id", "district_id"
    )
    districts = (
        clusters.join(positions, "hotel_id")
        .groupBy("district_id")
        .agg(
            F.count("*").alias("district_size"),
            avg("latitude").alias("centre_latitude"),
            avg("longitude").alias("centre_longitude"),
        )
    )
    return lookup_join(clusters, districts, "district_id", "inner")


def duplicate_listings(
    spark: SparkSession, data_dir: str, *, link_m: float = 150
) -> DataFrame:
    """Find duplicate listings: nearby hotels with the same name, ignoring case and punctuation.

    Returns every id in each duplicate group, with the group's smallest id as ``canonical_id``.
    """
    return group_duplicate_listings(read_table(spark, data_dir, "hotels_core"), link_m)


def group_duplicate_listings(hotels: DataFrame, link_m: float) -> DataFrame:
    """Cluster nearby same-name hotels; return each id's ``canonical_id`` and ``group_size``."""
    name_key = regexp_replace(lower("name"), r"[^\p{L}\p{N}]+", "")
    valid_hotels = hotels.filter(isnotnull("hotel_id") & is_valid_position())
    keyed_hotels = valid_hotels.withColumn("name_key", name_key).filter(
        col("name_key") != ""
    )
    # Most names map to a single id, so those listings can skip the proximity search.
    name_flags = keyed_hotels.groupBy("name_key").agg(
        (F.min("hotel_id") < F.max("hotel_id")).alias("shared")
    )
    candidates = lookup_join(
        keyed_hotels, name_flags.filter("shared"), "name_key", "left_semi"
    )
    clusters = cluster_by_proximity(candidates, link_m, col("name_key")).toDF(
        "hotel_id", "canonical_id"
    )
    sizes = clusters.groupBy("canonical_id").agg(F.count("*").alias("group_size"))
    return lookup_join(
        clusters, sizes.filter(col("group_size") > 1), "canonical_id", "inner"
    )
