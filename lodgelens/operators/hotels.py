"""Deduplicated hotel attributes from a hotels table that may have several rows per id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from lodgelens.functions.geo import is_valid_position
from lodgelens.operators.joins import lookup_join


def get_hotel_cities(hotels: DataFrame) -> DataFrame:
    """Return each hotel's ``city``: its minimum ``parent_geo``, or null if it has none."""
    hotels_with_id = hotels.filter(isnotnull("hotel_id"))
    return hotels_with_id.groupBy("hotel_id").agg(F.min("parent_geo").alias("city"))


def with_city(df: DataFrame, hotels: DataFrame, *, required: bool = True) -> DataFrame:
    """Add the ``city`` of each row's hotel. If ``required``, drop rows without a city."""
    cities = get_hotel_cities(hotels.filter(isnotnull("parent_geo")))
    return lookup_join(df, cities, "hotel_id", "inner" if required else "left")


def get_hotel_positions(hotels: DataFrame) -> DataFrame:
    """Return each hotel's minimum valid (latitude, longitude), dropping hotels without one."""
    return (
        hotels.filter(isnotnull("hotel_id") & is_valid_position())
        .groupBy("hotel_id")
        .agg(F.min(struct("latitude", "longitude")).alias("position"))
        .select("hotel_id", "position.*")
    )
