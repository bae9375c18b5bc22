"""Tests for city spelling variants and missing city inference."""

from collections import Counter

from lodgelens.plans.city_names import city_spellings, infer_missing_cities
from lodgelens.plans.shared_sql import folded
from tests.support import query_duckdb, records, sample_dir, tuples


def test_lists_only_cities_with_multiple_spellings(spark, given):
    cities = ["Đà Lạt", "Đà Lạt", " da lat", "Hue", "", " ", None]
    result_df = city_spellings(
        spark, given(hotels_core=[{"parent_geo": city} for city in cities])
    )
    assert tuples(result_df) == [
        ("da lat", " da lat", 1, "Đà Lạt", 3),
        ("da lat", "Đà Lạt", 2, "Đà Lạt", 3),
    ]


def test_infers_city_from_highest_priority_match(spark, given):
    listings = [
        ("a", "Hue", "7", 16.001),
        ("b", "Hoi An", None, 16.1),
        ("c", "Hoi An", None, 16.1),
        ("c", None, "7", 16.1),
        ("by id", None, "7", 16.1),
        ("close", " ", None, 16.002),
        ("farther", None, None, 16.05),
        ("remote", None, None, 40.0),
    ]
    columns = ("hotel_id", "parent_geo", "parent_geo_id", "latitude")
    hotels = [dict(zip(columns, listing), longitude=108.0) for listing in listings]
    assert tuples(infer_missing_cities(spark, given(hotels_core=hotels))) == [
        ("by id", "Hue", "city_id", 1),
        ("close", "Hue", "neighbourhood", 1),
        ("farther", "Hoi An", "area", 2),
    ]


def test_infers_held_out_cities_from_coordinates(spark, given):
    hotels_sql = (
        f"SELECT *, {folded('parent_geo')} AS place FROM hotels_core WHERE place <> ''"
    )
    hotels = records(query_duckdb(sample_dir("sf0.1"), f"{hotels_sql} ORDER BY ALL"))
    place_by_city = {hotel["parent_geo"]: hotel["place"] for hotel in hotels}
    holdout = {hotel["hotel_id"]: hotel["place"] for hotel in hotels[::10]}
    null_city = {"parent_geo": None, "parent_geo_id": None}
    masked = [
        hotel | null_city if hotel["hotel_id"] in holdout else hotel for hotel in hotels
    ]

    predictions = infer_missing_cities(spark, given(hotels_core=masked)).collect()
    match_counts = Counter(
        place_by_city[row.city] == holdout[row.hotel_id] for row in predictions
    )
    assert len(predictions) > 0.8 * len(holdout)
    assert match_counts[True] > 0.9 * len(predictions)
