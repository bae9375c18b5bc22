"""Test proximity searches against brute force on dense clusters, chains and the antimeridian."""

import math
import random

import pytest

from lodgelens.functions.geo import EARTH_RADIUS_M
from lodgelens.operators.components import connected_components
from lodgelens.operators.hotels import get_hotel_positions
from lodgelens.operators.proximity import cluster_by_proximity
from lodgelens.plans import places, places_sql
from lodgelens.sources.tables import read_table
from tests.support import assert_same_rows, query_duckdb, frame, tuples

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def hotels(positions):
    ids = random.Random(1).sample(range(10**6), len(positions))
    return [
        {
            "hotel_id": str(hotel_id),
            "name": "Inn",
            "latitude": latitude,
            "longitude": longitude,
        }
        for hotel_id, (latitude, longitude) in zip(ids, positions)
    ]


def generate_nearby_points(rng, latitude, longitude, spread_m, count):
    return [
        (
            latitude + rng.uniform(0, spread_m) * DEGREES_PER_METRE,
            longitude + rng.uniform(0, spread_m) * DEGREES_PER_METRE,
        )
        for _ in range(count)
    ]


@pytest.fixture
def uneven_dir(given):
    rng = random.Random(3)
    positions = [(10.0, 20.0)] * 80 + [
        (90.0, 0.0),
        (90.0, 77.0),
        (0.001, 180.0),
        (0.001, -180.0),
    ]
    for spread_m in (0.0002, 0.002, 1, 50, 6_000):
        positions += generate_nearby_points(rng, 10, 20, spread_m, 100)
    positions += generate_nearby_points(
        rng, 0, 179.99, 1_000, 15
    ) + generate_nearby_points(rng, 0, -180, 1_000, 15)
    positions += [
        (-90 + rng.uniform(0, 900) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(30)
    ]
    return given(hotels_core=hotels(positions))


@pytest.mark.parametrize(
    "job, sql",
    [
        (places.hotels_nearby, places_sql.NEAREST_HOTELS),
        (places.hotel_districts, places_sql.DISTRICTS),
        (places.duplicate_listings, places_sql.DUPLICATE_GROUPS),
    ],
    ids=["nearby", "districts", "duplicates"],
)
def test_matches_reference_sql_for_dense_clusters_poles_and_antimeridian(
    spark, uneven_dir, job, sql
):
    assert_same_rows(job(spark, uneven_dir), query_duckdb(uneven_dir, sql))


@pytest.mark.parametrize("gap, districts", [(299.9, 1), (300.1, 2)])
def test_dense_clusters_merge_only_if_a_hotel_pair_is_within_radius(
    spark, given, gap, districts
):
    def make_street(offset_m):
        distances_m = (i * 1.5 for i in range(100))
        scale = DEGREES_PER_METRE / math.sqrt(2)
        return [
            ((d + offset_m) * scale, 1 + (d - offset_m) * scale) for d in distances_m
        ]

    data_dir = given(
        hotels_core=hotels(make_street(0) + make_street(302) + make_street(gap)[40:41])
    )
    positions_df = get_hotel_positions(read_table(spark, data_dir, "hotels_core"))
    clusters_df = cluster_by_proximity(positions_df, 300, sparse_cube=8)
    assert clusters_df.select("group_id").distinct().count() == districts


def test_connected_components_of_long_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    components_df = connected_components(frame(spark, "a int, b int", *edges))
    expected = [
        (3, 2),
        *((n, 50) for n in range(51, 100)),
        *((n, 100) for n in range(101, 400)),
    ]
    assert tuples(components_df) == expected


def test_position_check_flags_each_problem_type(spark, given):
    positions = {
        "fine": [(16.0, 108.0), (16.1, 108.1), (16.2, 108.2)],
        "far": [(17.0, 108.0)],
        "swapped": [(108.0, 16.0)],
        "invalid": [(0.0, 0.0), (120.0, 16.0)],
        "missing": [(None, 108.0)],
    }
    rows = [
        {
            "name": name,
            "parent_geo": "Hue",
            "latitude": latitude,
            "longitude": longitude,
        }
        for name, coordinates in positions.items()
        for latitude, longitude in coordinates
    ]
    flagged_rows = places.hotel_position_check(spark, given(hotels_core=rows)).collect()
    assert len(flagged_rows) == 5 and all(
        row.problem == row.name for row in flagged_rows
    )
