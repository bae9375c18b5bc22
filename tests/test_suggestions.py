"""Tests for shared-fan hotel similarity against a brute-force comparison of all hotel pairs."""

import math
import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

from lodgelens.operators import shared_fans
from lodgelens.plans.suggestions import also_liked_hotels
from tests.support import frame, tuples

LIKES_SCHEMA = "user_id string, hotel_id string"


def test_similarity_matches_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(shared_fans, "_HOTELS_PER_BLOCK", 4)
    rng = random.Random(1)
    hotels = [f"h{n:02d}" for n in range(40)]
    counts = [30, 20, 20, *(rng.randint(1, 6) for _ in range(60))]
    likes = [
        (f"u{n}", hotel)
        for n, k in enumerate(counts)
        for hotel in rng.sample(hotels, k)
    ]
    users_by_hotel = defaultdict(set)
    for user, hotel in likes:
        users_by_hotel[hotel].add(user)
    expected = [
        (
            a,
            b,
            overlap,
            overlap / math.sqrt(len(users_by_hotel[a]) * len(users_by_hotel[b])),
        )
        for a, b in combinations(hotels, 2)
        if (overlap := len(users_by_hotel[a] & users_by_hotel[b])) > 1
    ]
    assert (
        tuples(
            shared_fans.compute_hotel_similarity(frame(spark, LIKES_SCHEMA, *likes * 2))
        )
        == expected
    )


def test_user_who_likes_every_hotel_is_counted_without_pair_expansion(spark):
    likes = [("bot", f"{n}") for n in range(5_000)] + [("guest", "1"), ("guest", "2")]
    with mock.patch.object(
        shared_fans, "_count_pairs", wraps=shared_fans._count_pairs
    ) as spy:
        actual = shared_fans.compute_hotel_similarity(
            frame(spark, LIKES_SCHEMA, *likes)
        )
    assert tuples(actual) == [("1", "2", 2, 1.0)]
    assert spy.call_args.args[0].count() == 2


def test_suggestions_require_listed_hotels_and_high_ratings_and_break_ties_by_id(
    spark, given
):
    reviews = [
        {"user_id": u, "hotel_id": h, "rating": 4}
        for u in ("a", "b", None)
        for h in "1239"
    ]
    reviews += [
        {"user_id": u, "hotel_id": "4", "rating": r} for u, r in (("a", 5), ("b", 3))
    ]
    data_dir = given(
        hotels_core=[{"hotel_id": h} for h in "11234"], hotel_reviews=reviews
    )
    assert tuples(also_liked_hotels(spark, data_dir, top=1)) == [
        ("1", 1, "2", 2, 1.0),
        ("2", 1, "1", 2, 1.0),
        ("3", 1, "1", 2, 1.0),
    ]
