"""Test reports on small inputs against hand-computed results for ties, nulls and boundaries."""

import math
from datetime import date, timedelta

import pytest

from lodgelens.plans import (
    aspects,
    behaviour,
    cities,
    cleaning,
    deliveries,
    enrichment,
    galleries,
    metrics,
    opinions,
    origins,
    places,
    score_feed,
    scorers,
)
from tests.support import tuples, utc

LEXICON = [
    {"term": "great", "kind": "valence", "weight": 3.0},
    {"term": "awful", "kind": "valence", "weight": -3.0},
]


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_hotels_in_hue(*hotel_ids):
    return table("hotel_id parent_geo", *((hotel_id, "Hue") for hotel_id in hotel_ids))


def make_rated_reviews(**ratings_by_hotel):
    return table(
        "hotel_id rating",
        *(
            (hotel_id, rating)
            for hotel_id, ratings in ratings_by_hotel.items()
            for rating in ratings
        ),
    )


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def test_top_hotels_require_five_ratings_and_break_ties_by_count_then_id(spark, given):
    reviews = make_rated_reviews(
        a=[5] * 4 + [None], b=[4] * 5, c=[4] * 5, d=[4] * 6, e=[5, 5, 5, 5, 1]
    )
    data_dir = given(hotels_core=make_hotels_in_hue(*"aabcde"), hotel_reviews=reviews)
    assert tuples(cities.city_top_hotels(spark, data_dir, top=3)) == approx_rows(
        ("Hue", 1, "e", 5, 4.2, None, 4),
        ("Hue", 2, "d", 6, 4.0, None, 4),
        ("Hue", 3, "b", 5, 4.0, None, 4),
    )


def test_tied_hotels_share_rank_and_single_hotel_has_null_percentile(spark, given):
    hotels = [*make_hotels_in_hue(*"abc"), {"hotel_id": "d", "parent_geo": "Vinh"}]
    data_dir = given(
        hotels_core=hotels,
        hotel_reviews=make_rated_reviews(a=[5, 3], b=[4], c=[1], d=[2]),
    )
    columns = (
        "hotel_id",
        "city_hotels",
        "city_avg_rating",
        "rating_rank",
        "better_than",
    )
    assert tuples(cities.hotel_vs_city(spark, data_dir).select(*columns)) == [
        ("a", 3, 3.0, 1, 0.5),
        ("b", 3, 3.0, 1, 0.5),
        ("c", 3, 3.0, 3, 0.0),
        ("d", 1, 2.0, 1, None),
    ]


def test_city_comparison_reports_unweighted_and_weighted_averages(spark, given):
    data_dir = given(
        hotels_core=make_hotels_in_hue(*"abc", None),
        hotel_reviews=make_rated_reviews(a=[5] * 3, b=[3, None]),
    )
    assert tuples(cities.compare_cities(spark, data_dir)) == [
        ("Hue", 4, 2, 4, 4.0, None, 0.0, 4.5)
    ]


def test_median_delay_excludes_reviews_written_before_stay(spark, given):
    stays = [(date(2024, 3, 1), 0), (date(2025, 3, 9), 5), (date(2025, 3, 9), -1)]
    reviews = [("a", stay, stay + timedelta(days), 4) for stay, days in stays]
    reviews += [("a", date(2025, 4, 1), None, None), ("a", None, date(2025, 4, 1), 1)]
    data_dir = given(
        hotels_core=make_hotels_in_hue("a"),
        hotel_reviews=table("hotel_id stay_date created_date rating", *reviews),
    )
    assert tuples(cities.stay_seasonality(spark, data_dir)) == [
        ("Hue", 3, 3, 0.75, 4.0, 2.5),
        ("Hue", 4, 1, 0.25, None, None),
    ]


def test_dashboard_totals_distinguish_null_dimensions_from_subtotals(spark, given):
    reviews = table(
        "hotel_id user_id language trip_type sentiment_score",
        ("a", "u", "vi", " solo", 0.3),
        ("unlisted", "u", "en-US", "SOLO", 0.5),
    )
    totals_df = cities.dashboard_totals(
        spark, given(hotels_core=make_hotels_in_hue("a"), hotel_reviews=reviews)
    )
    assert tuples(totals_df.filter("totalled IN (0, 6, 7)")) == [
        (0, None, None, "SOLO", 1, 1, None, 0.5, 1.0),
        (0, "Hue", "Vietnam", "SOLO", 1, 1, None, 0.3, 0.0),
        (6, None, None, "SOLO", 2, 1, None, 0.4, 0.5),
        (7, None, None, None, 2, 1, None, 0.4, 0.5),
    ]


def test_rolling_windows_span_twelve_calendar_months(spark, given):
    months = [(date(2023, 1, 31), 1), (date(2023, 12, 1), 2), (date(2024, 1, 1), 4)]
    reviews = table(
        "hotel_id created_date rating", *(("a", *month) for month in months)
    )
    reviews.append({"hotel_id": "a", "created_date": date(2025, 1, 1), "rating": 5})
    assert tuples(
        behaviour.hotel_rolling_rating(spark, given(hotel_reviews=reviews))
    ) == [
        ("a", date(2023, 1, 1), 1, 1.0, 1, 1.0, 0, None),
        ("a", date(2023, 12, 1), 1, 2.0, 2, 1.5, 0, None),
        ("a", date(2024, 1, 1), 1, 4.0, 2, 3.0, 1, 1.0),
        ("a", date(2025, 1, 1), 1, 5.0, 1, 5.0, 2, 3.0),
    ]


def test_cohorts_and_trends_count_distinct_reviewers_and_handle_missing_years(
    spark, given
):
    reviews = table(
        "user_id created_date",
        ("u", date(2022, 12, 31)),
        ("v", date(2022, 12, 1)),
        ("u", date(2024, 12, 1)),
        ("u", date(2024, 12, 2)),
        (None, date(2025, 12, 1)),
        ("w", None),
    )
    data_dir = given(hotel_reviews=reviews)
    assert tuples(behaviour.reviewer_cohorts(spark, data_dir)) == [
        (2022, 2022, 2, 2, None, 1.0),
        (2022, 2024, 1, 2, None, 0.5),
    ]
    columns = ("cumulative_count", "reviewer_count", "year_ago_count")
    trend_df = behaviour.review_trend(spark, data_dir).select(*columns)
    assert tuples(trend_df) == [(2, 2, 0), (4, 1, 0), (5, 0, 2)]


def test_burst_requires_six_reviews_in_three_days_and_low_baseline(spark, given):
    day = date(2025, 6, 1)
    days_ago = {
        "just enough": [0] + [2] * 5 + [92] * 36 + [93] * 5,
        "too slow": [0] + [2] * 4 + [3],
        "always busy": [0] * 6 + [92] * 37,
    }
    reviews = [
        (hotel, str(review_id), day - timedelta(days))
        for hotel, ages in days_ago.items()
        for review_id, days in enumerate(ages)
    ]
    data_dir = given(
        hotel_reviews=table("hotel_id review_id created_date", *reviews, *reviews)
    )
    bursts_df = behaviour.review_bursts(spark, data_dir).filter(f"burst_date = '{day}'")
    assert tuples(bursts_df) == [("just enough", day, 6, 36)]


def test_helpful_reviews_are_deduplicated_and_ranked_by_votes_date_and_id(spark, given):
    reviews = table(
        "review_id helpful_votes created_date text sentiment_score",
        ("neutral", 9, None, "so so", 0.3),
        ("blank", 9, None, "\N{NO-BREAK SPACE}", 0.9),
        ("twice", 2, None, "b", 0.9),
        ("twice", 2, None, "a", 0.9),
        ("undated", 0, None, "c", 0.9),
        ("y", None, date(2020, 1, 1), "d", 0.9),
        ("x", 0, date(2020, 1, 1), "e", 0.9),
        ("angry", -1, None, "f", -0.31),
    )
    data_dir = given(hotel_reviews=[review | {"hotel_id": "a"} for review in reviews])
    helpful_df = opinions.helpful_reviews(spark, data_dir)
    assert tuples(helpful_df.select("sentiment_label", "position", "text")) == [
        ("Negative", 1, "f"),
        ("Positive", 1, "a"),
        ("Positive", 2, "e"),
        ("Positive", 3, "d"),
    ]


def test_ratings_and_scores_disagree_only_outside_neutral_range(spark, given):
    pairs = [(4, -0.31), (4, -0.3), (4, None), (2, 0.31), (2, 0.3), (10, -1.0)]
    reviews = table(
        "hotel_id rating sentiment_score", *(("a", *pair) for pair in pairs)
    )
    data_dir = given(hotel_reviews=reviews)
    correlation = -1.22 / math.sqrt(4 * 2 * (0.31**2 + 0.3**2))
    gaps_df = opinions.hotel_rating_sentiment_gap(spark, data_dir)
    assert tuples(gaps_df) == approx_rows(("a", 4, correlation, 1, 1, 0.5))
    agreement_df = opinions.rating_sentiment_agreement(spark, data_dir).filter(
        "rating = 4"
    )
    labels = ("Negative", "Neutral", "Unscored")
    assert tuples(agreement_df) == approx_rows(
        *(("other", 4, label, 1, 1 / 3) for label in labels)
    )


def test_reconciliation_accepts_stored_count_from_any_counting_method(spark, given):
    metric_rows = [("a", 1, 3.5), ("b", 3, None), ("c", 0, 1.0)]
    stored_metrics = table("hotel_id review_count average_rating", *metric_rows)
    data_dir = given(
        prior_metrics=stored_metrics,
        hotel_reviews=make_rated_reviews(a=[4, None], b=[2], d=[5]),
    )
    assert tuples(metrics.metrics_reconcile(spark, data_dir)) == [
        ("a", 1, 3.5, 2, 0, 1, 4.0, 0.5, "count_matches"),
        ("b", 3, None, 1, 0, 1, 2.0, None, "count_differs"),
        ("c", 0, 1.0, 0, 0, 0, None, None, "no_reviews"),
        ("d", None, None, 1, 0, 1, 5.0, None, "not_stored"),
    ]


def test_photo_credits_ordering_and_dedup_use_latest_and_best_records(spark, given):
    old, new = utc(2025, 3, 1), utc(2025, 4, 1)
    photos = table(
        "hotel_id photo_id url_regular likes fetched_at photographer_name is_fallback",
        ("a", "p", "up", 7, old, "Ann", True),
        ("a", "p", "up", 2, new, "Zoe", False),
        ("a", "q", "uq", 9, new, "Bea", True),
        ("a", "r", "ur", None, new, None, False),
        ("b", "q", "uq", 1, old, None, True),
        ("c", None, None, 50, new, "Al", False),
    )
    data_dir = given(hotels_core=make_hotels_in_hue(*"abc"), hotel_photos=photos)
    assert tuples(galleries.photo_credits(spark, data_dir)) == [(None, "Bea", 3, 2, 16)]
    assert tuples(galleries.photo_coverage(spark, data_dir)) == [("Hue", 3, 1, 1, 1, 3)]
    gallery_df = galleries.hotel_gallery(spark, data_dir).filter("hotel_id = 'a'")
    gallery_rows = tuples(gallery_df.select("position", "url_regular", "likes"))
    assert gallery_rows == [(1, "up", 7), (2, "ur", 0), (3, "uq", 9)]
    deduplicated_df = cleaning.photo_dedup(spark, data_dir).filter("photo_id = 'p'")
    assert tuples(deduplicated_df.select("likes", "copies", "first_fetched_at")) == [
        (2, 2, old)
    ]


def test_work_list_contains_first_unanswered_search_per_hotel(spark, given):
    hit = '{"results": [{"id": "p"}]}'
    miss = '{"results": []}'
    searches = table(
        "query_text status_code body",
        ("Sea Hue", 200, hit),
        ("Hill Hue", 200, hit),
        ("Hill Hue", 200, miss),
        ("Hill", 429, hit),
        ("Hill", None, None),
        ("Hue hotel", 200, hit),
    )
    hotels = table(
        "hotel_id name parent_geo", ("a", "Sea", "Hue"), ("b", "Hill", "Hue")
    )
    hotels.append({"hotel_id": "c", "name": "Hill "})
    data_dir = given(hotels_core=hotels, photo_searches=searches)
    assert tuples(enrichment.search_work_list(spark, data_dir)) == [("Hill", 2, 1, 2)]
    fallbacks_df = enrichment.hotels_without_own_photo(spark, data_dir).select(
        "hotel_id", "fallback"
    )
    assert tuples(fallbacks_df) == [("b", "city"), ("c", "none")]


def test_origins_break_ties_by_name_and_count_regional_codes_only_in_regional_stats(
    spark, given
):
    codes = [
        ("vi", 2023),
        (" FR", 2023),
        ("fr", 2024),
        ("fr", 2024),
        ("vi", 2025),
        ("vi", 2025),
    ]
    rows = [("a", code, date(year, 1, 1)) for code, year in [*codes, ("vi_VN", 2025)]]
    reviews = table("hotel_id language created_date", *rows)
    data_dir = given(hotels_core=make_hotels_in_hue("a"), hotel_reviews=reviews)
    assert tuples(origins.origin_mix(spark, data_dir)) == [
        ("a", "France", 3, 0.5, None, True),
        ("a", "Vietnam", 3, 0.5, None, False),
    ]
    regional_rows = tuples(origins.country_stats_regional(spark, data_dir))
    assert regional_rows == [("a", "France", 3, 0), ("a", "Vietnam", 4, 1)]
    assert tuples(
        origins.city_origin_trend(spark, data_dir).filter("review_year > 2023")
    ) == [
        ("Hue", 2024, "France", 2, 1.0, 1, 1.0),
        ("Hue", 2025, "Vietnam", 2, 1.0, 0, None),
    ]
    audit_rows = tuples(origins.language_code_audit(spark, data_dir))
    assert audit_rows[0] == (" FR", 1, 0, "fr", "France", "detect")
    assert audit_rows[-1] == ("vi_VN", 1, 0, None, None, "lexicon")


def test_latest_update_is_applied_even_if_score_is_null(spark, given):
    early, late = utc(2025, 1, 1), utc(2025, 1, 2)
    updates = [
        ("1", 0.9, early),
        ("1", None, late),
        ("2", None, late),
        ("2", -0.5, late),
    ]
    data_dir = given(
        hotel_reviews=table(
            "review_id sentiment_score", ("1", 0.5), ("2", 0.25), ("3", 0.0)
        ),
        score_updates=table("review_id sentiment_score scored_at", *updates),
    )
    assert tuples(score_feed.score_change_report(spark, data_dir)) == [
        ("Neutral", "Negative", 1, 0, 0.75),
        ("Positive", "Unscored", 1, 0, None),
    ]


def test_coercion_report_counts_blank_loaded_and_unparseable_cells(spark, given):
    raw_rows = [{"rating": cell} for cell in (None, "\t", " +5.00", "4.5", "9" * 20)]
    counts_df = deliveries.load_coercion_report(spark, given(raw_reviews=raw_rows))
    rating_counts_df = counts_df.filter("column_name = 'rating'")
    assert tuples(rating_counts_df) == [("raw_reviews", "rating", 5, 2, 1, 2, 4)]


def test_map_cells_floor_coordinates_and_exclude_null_island(spark, given):
    positions = [("a", -0.125, 1.0), ("a", 5.0, 5.0), ("b", 0.0, 0.0)]
    hotels = table("hotel_id latitude longitude", *positions)
    cells_df = places.hotel_map_cells(spark, given(hotels_core=hotels))
    cell_rows = tuples(
        cells_df.select("cells_per_degree", "cell_y", "cell_x", "hotel_count")
    )
    assert cell_rows == [(1, -1, 1, 1), (8, -1, 8, 1), (64, -8, 64, 1)]


def test_aspect_sentiment_is_scored_per_clause(spark, given):
    valence_sums = {
        "STAFF GREAT BUT BED AWFUL": (3, -3),
        "great staff, awful bed": (3, -3),
        "Great, the staff, and so great, the bed awful": (6, -3),
        "The staff was great!! The bed... awful": (3 + 2 * 0.292, 0),
        "Staff and bed were awful, unlike the bedlam": (-3, -3),
    }
    reviews = table(
        "hotel_id text language", *((text, text, "en") for text in valence_sums)
    )
    scores_df = aspects.aspect_sentiment(
        spark, given(hotel_reviews=reviews, english_lexicon=LEXICON)
    )
    assert tuples(scores_df.select("hotel_id", "aspect", "average_sentiment")) == [
        (text, aspect, round(total / math.sqrt(total**2 + 15), 3))
        for text, totals in sorted(valence_sums.items())
        for aspect, total in zip(("service", "sleep"), totals)
    ]


def test_scorer_accuracy_counts_correct_incorrect_and_neutral_scores_for_polar_ratings(
    spark, given
):
    rows = [
        (4, "great"),
        (2, "awful"),
        (1, "great"),
        (5, "a room"),
        (3, "great"),
        (None, "great"),
    ]
    reviews = table(
        "review_id language rating text", *(("1", "en", *row) for row in rows)
    )
    accuracy_df = scorers.scorer_accuracy(
        spark, given(hotel_reviews=reviews, english_lexicon=LEXICON)
    )
    assert tuples(accuracy_df) == [("en", "compound", 4, 2, 1, 1, 0.5)]
