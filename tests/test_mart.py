"""Tests for the dashboard mart: imputation, search, incremental refresh and full refresh."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lodgelens.plans import mart, mart_sql, refresh_sql
from lodgelens.plans.refresh import full_refresh
from lodgelens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    commit_path,
    query_duckdb,
    stopped_before,
    tuples,
    utc,
)


def test_imputes_missing_ratings_with_unweighted_city_mean(spark, given, out):
    cities = {"1": "X", "2": "X", "3": "X", "4": None, "5": None}
    ratings = [("1", 5)] * 100 + [("2", 3), ("3", None), ("4", 2)]
    photos = [("1", None, 9), ("1", "a", None), ("1", "b", 1), ("2", None, 9)]
    data_dir = given(
        hotels_core=[
            {"hotel_id": hotel, "parent_geo": city} for hotel, city in cities.items()
        ],
        hotel_reviews=[
            {"hotel_id": hotel, "rating": rating} for hotel, rating in ratings
        ],
        hotel_photos=[
            {"hotel_id": h, "url_regular": url, "likes": likes}
            for h, url, likes in photos
        ],
    )
    mart.dashboard_mart(spark, data_dir, out)
    view_df = spark.table(
        f"{Warehouse(spark, data_dir, out).namespace}.{mart.MART_VIEW}"
    )
    result_df = view_df.select(
        "hotel_id", "review_count", "average_rating_filled", "photo_url"
    )
    assert tuples(result_df) == [
        ("1", 100, 5.0, "b"),
        ("2", 1, 3.0, None),
        ("3", 0, 4.0, None),
        ("4", 1, 2.0, None),
        ("5", 0, None, None),
    ]


def test_mart_accepts_metrics_without_sentiment(spark, given):
    data_dir = given(
        hotels_core=[{"hotel_id": "1"}],
        prior_metrics=[{"hotel_id": "1", "review_count": 2, "average_rating": 4.5}],
    )
    (row,) = mart.dashboard_mart(spark, data_dir, rebuild_metrics=False).collect()
    assert (row.rating_stars, row.positive_pct, row.sentiment_label) == (
        "★★★★★",
        None,
        "Neutral",
    )


def test_search_normalizes_place_argument(spark, given):
    cities = ["da lat", "Đà Lạt ", "Da  Lat", None]
    data_dir = given(hotels_core=[{"parent_geo": city} for city in cities])
    result_df = mart.hotel_search(spark, data_dir, place=" ĐÀ LẠT")
    assert sorted(row.city for row in result_df.collect()) == cities[:2]


def test_search_from_published_mart_does_not_require_reviews(spark, awkward_dir, out):
    mart.dashboard_mart(spark, awkward_dir, out)
    result_df = mart.hotel_search(spark, out, from_mart=True)
    assert_same_rows(result_df, query_duckdb(awkward_dir, mart_sql.HOTELS_OF_PLACE))


def test_incremental_refresh_is_idempotent_across_failures_and_reruns(
    spark, awkward_dir, out
):
    with stopped_before(commit_path(mart.MART_TABLE, 2)):
        mart.mart_incremental_refresh(spark, awkward_dir, out)
    expected = query_duckdb(awkward_dir, mart_sql.REFRESHED_MART)
    assert_same_rows(mart.mart_incremental_refresh(spark, awkward_dir, out), expected)

    rerun_df = mart.mart_incremental_refresh(spark, awkward_dir, out)
    assert rerun_df.filter("refreshed").isEmpty()
    assert_same_rows(rerun_df.drop("refreshed"), expected.drop_columns("refreshed"))


def test_rebuild_picks_up_updated_reviews_after_failure(spark, given, out):
    def write_input_with_rating(rating):
        review = {"hotel_id": "1", "rating": rating}
        return given(hotels_core=[{"hotel_id": "1"}], hotel_reviews=[review])

    mart.mart_incremental_refresh(spark, write_input_with_rating(5), out)
    data_dir = write_input_with_rating(2)
    with stopped_before(commit_path(mart.MART_TABLE, 2)):
        mart.mart_incremental_refresh(spark, data_dir, out, start_over=True)
    assert (
        mart.mart_incremental_refresh(spark, data_dir, out)
        .first()
        .average_rating_filled
        == 2
    )


def test_full_refresh_resumed_after_each_stage_matches_uninterrupted_run(
    spark, awkward_dir, out
):
    baseline, resumed = (Warehouse(spark, awkward_dir, f"{out}_{run}") for run in "ab")
    full_refresh(spark, awkward_dir, baseline.root.path)
    num_stages = len(baseline.last_report("full_refresh"))
    for stage in range(1, num_stages + 1):
        assert not resumed.table(mart.MART_TABLE).exists()
        with stopped_before(f"_journals/full_refresh/{stage:08d}"):
            full_refresh(spark, awkward_dir, resumed.root.path)

    reviews_version = resumed.table("hotel_reviews").version
    result_df = full_refresh(spark, awkward_dir, resumed.root.path)
    assert resumed.table("hotel_reviews").version == reviews_version
    assert_same_rows(result_df, query_duckdb(awkward_dir, refresh_sql.MART_FROM_SHEETS))
    for table in (
        "hotels_core",
        "hotel_reviews",
        "hotel_metrics",
        "hotel_photos",
        "hotel_country_stats",
    ):
        assert_same_rows(resumed.read(table), baseline.read(table))


def test_full_refresh_restarts_for_new_run_timestamp(spark, given, out):
    data_dir = given(raw_hotels=[{"locationid": "1"}])
    for run_at in (utc(2026, 1, 1), utc(2026, 1, 2)):
        full_refresh(spark, data_dir, out, run_at=run_at)
    hotels_df = Warehouse(spark, data_dir, out).read("hotels_core")
    assert tuples(hotels_df.agg(count("*"), F.max("created_at"))) == [
        (1, utc(2026, 1, 2))
    ]
