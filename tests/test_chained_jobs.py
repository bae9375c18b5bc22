"""Jobs chained on one warehouse produce the same results as a full recompute."""

from datetime import date
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest

from lodgelens.plans.base_tables import create_base_tables
from lodgelens.plans.cleaning import orphan_hotel_ids
from lodgelens.plans.deliveries import hotel_delivery_upsert, review_delivery_upsert
from lodgelens.plans.enrichment import enrich_photos
from lodgelens.plans.estimates import approx_city_reviewers
from lodgelens.plans.fetching import fetch_open_searches
from lodgelens.plans.mart import dashboard_mart, hotel_search, mart_incremental_refresh
from lodgelens.plans.origins import country_stats
from lodgelens.plans.refresh import full_refresh
from lodgelens.plans.score_feed import merge_review_scores
from lodgelens.sources.changes import read_changes_since
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.streaming import photos, reviews, totals
from tests.support import make_arrow_table, assert_same_rows, tuples, write_tables

# Review IDs that map to three different partitions.
FIRST = "10000001"
SECOND = "20000001"
THIRD = "30000001"
HOTELS = [
    {"hotel_id": h, "name": f"Inn {h}", "parent_geo": city}
    for h, city in ("1X", "2X", "3Y")
]
REVIEW_DEFAULTS = {
    "language": "en",
    "text": "fine",
    "created_date": date(2025, 1, 1),
    "rating": 5,
}
REVIEWS = [
    REVIEW_DEFAULTS
    | {"review_id": FIRST, "hotel_id": "1", "user_id": "a", "sentiment_score": 0.9},
    REVIEW_DEFAULTS
    | {
        "review_id": "10000002",
        "hotel_id": "3",
        "user_id": "b",
        "sentiment_score": 0.3,
    },
    REVIEW_DEFAULTS
    | {"review_id": SECOND, "hotel_id": "3", "user_id": "c", "rating": 1},
]


def make_sheet_row(review_id, hotel_id, rating, user_id="z"):
    cells = {
        "id": review_id,
        "locationid": hotel_id,
        "rating": rating,
        "userid": user_id,
    }
    return cells | {"createddate": "2025-02-03", "language": "vi", "text": "tốt"}


@pytest.fixture
def delivery(tmp_path):
    """Return a factory that writes the given tables to a new input directory."""
    counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"delivery_{next(counter)}", **tables
    )


@pytest.fixture
def warehouse(spark, delivery, out):
    create_base_tables(spark, delivery(hotels_core=HOTELS, hotel_reviews=REVIEWS), out)
    return Warehouse(spark, out, out)


def test_incremental_jobs_detect_upserts_with_same_timestamp(
    spark, warehouse, delivery, out
):
    def refresh_and_get_hotel_ids():
        mart_df = mart_incremental_refresh(spark, out, out)
        assert_same_rows(mart_df.drop("refreshed"), dashboard_mart(spark, out))
        assert_same_rows(
            approx_city_reviewers(spark, out, out), approx_city_reviewers(spark, out)
        )
        return [
            hotel_id
            for (hotel_id,) in tuples(mart_df.filter("refreshed").select("hotel_id"))
        ]

    assert refresh_and_get_hotel_ids() == []
    review_delivery_upsert(
        spark, delivery(raw_reviews=[make_sheet_row(FIRST, "2", "2")]), out
    )
    assert refresh_and_get_hotel_ids() == ["1", "2"]
    review_delivery_upsert(
        spark, delivery(raw_reviews=[make_sheet_row(THIRD, "3", "4", "y")]), out
    )
    assert refresh_and_get_hotel_ids() == ["3"]
    hotel_delivery_upsert(
        spark, delivery(raw_hotels=[{"locationid": "3", "parentgeo": "X"}]), out
    )
    assert refresh_and_get_hotel_ids() == []
    assert tuples(approx_city_reviewers(spark, out, out))[-1] == ("X", 2025, 4, 4)


def test_incremental_jobs_switch_from_parquet_files_to_warehouse(
    spark, tmp_path, delivery, out
):
    data_dir = str(tmp_path)
    reviews_dir = tmp_path / "hotel_reviews.parquet"
    reviews_dir.mkdir()
    for name, rows in {"hotels_core": HOTELS, "hotel_photos": []}.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")

    def refresh_and_count_reviews():
        rows = mart_incremental_refresh(spark, data_dir, out).collect()
        grand_total = tuples(approx_city_reviewers(spark, data_dir, out))[0]
        return sum(row.review_count for row in rows), grand_total[2]

    pq.write_table(
        make_arrow_table("hotel_reviews", REVIEWS), reviews_dir / "a.parquet"
    )
    assert refresh_and_count_reviews() == (3, 3)
    offset = read_changes_since(Warehouse(spark, data_dir, out), "hotel_reviews").mark
    pq.write_table(
        make_arrow_table("hotel_reviews", REVIEWS[:1]), reviews_dir / "b.parquet"
    )
    assert (
        read_changes_since(
            Warehouse(spark, data_dir, out), "hotel_reviews", offset
        ).rows.count()
        == 1
    )
    assert refresh_and_count_reviews() == (4, 4)
    review_delivery_upsert(
        spark, delivery(raw_reviews=[make_sheet_row(FIRST, "1", "2")]), out
    )
    assert refresh_and_count_reviews() == (1, 1)


@pytest.mark.parametrize(
    "job", [merge_review_scores, reviews.stream_score_merge, review_delivery_upsert]
)
def test_review_update_reads_and_rewrites_one_partition(
    spark, warehouse, delivery, out, job
):
    data_dir = delivery(
        score_updates=[{"review_id": FIRST, "sentiment_score": None}],
        raw_reviews=[make_sheet_row(FIRST, "1", "5")],
    )
    with mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace:
        assert job(spark, data_dir, out).count() == len(REVIEWS)
    table = warehouse.table("hotel_reviews")
    (added,), (removed,) = table.exchanged_parts([2])
    input_files = {
        file for call in replace.call_args_list for file in call.args[1].inputFiles()
    }
    assert {
        removed in file for file in input_files if "/hotel_reviews/v00000001" in file
    } == {True}
    assert table.scan([added]).count() == 2
    scores_df = spark.table(f"{warehouse.namespace}.hotel_reviews").select(
        "sentiment_score"
    )
    assert tuples(scores_df) == [(None,), (None,), (0.3,)]


def test_streams_process_warehouse_review_changes(spark, warehouse, delivery, out):
    data_dir = delivery(
        raw_reviews=[make_sheet_row(FIRST, "2", "2"), make_sheet_row(THIRD, "2", "4")],
        score_updates=[{"review_id": "10000002", "sentiment_score": -0.5}],
    )
    jobs = [
        totals.stream_hotel_metrics,
        totals.stream_country_stats,
        totals.stream_city_weeks,
        reviews.stream_review_scores,
    ]
    for job in jobs:
        job(spark, data_dir, out)
    review_delivery_upsert(spark, data_dir, out)
    merge_review_scores(spark, data_dir, out)

    metrics_df, countries_df, weekly_df, scores_df = (
        job(spark, data_dir, out) for job in jobs
    )
    assert tuples(metrics_df) == [("2", 2, 3.0, None, 0.0), ("3", 2, 3.0, -0.5, 0.0)]
    assert_same_rows(countries_df.drop("last_ingested_at"), country_stats(spark, out))
    city_counts_df = weekly_df.select("city", "review_count", "negative_count")
    assert tuples(city_counts_df) == [("X", 2, 0), ("Y", 2, 1)]
    assert tuples(scores_df.groupBy("route").count()) == [
        ("compound", 3),
        ("lexicon", 2),
    ]


def test_streams_process_rows_appended_by_fetch_and_enrichment(spark, delivery, out):
    body = '{"results": [{"id": "p", "urls": {"regular": "url"}}]}'
    data_dir = delivery(hotels_core=HOTELS, hotel_photos=[{"hotel_id": "old"}])
    assert photos.stream_search_outcomes(spark, data_dir, out).isEmpty()
    fetch_options = {
        "service": lambda query: (200, body),
        "requests_per_second": 10_000,
    }
    fetch_open_searches(spark, data_dir, out, **fetch_options)
    hourly_stats = photos.stream_search_outcomes(spark, data_dir, out).collect()
    assert sum(row.hits for row in hourly_stats) == len(HOTELS)
    enrich_photos(spark, data_dir, out)
    best_photos_df = photos.stream_best_photo(spark, out, out).select(
        "hotel_id", "photo_url"
    )
    assert tuples(best_photos_df) == [
        ("1", "url"),
        ("2", "url"),
        ("3", "url"),
        ("old", None),
    ]


def test_two_deliveries_load_into_same_warehouse(spark, delivery, out):
    hotels = [{"locationid": hotel_id, "parentgeo": "Hue"} for hotel_id in "12"]
    rows = [
        make_sheet_row("1", "1", "4"),
        make_sheet_row("2", "1", None),
        make_sheet_row(None, "9", "1"),
    ]
    delivery_dirs = [delivery(raw_hotels=hotels[:n], raw_reviews=rows) for n in (1, 2)]
    assert [
        full_refresh(spark, data_dir, out).count() for data_dir in delivery_dirs
    ] == [1, 2]
    for from_mart, expected_count in [(False, 1), (True, 2)]:
        result_df = hotel_search(spark, out, place="hue", from_mart=from_mart)
        assert tuples(result_df.select("hotel_id", "review_count")) == [
            ("1", expected_count),
            ("2", 0),
        ]
    assert tuples(orphan_hotel_ids(spark, out)) == [("hotel_reviews", "9", 1, 1 / 3)]

    for data_dir in (*delivery_dirs, delivery_dirs[0]):
        review_delivery_upsert(spark, data_dir, out)
    quarantined_df = Warehouse(spark, out, out).read("delivered_reviews_without_id")
    assert [
        num_rows for _, num_rows in tuples(quarantined_df.groupBy("load_id").count())
    ] == [1, 1]

    # A completed refresh isn't resumed, since other jobs may have changed its tables.
    dashboard_mart(spark, out, out)
    assert tuples(
        full_refresh(spark, delivery_dirs[1], out).select("review_count")
    ) == [(0,), (2,)]
