"""Tests for recurring refresh, the live mart and listing consolidation on a persistent warehouse."""

from unittest import mock

import pytest

from lodgelens.plans import refresh
from lodgelens.plans.base_tables import create_base_tables
from lodgelens.plans.consolidation import consolidate_listings
from lodgelens.plans.deliveries import hotel_delivery_upsert, review_delivery_upsert
from lodgelens.plans.enrichment import enrich_missing_photos
from lodgelens.plans.live_mart import LIVE_VIEW, create_live_mart
from lodgelens.plans.mart import MART_VIEW, dashboard_mart
from lodgelens.plans.origins import country_stats
from lodgelens.plans.scoring import score_backfill
from lodgelens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    commit_path,
    count_rows_read,
    stopped_before,
    tuples,
    write_tables,
)

LOCATION_DEFAULTS = {"parent_geo": "X", "latitude": 16.0, "longitude": 108.0}
REVIEW_DEFAULTS = {"language": "en", "text": "fine", "sentiment_score": 0.9}
INITIAL_TABLES = {
    "hotels_core": [
        LOCATION_DEFAULTS | {"hotel_id": "1", "name": "Sea Inn"},
        LOCATION_DEFAULTS | {"hotel_id": "2", "name": "SEA-INN"},
        LOCATION_DEFAULTS | {"hotel_id": "3", "name": "Hill Inn"},
    ],
    "hotel_reviews": [
        REVIEW_DEFAULTS | {"review_id": "10000001", "hotel_id": "1", "rating": 5},
        *[REVIEW_DEFAULTS | {"review_id": "20000001", "hotel_id": "2", "rating": 2}]
        * 2,
        REVIEW_DEFAULTS
        | {"review_id": "30000001", "hotel_id": "unlisted", "rating": 1},
    ],
    "hotel_photos": [
        {"hotel_id": "1", "url_regular": "plain", "likes": 1},
        {"hotel_id": "2", "url_regular": "liked", "likes": 9},
    ],
}


def read_catalog_rows(warehouse, name, *columns):
    return tuples(
        warehouse.spark.table(f"{warehouse.namespace}.{name}").select(*columns)
    )


def test_interrupted_delivery_resumes_and_next_with_same_timestamp_applies(
    spark, tmp_path, out
):
    edited = {
        "id": "10000001",
        "locationid": "3",
        "rating": "4",
        "language": "vi",
        "text": "tốt",
    }
    first_dir = write_tables(
        tmp_path / "first", **INITIAL_TABLES, raw_reviews=[edited, {"text": "no id"}]
    )
    warehouse = Warehouse(spark, out, out)
    metric_cols = ("review_count", "average_rating_filled")

    with stopped_before(commit_path("hotel_dashboard", 2)):
        refresh.delivery_refresh(spark, first_dir, out)
    assert read_catalog_rows(warehouse, MART_VIEW, "hotel_id", *metric_cols)[0] == (
        "1",
        1,
        5.0,
    )
    assert ("3", 1) in read_catalog_rows(
        warehouse, "hotel_metrics", "hotel_id", "review_count"
    )
    with mock.patch.object(
        refresh, "review_delivery_upsert", side_effect=AssertionError
    ):
        refresh.delivery_refresh(spark, first_dir, out)
    expected = [("1", 0, 3.0), ("2", 2, 2.0), ("3", 1, 4.0)]
    assert read_catalog_rows(warehouse, MART_VIEW, "hotel_id", *metric_cols) == expected

    rows = [edited | {"id": "40000001", "rating": "1"}, {"text": "no id either"}]
    mart = refresh.delivery_refresh(
        spark, write_tables(tmp_path / "second", raw_reviews=rows), out
    )
    assert tuples(mart.filter("hotel_id = '3'").select(*metric_cols)) == [(2, 2.5)]
    quarantined = read_catalog_rows(warehouse, "delivered_reviews_without_id", "text")
    assert quarantined == [("no id",), ("no id either",)]
    assert warehouse.read("hotel_reviews").filter("sentiment_score IS NULL").isEmpty()
    assert_same_rows(warehouse.read("hotel_country_stats"), country_stats(spark, out))


def test_score_backfill_after_delivery_does_not_scan_scored_reviews(spark, given, out):
    scored = [
        REVIEW_DEFAULTS | {"review_id": str(10_000_000 + index)}
        for index in range(2_000)
    ]
    edited = {"id": "10000001", "language": "vi", "text": "tốt"}
    data_dir = given(hotel_reviews=scored, raw_reviews=[edited])
    with stopped_before("_journals/score_backfill/"):
        refresh.delivery_refresh(spark, data_dir, out)
    assert 0 < count_rows_read(spark, lambda: score_backfill(spark, data_dir, out)) < 10
    reviews = Warehouse(spark, out, out).read("hotel_reviews")
    assert tuples(reviews.groupBy("sentiment_score").count()) == [
        (0.667, 1),
        (0.9, 1_999),
    ]


def test_partitioning_unscored_reviews_preserves_rows_and_reports(
    spark, awkward_dir, out
):
    def run_pipeline(output_dir, partition_unscored):
        job_args = (spark, awkward_dir, output_dir)
        warehouse = Warehouse(spark, output_dir, output_dir)
        create_base_tables(*job_args)
        merged = review_delivery_upsert(*job_args, unscored_apart=partition_unscored)
        results = merged, score_backfill(*job_args), warehouse.read("hotel_reviews")
        reports = map(
            warehouse.last_report, ("review_delivery_upsert", "score_backfill")
        )
        return [*map(tuples, results), *reports]

    assert run_pipeline(f"{out}_apart", True) == run_pipeline(out, False)


def test_photo_enrichment_scans_for_missing_photos_once(spark, given, out):
    photos = [{"hotel_id": "1"}] * 2_000
    data_dir = given(
        hotels_core=INITIAL_TABLES["hotels_core"] * 2 + [{}], hotel_photos=photos
    )
    assert (
        count_rows_read(spark, lambda: enrich_missing_photos(spark, data_dir, out))
        < 2_100
    )
    unmatched_hotels = Warehouse(spark, out, out).read("hotels_without_results")
    assert tuples(unmatched_hotels.select("hotel_id")) == [("2",), ("3",)]


def test_live_mart_matches_published_mart_after_upsert(spark, given, out):
    data_dir = given(
        **INITIAL_TABLES, raw_hotels=[{"locationid": "4", "parentgeo": "X"}]
    )
    assert (
        tuples(create_live_mart(spark, data_dir, out).select("review_count"))
        == [(0,)] * 3
    )
    hotel_delivery_upsert(spark, data_dir, out)
    published = dashboard_mart(spark, data_dir, out)
    view = f"{Warehouse(spark, out, out).namespace}.{LIVE_VIEW}"
    assert spark.catalog.getTable(view).tableType == "VIEW"
    assert published.count() == 4
    assert_same_rows(spark.table(view), published)


def test_interrupted_consolidation_resumes_and_later_runs_update_canonical_ids(
    spark, given, out
):
    duplicate = {
        "locationid": "0",
        "name": "Sea Inn",
        "latitude": "16",
        "longitude": "108",
    }
    data_dir = given(**INITIAL_TABLES, raw_hotels=[duplicate])
    warehouse = Warehouse(spark, data_dir, out)
    with stopped_before(commit_path("hotel_metrics", 1)):
        consolidate_listings(spark, data_dir, out)
    consolidated = consolidate_listings(spark, data_dir, out).drop("average_sentiment")
    assert tuples(consolidated) == [
        ("1", 2, 2, 1, 3, 3.0, 1.0, "liked"),
        ("3", 1, 0, 0, 0, None, None, None),
    ]
    assert tuples(consolidate_listings(spark, data_dir, out))[0][:5] == (
        "1",
        1,
        0,
        0,
        3,
    )

    hotel_delivery_upsert(spark, data_dir, out)
    assert tuples(consolidate_listings(spark, data_dir, out))[0][:5] == (
        "0",
        2,
        3,
        2,
        3,
    )
    retired = warehouse.read("retired_listings").select("hotel_id", "canonical_id")
    assert tuples(retired) == [("1", "0"), ("2", "0")]
    review_hotel_ids = warehouse.read("hotel_reviews").select("hotel_id")
    assert tuples(review_hotel_ids) == [("0",)] * 3 + [("unlisted",)]


def test_row_count_mismatch_aborts_commit(spark, out):
    table = Warehouse(spark, out, out).table("t")
    table.replace(spark.range(3))
    with pytest.raises(RuntimeError, match="2 rows, not 3"):
        table.replace(spark.range(2), expected_rows=3)
    assert Warehouse(spark, out, out).read("t").count() == 3
