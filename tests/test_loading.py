"""Tests for the warehouse tables written by the load, delivery and cleaning jobs."""

import pyarrow.parquet as pq
import pytest

from lodgelens import schemas
from lodgelens.plans import cleaning, deliveries, loading
from lodgelens.plans.base_tables import create_base_tables
from lodgelens.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    commit_path,
    stopped_before,
    tuples,
    utc,
)


@pytest.fixture
def warehouse(spark, awkward_dir, out):
    return Warehouse(spark, awkward_dir, out)


def test_create_base_tables_registers_typed_tables_and_is_idempotent(
    spark, awkward_dir, out, warehouse
):
    first_result = create_base_tables(spark, awkward_dir, out).toArrow()
    assert_same_rows(create_base_tables(spark, awkward_dir, out), first_result)
    for name, schema in schemas.BASE_TABLES.items():
        table_df = spark.table(f"{warehouse.namespace}.{name}")
        assert table_df.schema == schema
        assert_same_rows(table_df, pq.read_table(f"{awkward_dir}/{name}.parquet"))


def test_no_base_table_is_replaced_if_any_input_is_malformed(spark, given, out):
    data_dir = given()
    pq.write_table(
        make_arrow_table("hotel_photos", []).drop_columns("likes"),
        f"{data_dir}/hotel_photos.parquet",
    )
    with pytest.raises(schemas.SchemaError, match="hotel_photos: likes is missing"):
        create_base_tables(spark, data_dir, out)
    assert Warehouse(spark, data_dir, out).table("hotels_core").version == 0


@pytest.mark.parametrize(
    "job, table",
    [(loading.load_hotels, "hotels_core"), (loading.load_reviews, "hotel_reviews")],
)
def test_load_overwrites_table_and_reports_row_count(
    spark, awkward_dir, out, warehouse, job, table
):
    loaded_df = job(spark, awkward_dir, out)
    assert warehouse.read(table).schema == schemas.BASE_TABLES[table]
    assert_same_rows(warehouse.read(table), loaded_df.drop("row_no"))
    assert warehouse.last_report(job.__name__) == {"rows_loaded": loaded_df.count()}


def test_full_load_writes_hotels_reviews_and_metrics(spark, given, out):
    data_dir = given(
        raw_hotels=[{"locationid": "1.0"}, {"locationid": "2"}],
        raw_reviews=[
            {"id": "a", "locationid": " 1", "rating": "4"},
            {"id": "", "locationid": "1", "rating": "5.0"},
            {"id": "b", "locationid": "unlisted"},
        ],
    )
    run_at = utc(2026, 5, 1, 12)
    merged_at = utc(2026, 5, 1, 18)
    loading.load_and_rate_hotels(
        spark, data_dir, out, run_at=run_at, merged_at=merged_at
    )
    warehouse = Warehouse(spark, data_dir, out)
    hotels_df = spark.table(f"{warehouse.namespace}.hotels_core")
    assert tuples(
        hotels_df.select("hotel_id", "review_count", "average_rating", "last_updated")
    ) == [
        ("1", 1, 4.5, merged_at),
        ("2", None, None, run_at),
    ]
    assert tuples(warehouse.read("hotel_metrics")) == [
        ("1", 1, 4.5),
        ("unlisted", 1, None),
    ]
    expected_counts = {"hotels_core": 2, "hotel_reviews": 3, "hotel_metrics": 2}
    assert warehouse.last_report("load_and_rate_hotels") == expected_counts


def test_quarantine_keeps_raw_values_and_casts_accepted_rows(spark, given, out):
    valid_row = {"id": "1", "locationid": "7.0", "rating": "5", "staydate": " "}
    data_dir = given(
        raw_hotels=[{"locationid": "7"}],
        raw_reviews=[valid_row | {"rating": "6", "createddate": "soon"}, valid_row],
    )
    deliveries.review_load_quarantine(spark, data_dir, out)
    warehouse = Warehouse(spark, data_dir, out)
    assert tuples(
        warehouse.read("quarantined_reviews").select("createddate", "reasons")
    ) == [("soon", ["rating_out_of_range", "bad_date", "superseded"])]
    assert tuples(warehouse.read("accepted_reviews").select("hotel_id", "rating")) == [
        ("7", 5)
    ]


def test_accepted_only_upsert_ignores_invalid_updates(spark, given):
    data_dir = given(
        hotels_core=[{"hotel_id": "7"}],
        hotel_reviews=[{"review_id": review_id, "rating": 3} for review_id in "ab"],
        raw_reviews=[
            {"id": "a", "locationid": "7", "rating": "five"},
            {"id": "b", "locationid": "7", "rating": "5"},
        ],
    )
    merged_df = deliveries.review_delivery_upsert(spark, data_dir, accepted_only=True)
    outcomes = tuples(merged_df.select("review_id", "rating", "action"))
    assert outcomes == [("a", 3, "kept"), ("b", 5, "replaced")]


@pytest.mark.parametrize(
    "job, table, quarantine",
    [
        (
            deliveries.review_delivery_upsert,
            "hotel_reviews",
            "delivered_reviews_without_id",
        ),
        (
            deliveries.hotel_delivery_upsert,
            "hotels_core",
            "delivered_hotels_without_id",
        ),
    ],
)
def test_delivery_upsert_is_idempotent(
    spark, awkward_dir, out, warehouse, job, table, quarantine
):
    merged_df = job(spark, awkward_dir, out)
    action_counts = dict(merged_df.groupBy("action").count().collect())
    num_quarantined = warehouse.read(quarantine).count()
    assert num_quarantined
    assert warehouse.last_report(job.__name__) == {
        **action_counts,
        "quarantined": num_quarantined,
    }
    job(spark, awkward_dir, out)
    assert_same_rows(warehouse.read(table), merged_df.drop("action"))


@pytest.mark.parametrize(
    "job, table, quarantine, key",
    [
        (cleaning.review_dedup, "hotel_reviews", "reviews_without_id", "review_id"),
        (cleaning.photo_dedup, "hotel_photos", "photos_without_id", "photo_id"),
    ],
)
def test_dedup_quarantines_all_null_id_rows_across_failures_and_reruns(
    spark, awkward_dir, out, warehouse, job, table, quarantine, key
):
    original_df = warehouse.read(table)
    with stopped_before(commit_path(table, 1)):
        job(spark, awkward_dir, out)
    assert_same_rows(warehouse.read(table), original_df)

    job(spark, awkward_dir, out)
    deduplicated_df = warehouse.read(table)
    assert deduplicated_df.exceptAll(original_df).isEmpty()
    assert {row.copies for row in job(spark, awkward_dir, out).collect()} == {1}
    assert_same_rows(warehouse.read(table), deduplicated_df)
    assert_same_rows(warehouse.read(quarantine), original_df.filter(f"{key} IS NULL"))
