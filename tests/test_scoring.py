"""Test the tables and reports that the scoring and metrics jobs write to the warehouse."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from lodgelens import schemas
from lodgelens.plans import scoring, scoring_sql
from lodgelens.plans.languages import language_detect
from lodgelens.plans.metrics import upsert_hotel_metrics
from lodgelens.plans.score_feed import merge_review_scores
from lodgelens.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    commit_path,
    query_duckdb,
    frame,
    stopped_before,
    tuples,
    utc,
)


@pytest.fixture
def warehouse(spark, awkward_dir, out):
    return Warehouse(spark, awkward_dir, out)


@pytest.mark.parametrize("job", [scoring.score_reviews, merge_review_scores])
def test_job_updates_only_scores_and_is_idempotent(
    spark, awkward_dir, out, warehouse, job
):
    before_df = warehouse.read("hotel_reviews")
    result = job(spark, awkward_dir, out).drop("route", "matched")
    after_df = warehouse.read("hotel_reviews")
    assert after_df.schema == schemas.REVIEWS
    assert_same_rows(
        after_df.drop("sentiment_score"), before_df.drop("sentiment_score")
    )
    assert_same_rows(after_df.select(result.columns), result)
    job(spark, awkward_dir, out)
    assert_same_rows(warehouse.read("hotel_reviews"), after_df)


def test_scoring_supports_full_rules_and_stored_detector(spark, given, out):
    texts = [("en", "the food :)"), ("vi", "mon an ngon"), (None, "an ngon")]
    data_dir = given(
        hotel_reviews=[
            {
                "review_id": str(n),
                "language": code,
                "text": text,
                "created_date": date(2024, 1, 1),
            }
            for n, (code, text) in enumerate(texts)
        ]
    )

    def compute_scores(**options):
        scored_df = scoring.score_reviews(spark, data_dir, out, **options)
        return [
            score
            for _, score in tuples(scored_df.select("review_id", "sentiment_score"))
        ]

    assert compute_scores() == [0, 0.467, 0]
    language_detect(spark, data_dir, out)
    assert compute_scores(full_rules=True, use_detector=True) == [0.459, 0.467, 0.467]


def test_unmatched_updates_are_reported(spark, given, out):
    updates = [
        {"review_id": review_id, "sentiment_score": 1.0}
        for review_id in ("1", "2", None)
    ]
    data_dir = given(
        hotel_reviews=[{"review_id": "1"}, {"review_id": None}], score_updates=updates
    )
    merge_review_scores(spark, data_dir, out)
    report = Warehouse(spark, data_dir, out).last_report("merge_review_scores")
    assert report == {"reviews_matched": 1, "updates_unmatched": 2}


def test_refresh_is_noop_without_review_text(spark, given, out):
    data_dir = given(
        hotel_reviews=[{"review_id": "1", "hotel_id": "h", "rating": 5}],
        prior_metrics=[{"hotel_id": "h", "review_count": 9}],
    )
    assert tuples(scoring.sentiment_refresh(spark, data_dir, out)) == [
        ("h", 9, None, None, None)
    ]
    assert Warehouse(spark, data_dir, out).table("hotel_reviews").version == 0


def test_refresh_recovers_from_interruption_between_merges(
    spark, awkward_dir, out, warehouse
):
    with stopped_before(commit_path("hotel_metrics", 1)):
        scoring.sentiment_refresh(spark, awkward_dir, out)
    scoring.sentiment_refresh(spark, awkward_dir, out)
    expected = query_duckdb(awkward_dir, scoring_sql.METRICS_AFTER_SCORING)
    assert_same_rows(warehouse.read("hotel_metrics"), expected)
    reviews_df = warehouse.read("hotel_reviews")
    report = warehouse.last_report("sentiment_refresh")
    assert report["reviews_fetched"] == reviews_df.dropna(subset="text").count()
    assert (
        report["hotels_aggregated"] == reviews_df.select("hotel_id").distinct().count()
    )


def test_metrics_upsert_adds_only_missing_columns(spark, given, out):
    data_dir = given()
    partial_df = frame(
        spark,
        "hotel_id string, review_count bigint, positive_ratio double",
        ("h", 1, 0.5),
    )
    Warehouse(spark, data_dir, out).table("hotel_metrics").replace(partial_df)
    evolved_df = upsert_hotel_metrics(spark, data_dir, out).select(
        schemas.METRICS.names
    )
    assert (evolved_df.schema, tuples(evolved_df)) == (
        schemas.METRICS,
        [("h", 1, None, None, 0.5)],
    )


def test_metrics_upsert_creates_missing_table(spark, tmp_path):
    scores = (0.3, 0.31, None, -1.0)
    reviews = make_arrow_table(
        "hotel_reviews", [{"hotel_id": "h", "sentiment_score": s} for s in scores]
    )
    pq.write_table(reviews, tmp_path / "hotel_reviews.parquet")
    (row,) = upsert_hotel_metrics(spark, str(tmp_path)).collect()
    assert (row.review_count, row.positive_ratio, row.action) == (4, 0.25, "inserted")


@pytest.mark.parametrize(
    "limit, ids", [(2, ["10", "10", "2"]), (0, ["10", "10", "2", "3"])]
)
def test_limit_selects_smallest_ids_including_duplicates(spark, given, limit, ids):
    reviews = [
        {"review_id": review_id, "text": "tốt"}
        for review_id in ("3", "10", "2", "10", None)
    ]
    data_dir = given(hotel_reviews=[{"review_id": "1"}, *reviews])
    trial_df = scoring.sentiment_trial_run(spark, data_dir, limit=limit)
    scored_df = scoring.score_reviews(spark, data_dir, limit=limit).dropna(
        subset="sentiment_score"
    )
    for result in (trial_df, scored_df):
        assert sorted(row.review_id for row in result.collect()) == ids


def test_backfill_skips_completed_months_on_resume(spark, awkward_dir, out, warehouse):
    before_df = warehouse.read("hotel_reviews")
    with stopped_before("_journals/score_backfill/00000003"):
        scoring.score_backfill(spark, awkward_dir, out)
    completed_months = warehouse.journal("score_backfill").last["months"]
    assert list(completed_months) == ["1969-12-01", "2025-01-01"]

    scored_df = scoring.score_backfill(spark, awkward_dir, out, rows_per_step=1)
    assert (
        completed_months.items()
        < warehouse.journal("score_backfill").last["months"].items()
    )
    assert_same_rows(
        scored_df, query_duckdb(awkward_dir, scoring_sql.BACKFILLED_SCORES)
    )
    monthly_counts = {
        str(month): count
        for month, count in scored_df.groupBy("load_month").count().collect()
    }
    assert warehouse.last_report("score_backfill") == {
        "scored_per_month": monthly_counts
    }
    after_df = warehouse.read("hotel_reviews")
    assert_same_rows(
        after_df.drop("sentiment_score"), before_df.drop("sentiment_score")
    )
    assert before_df.dropna(subset="sentiment_score").exceptAll(after_df).isEmpty()
    assert scoring.score_backfill(spark, awkward_dir, out).isEmpty()


def test_backfill_distributes_skewed_month_across_tasks(spark, given):
    months = [1, 2] + [3] * 4_000
    reviews = [
        {"review_id": str(n), "text": "tốt", "ingested_at": utc(2025, month, 1)}
        for n, month in enumerate(months)
    ]
    scored_df = scoring.score_backfill(spark, given(hotel_reviews=reviews))
    rows_per_file_df = (
        scored_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    sizes = [size for _, size in rows_per_file_df.collect()]
    assert sum(sizes) == len(months)
    assert max(sizes) < 1.5 * len(months) / spark.sparkContext.defaultParallelism


def test_backfill_scores_late_arriving_reviews_in_completed_month(spark, given, out):
    reviews = [
        {"review_id": str(m), "text": "tốt", "ingested_at": utc(2025, m, 1)}
        for m in (1, 2)
    ]
    data_dir = given(hotel_reviews=reviews)
    with stopped_before("_journals/score_backfill/00000002"):
        scoring.score_backfill(spark, data_dir, out, rows_per_step=1)
    updated_reviews = make_arrow_table(
        "hotel_reviews", [*reviews, reviews[0] | {"review_id": "3"}]
    )
    pq.write_table(updated_reviews, Path(data_dir) / "hotel_reviews.parquet")
    scoring.score_backfill(spark, data_dir, out)
    stored_df = Warehouse(spark, data_dir, out).read("hotel_reviews")
    assert tuples(stored_df.select("review_id", "sentiment_score")) == [
        (n, 0.667) for n in "123"
    ]
