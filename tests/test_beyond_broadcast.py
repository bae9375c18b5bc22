"""Tests that jobs with size-based broadcast joins return the same rows above the broadcast limit."""

import pytest

from lodgelens.operators import joins
from lodgelens.plans import cleaning, deliveries, enrichment, mart, opinions, score_feed
from lodgelens.streaming import alerts, reviews
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import assert_same_rows, query_duckdb, settings


@pytest.mark.parametrize(
    "job",
    [
        cleaning.review_dedup,
        deliveries.review_delivery_upsert,
        deliveries.review_load_quarantine,
        enrichment.enrich_photos_batch,
        mart.hotel_search,
        opinions.helpful_reviews,
        score_feed.merge_review_scores,
        reviews.stream_score_merge,
        alerts.stream_negative_runs,
    ],
    ids=lambda job: job.__name__,
)
def test_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        joins.F, "broadcast", lambda df: pytest.fail("nothing is small enough")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            job(spark, awkward_dir),
            query_duckdb(awkward_dir, REFERENCE_SQL_BY_JOB[job]),
        )
