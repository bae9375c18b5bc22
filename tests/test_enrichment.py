"""Tests for photo enrichment and search fetching, using stubbed services."""

import io
import json
import urllib.error
from unittest import mock

import pytest

from lodgelens.plans import enrichment
from lodgelens.plans.fetching import fetch_open_searches
from lodgelens.sources.photo_service import MAX_ATTEMPTS, http_service
from lodgelens.sources.warehouse import UnfinishedJob, Warehouse
from tests.support import assert_same_rows, commit_path, stopped_before, tuples

UNTHROTTLED_OPTIONS = {"requests_per_second": 1e6, "workers": 2}


def hotel(hotel_id, name, city=None):
    return {"hotel_id": str(hotel_id), "name": name, "parent_geo": city}


def answer(query, *photo_ids):
    return {
        "query_text": query,
        "body": json.dumps({"results": [{"id": p} for p in photo_ids]}),
    }


def make_search_stub(*queries):
    return lambda query: (
        200,
        json.dumps({"results": [{"id": query}] if query in queries else []}),
    )


def test_takes_top_three_photos_from_first_non_empty_search(spark, given, out):
    data_dir = given(
        hotels_core=[hotel(1, "Sea", "Hue"), hotel(2, "Hill", "Hue"), hotel(3, "Lost")],
        photo_searches=[
            answer("Sea Hue"),
            answer("Sea", *"abcd"),
            answer("Hue hotel", "e"),
        ],
        hotel_photos=[{"hotel_id": "1", "photo_id": "a"}],
    )
    appended_df = enrichment.enrich_photos(spark, data_dir, out)
    assert tuples(
        appended_df.select("hotel_id", "result_rank", "photo_id", "is_fallback")
    ) == [
        ("1", 1, "a", False),
        ("1", 2, "b", False),
        ("1", 3, "c", False),
        ("2", 1, "e", True),
    ]
    warehouse = Warehouse(spark, data_dir, out)
    assert warehouse.read("hotel_photos").count() == 5
    assert tuples(warehouse.read("hotels_without_results")) == [("3", "Lost", None)]


def test_test_mode_appends_nothing_when_first_hotel_has_no_results(spark, given, out):
    data_dir = given(
        hotels_core=[hotel(2, "Sea"), hotel(1, "Lost")],
        photo_searches=[answer("Sea", "a")],
    )
    assert enrichment.enrich_photos_batch(
        spark, data_dir, out, test_mode=True
    ).isEmpty()
    assert Warehouse(spark, data_dir, out).table("hotel_photos").version == 0


def test_enrich_missing_photos_is_idempotent_across_failures_and_reruns(
    spark, awkward_dir, out
):
    warehouse = Warehouse(spark, awkward_dir, out)
    original_df = warehouse.read("hotel_photos")
    with stopped_before("/hotel_photos/_versions/"):
        enrichment.enrich_missing_photos(spark, awkward_dir, out)
    appended_df = enrichment.enrich_missing_photos(spark, awkward_dir, out)
    assert not appended_df.isEmpty()
    assert enrichment.enrich_missing_photos(spark, awkward_dir, out).isEmpty()
    assert_same_rows(warehouse.read("hotel_photos"), original_df.union(appended_df))


def test_upgrade_targets_fallback_only_hotels_and_is_idempotent(spark, given, out):
    fallback_flags = [("1", True), ("2", True), ("2", False), ("3", True)]
    data_dir = given(
        hotels_core=[
            hotel(1, "Sea"),
            hotel(2, "Sea"),
            hotel(3, "Hill"),
            hotel(4, "Sea"),
        ],
        hotel_photos=[
            {"hotel_id": h, "is_fallback": flag} for h, flag in fallback_flags
        ],
        photo_searches=[answer("Sea", "own"), answer("hotel interior", "generic")],
    )
    appended_df = enrichment.upgrade_fallback_photos(spark, data_dir, out)
    assert tuples(appended_df.select("hotel_id", "photo_id")) == [("1", "own")]
    assert enrichment.upgrade_fallback_photos(spark, data_dir, out).isEmpty()


def test_quarantines_malformed_responses_but_not_http_errors(spark, given, out):
    truncated = answer("a", "p")["body"][:-2]
    searches = [
        answer("a"),
        {"query_text": "a", "body": truncated},
        {"query_text": "a", "status_code": 500},
    ]
    data_dir = given(photo_searches=searches)
    assert enrichment.search_results_flatten(spark, data_dir, out).isEmpty()
    quarantined_df = Warehouse(spark, data_dir, out).read("broken_search_responses")
    assert tuples(quarantined_df.select("request_id", "body")) == [(2, truncated)]


def test_fetch_deduplicates_searches_and_resumes_after_failure(spark, given, out):
    data_dir = given(
        hotels_core=[
            hotel(1, "Sea", "Hue"),
            hotel(2, "Hill", "Hue"),
            hotel(3, "Old", "Hue"),
        ],
        photo_searches=[answer("Old Hue"), answer("Old")],
    )
    service = make_search_stub("Sea Hue", "Hue hotel")
    with stopped_before(commit_path("photo_searches", 3)):
        fetch_open_searches(
            spark, data_dir, out, service=service, **UNTHROTTLED_OPTIONS
        )
    fetch_open_searches(spark, data_dir, out, service=service, **UNTHROTTLED_OPTIONS)

    warehouse = Warehouse(spark, data_dir, out)
    search_log = warehouse.read("photo_searches").collect()
    expected_queries = ["Hill", "Hill Hue", "Hue hotel", "Old", "Old Hue", "Sea Hue"]
    assert sorted(row.query_text for row in search_log) == expected_queries
    assert len({row.request_id for row in search_log}) == len(search_log)
    assert warehouse.last_report("fetch_open_searches")["finished"]
    assert enrichment.enrich_photos(spark, data_dir, out).count() == 3


def test_fetch_respects_rate_limit_across_workers_and_batches(spark, given):
    names = [f"Inn {i}" for i in range(40)]
    data_dir = given(hotels_core=[hotel(name, name) for name in names])
    limits = {"requests_per_second": 10, "workers": 4, "searches_per_wave": 30}
    requests_df = fetch_open_searches(
        spark, data_dir, service=make_search_stub(*names), **limits
    )
    timestamps = [row.requested_at.timestamp() for row in requests_df.collect()]
    assert len(timestamps) == len(names)
    assert (
        max(sum(start <= t < start + 1.95 for t in timestamps) for start in timestamps)
        <= 20
    )


@pytest.mark.parametrize("response", [(403, "Rate Limit Exceeded"), (None, None)])
def test_fetch_logs_failures_and_aborts_when_service_is_unavailable(
    spark, given, out, response
):
    data_dir = given(hotels_core=[hotel(i, f"Inn {i}") for i in range(100)])
    with pytest.raises(UnfinishedJob, match="100 searches still open"):
        fetch_open_searches(
            spark, data_dir, out, service=lambda query: response, **UNTHROTTLED_OPTIONS
        )
    requests_df = Warehouse(spark, data_dir, out).read("photo_searches")
    attempts = (
        requests_df.groupBy("query_text", "status_code", "body").count().collect()
    )
    assert 0 < len(attempts) <= 10
    assert {tuple(row)[1:] for row in attempts} == {(*response, MAX_ATTEMPTS)}
    assert not Warehouse(spark, data_dir, out).last_report("fetch_open_searches")[
        "finished"
    ]


def test_http_service_handles_success_http_error_and_timeout():
    ok_response = mock.MagicMock(status=200, read=lambda: "ảnh".encode())
    http_error = urllib.error.HTTPError(
        "url", 403, "Forbidden", {}, io.BytesIO(b"slow down")
    )
    # The access key is a dummy value.
    search = http_service("https://photos.example/search", "made-up-key")
    responses = [ok_response, http_error, TimeoutError()]
    with mock.patch("urllib.request.urlopen", side_effect=responses) as urlopen:
        assert [search("Sea & Sun") for _ in range(3)] == [
            (200, "ảnh"),
            (403, "slow down"),
            (None, None),
        ]
    url = "https://photos.example/search?query=Sea+%26+Sun&per_page=3&client_id=made-up-key"
    urlopen.assert_called_with(url, timeout=10)
