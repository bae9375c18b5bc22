"""Streaming results match batch results regardless of row order, batching or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgelens.plans.scoring import score_backfill
from lodgelens.sources.warehouse import Warehouse
from lodgelens.streaming import alerts, photos, reviews, totals
from lodgelens.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    stopped_before,
    tuples,
    utc,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Maps each streaming job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    reviews.stream_review_load: ("raw_reviews", "current_reviews"),
    reviews.stream_review_scores: ("hotel_reviews", "review_scores"),
    reviews.stream_score_merge: ("score_updates", "applied_scores"),
    totals.stream_hotel_metrics: ("hotel_reviews", "counted_reviews"),
    totals.stream_country_stats: ("hotel_reviews", "live_country_stats"),
    totals.stream_city_weeks: ("hotel_reviews", "city_weeks"),
    alerts.stream_negative_runs: ("hotel_reviews", "negative_runs"),
    photos.stream_best_photo: ("hotel_photos", "cover_photos"),
    photos.stream_search_outcomes: ("photo_searches", "search_outcomes"),
}


class LandingDirectory:
    """A data directory where one streaming source table arrives one file at a time."""

    def __init__(self, folder: Path, source_table: str, **static_tables: list[dict]):
        self.data_dir = str(folder)
        self._streamed = source_table
        self._folder = folder / f"{source_table}.parquet"
        self._folder.mkdir(parents=True)
        for name, rows in static_tables.items():
            pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")

    def deliver(self, rows: list[dict]) -> None:
        name = f"{len(list(self._folder.iterdir()))}.parquet"
        temp_path = self._folder.parent / "draft"
        pq.write_table(make_arrow_table(self._streamed, rows), temp_path)
        temp_path.rename(self._folder / name)


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash before the batch was committed."""
    (commits_dir,) = Path(output_dir).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_stream_matches_batch_after_restart_and_replay(
    spark, tmp_path, out, job
):
    source, last_sink = STREAMS[job]
    tables = generate_edge_case_tables()
    rows = make_arrow_table(source, tables.pop(source)).to_pylist()
    random.Random(2).shuffle(rows)
    landing = LandingDirectory(tmp_path / "inbox", source, **tables)
    first_split = len(rows) // 2
    second_split = len(rows) * 9 // 10

    landing.deliver(rows[:first_split])
    job(spark, landing.data_dir, out, pace=ONE_FILE_PER_BATCH)
    landing.deliver(rows[first_split:second_split])
    with stopped_before(f"/{last_sink}/_versions/"):
        job(spark, landing.data_dir, out, pace=ONE_FILE_PER_BATCH)
    landing.deliver(rows[second_split:])
    job(spark, landing.data_dir, out, pace=ONE_FILE_PER_BATCH)
    remove_last_checkpoint_commit(out)

    result = job(spark, landing.data_dir, out, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(result, query_duckdb(landing.data_dir, REFERENCE_SQL_BY_JOB[job]))


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, out):
    landing = LandingDirectory(tmp_path / "inbox", "hotel_reviews")
    with ThreadPoolExecutor() as pool:
        trigger = Pace(every="200 milliseconds")
        future = pool.submit(
            totals.stream_country_stats, spark, landing.data_dir, out, pace=trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for _ in range(2):
                landing.deliver([{"hotel_id": "h", "language": "vi"}])
                # The first wait can return early if a trigger listed files just before delivery.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert tuples(future.result().drop("last_ingested_at")) == [("h", "Vietnam", 2)]


def test_duplicate_delivery_is_loaded_and_quarantined_once(spark, tmp_path, out):
    landing = LandingDirectory(tmp_path / "inbox", "raw_reviews")
    for _ in range(2):
        landing.deliver([{"row_no": 9, "id": "1"}, {"row_no": 8, "id": " "}])
    landing.deliver([{"row_no": 3, "id": "1.0", "text": "older"}])
    loaded = reviews.stream_review_load(
        spark, landing.data_dir, out, pace=ONE_FILE_PER_BATCH
    )
    assert tuples(loaded.select("row_no", "text")) == [(9, None)]
    assert Warehouse(spark, out, out).read("streamed_reviews_without_id").count() == 1


def test_stream_allows_header_whitespace_but_rejects_missing_columns(
    spark, tmp_path, out
):
    folder = tmp_path / "raw_reviews.parquet"
    folder.mkdir()
    for index, renames in enumerate(
        [{"locationid": "locationId ", "text": " text "}, {}]
    ):
        sheet = make_arrow_table(
            "raw_reviews", [{"id": str(index), "locationid": "7", "text": "hi"}]
        )
        pq.write_table(
            sheet.rename_columns(renames), folder / f"sheet [{index}].parquet"
        )
    loaded = reviews.stream_review_load(spark, str(tmp_path), out)
    assert tuples(loaded.select("review_id", "hotel_id", "text")) == [
        (n, "7", "hi") for n in "01"
    ]
    pq.write_table(sheet.drop_columns("text"), folder / "short.parquet")
    with pytest.raises(Exception, match="text is missing"):
        reviews.stream_review_load(spark, str(tmp_path), out)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_missing_source_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match=STREAMS[job][0]):
        job(spark, str(tmp_path))


def test_batch_jobs_can_process_streamed_reviews(spark, tmp_path, out):
    landing = LandingDirectory(tmp_path / "inbox", "raw_reviews", english_lexicon=[])
    landing.deliver([{"row_no": n, "id": str(n), "text": "tốt"} for n in (1, 2, 3)])
    reviews.stream_review_load(spark, landing.data_dir, out, table="hotel_reviews")
    score_backfill(spark, landing.data_dir, out)
    landing.deliver([{"row_no": 4, "id": "2", "text": "tệ"}])
    reviews.stream_review_load(spark, landing.data_dir, out, table="hotel_reviews")
    assert score_backfill(spark, landing.data_dir, out).count() == 1
    stored = (
        Warehouse(spark, out, out)
        .read("hotel_reviews")
        .select("review_id", "sentiment_score")
    )
    assert tuples(stored) == [("1", 0.667), ("2", -0.667), ("3", 0.667)]


def test_update_reassigns_review_to_another_hotel(spark, tmp_path, out):
    landing = LandingDirectory(tmp_path / "inbox", "hotel_reviews")
    for day, hotel, rating, score in [
        (1, "a", 1, -0.5),
        (3, "b", 4, None),
        (2, "c", 5, 0.9),
    ]:
        version = {"hotel_id": hotel, "rating": rating, "sentiment_score": score}
        landing.deliver(
            [{"review_id": "1", "ingested_at": utc(2025, 1, day), **version}]
        )
        metrics = totals.stream_hotel_metrics(spark, landing.data_dir, out)
    assert tuples(metrics) == [("b", 1, 4.0, None, 0.0)]


def test_late_review_merges_two_negative_runs(spark, tmp_path, out):
    def ingest_and_get_runs(*days):
        negative = {"hotel_id": "h", "sentiment_score": -0.5}
        landing.deliver(
            [
                negative | {"review_id": str(d), "created_date": date(2025, 1, d)}
                for d in days
            ]
        )
        runs = alerts.stream_negative_runs(spark, landing.data_dir, out).collect()
        return sorted(
            (run.first_date.day, run.last_date.day, run.review_count) for run in runs
        )

    landing = LandingDirectory(tmp_path / "inbox", "hotel_reviews")
    assert ingest_and_get_runs(2, 3, 4, 18, 19, 20, 28) == [(2, 4, 3), (18, 20, 3)]
    assert ingest_and_get_runs(1) == [(1, 4, 4), (18, 20, 3)]
    assert ingest_and_get_runs(11) == [(1, 20, 8)]
