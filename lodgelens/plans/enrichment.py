"""Enrich hotels with photos from the photo search log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_and, col, explode, isnotnull, isnull, when

from lodgelens.clock import DEFAULT_RUN_AT
from lodgelens.functions.documents import is_json_object
from lodgelens.operators import photos
from lodgelens.operators.joins import lookup_join, prefilter
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage


def _append_photos(
    warehouse: Warehouse,
    job_name: str,
    hotels: DataFrame,
    responses: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Append the hotels' photos in one commit, record unmatched hotels, and return the new rows."""
    new_photos = photos.build_photo_rows(
        photos.choose_queries(hotels, responses), responses, run_at
    )
    appended = warehouse.table("hotel_photos").append(new_photos)
    matched_ids = appended.frame.select("hotel_id").distinct()
    unmatched = lookup_join(hotels, matched_ids, "hotel_id", "left_anti")
    unmatched_result = warehouse.table("hotels_without_results").replace(unmatched)
    warehouse.report(
        job_name,
        photos_appended=appended.rows,
        hotels_without_results=unmatched_result.rows,
    )
    return appended.frame


def enrich_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    per_hotel: int = photos.PHOTOS_PER_HOTEL,
) -> DataFrame:
    """Append photos for every hotel, from the first of its four search queries that has results.

    The query order is name and city, name, city, then a generic query; photos from the last two
    are marked as fallbacks. Photos already stored are appended again, and hotels with no results
    are written to ``hotels_without_results``. Returns the appended rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    hotels = photos.filter_searchable_hotels(warehouse.read("hotels_core"))
    responses = photos.get_latest_responses(warehouse.read("photo_searches"), per_hotel)
    return _append_photos(warehouse, "enrich_photos", hotels, responses, run_at)


def enrich_photos_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    limit: int = 20,
    test_mode: bool = False,
) -> DataFrame:
    """Append photos for the first ``limit`` hotels by id, or at most one hotel in ``test_mode``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    hotels = photos.filter_searchable_hotels(warehouse.read("hotels_core"))
    batch = stage(
        hotels.orderBy(*hotels.columns).limit(min(limit, 1) if test_mode else limit)
    )
    fallback_queries = array(*photos.build_fallback_queries().values())
    queries = batch.frame.select(explode(fallback_queries).alias("query_text"))
    search_log = warehouse.read("photo_searches")
    searches = prefilter(
        search_log, queries, "query_text", batch.rows * len(photos.RUNGS)
    )
    responses = photos.get_latest_responses(searches)
    return _append_photos(
        warehouse, "enrich_photos_batch", batch.frame, responses, run_at
    )


def enrich_missing_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Backfill photos for hotels that have none. The job is idempotent."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    pending = photos.deduplicate_searchable_hotels(warehouse.read("hotels_core"))
    photo_table = warehouse.table("hotel_photos")
    if photo_table.exists():
        pending = pending.join(
            photo_table.read().select("hotel_id").distinct(), "hotel_id", "left_anti"
        )
    # Stage the hotels because they are read twice: to match photos and to list unmatched hotels.
    pending = stage(pending).frame
    responses = photos.get_latest_responses(warehouse.read("photo_searches"))
    return _append_photos(
        warehouse, "enrich_missing_photos", pending, responses, run_at
    )


def upgrade_fallback_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Append hotel-specific photos for hotels that have only fallback photos.

    A search by name that previously found nothing may now have results. Fallback photos are kept,
    and the job is idempotent. Returns the appended rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    photo_table = warehouse.table("hotel_photos")
    fallback_flags = (
        photo_table.read()
        .groupBy("hotel_id")
        .agg(bool_and("is_fallback").alias("only_fallbacks"))
    )
    listings = photos.deduplicate_searchable_hotels(warehouse.read("hotels_core"))
    pending = listings.join(
        fallback_flags.filter("only_fallbacks"), "hotel_id", "left_semi"
    )
    responses = photos.get_latest_responses(warehouse.read("photo_searches"))
    name_matches = photos.choose_queries(pending, responses).filter(~col("is_fallback"))
    appended = photo_table.append(
        photos.build_photo_rows(name_matches, responses, run_at)
    )
    warehouse.report("upgrade_fallback_photos", photos_appended=appended.rows)
    return appended.frame


def hotels_without_own_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hotels with no photo from a search by name, and the fallback each would use."""
    hotels = photos.filter_searchable_hotels(
        read_table(spark, data_dir, "hotels_core")
    ).distinct()
    responses = photos.get_latest_responses(
        read_table(spark, data_dir, "photo_searches")
    )
    fallback = (
        when(isnull("rung"), "none")
        .when(col("rung") == photos.CITY_RUNG, "city")
        .when(col("rung") == photos.GENERIC_RUNG, "generic")
    )
    chosen_queries = photos.choose_queries(hotels, responses).withColumn(
        "fallback", fallback
    )
    return chosen_queries.filter(isnotnull("fallback")).select(
        *hotels.columns, "fallback", "query_used"
    )


def search_work_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``search_work_list``: each pending search and the number of hotels that need it."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    pending = photos.get_pending_searches(
        warehouse.read("hotels_core"), warehouse.read("photo_searches")
    )
    return warehouse.table("search_work_list").replace(pending).frame


def search_results_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all successful search responses into ``photo_candidates``, one row per result.

    Responses whose body isn't a valid JSON object are quarantined in ``broken_search_responses``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    responses = warehouse.read("photo_searches").filter(
        col("status_code") == photos.HTTP_OK
    )
    quarantine = warehouse.table("broken_search_responses")
    malformed = quarantine.replace(responses.filter(~is_json_object("body")))
    results = photos.explode_results(responses, photos.parse_search_results())
    leading_columns = ("request_id", "result_rank", "query_text")
    detail_columns = results.drop(*leading_columns, *responses.columns).columns
    candidates = warehouse.table("photo_candidates").replace(
        results.select(*leading_columns, *detail_columns)
    )
    warehouse.report(
        "search_results_flatten", candidates=candidates.rows, quarantined=malformed.rows
    )
    return candidates.frame
