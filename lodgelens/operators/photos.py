"""Match hotels to photos using the photo search log.

Each hotel has a fallback chain of four queries, from most to least specific; ``rung`` is the
fallback level. Queries are resolved by joining with the log, so no requests are sent here and
hotels with the same query share one request.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from lodgelens import schemas
from lodgelens.functions.documents import parse_json_object
from lodgelens.functions.nulls import all_not_null
from lodgelens.functions.text import trim
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import top_per_group
from lodgelens.staging import stage

HTTP_OK = 200
PHOTOS_PER_HOTEL = 3
GENERIC_QUERY = "hotel interior"
NAME_AND_CITY_RUNG, NAME_RUNG, CITY_RUNG, GENERIC_RUNG = RUNGS = (1, 2, 3, 4)


def parse_search_results(body: str = "body") -> Column:
    """Parse the results array from a response body; null if it is missing or malformed."""
    return parse_json_object(body, schemas.SEARCH_RESPONSE)["results"]


def explode_results(responses: DataFrame, results: Column) -> DataFrame:
    """Explode the results into one row each, with ``result_rank`` and flattened photo columns."""
    photo = col("_photo")
    return (
        responses.select("*", posexplode(results).alias("_index", "_photo"))
        .withColumns(
            {
                "result_rank": (col("_index") + 1).cast("bigint"),
                "photo_id": photo["id"],
                "url_regular": photo["urls"]["regular"],
                "url_thumb": photo["urls"]["thumb"],
                "photographer_name": photo["user"]["name"],
                "photographer_username": photo["user"]["username"],
                "photo_page": photo["links"]["html"],
                "color": photo["color"],
                "likes": coalesce(photo["likes"], lit(0)),
            }
        )
        .drop("_index", "_photo")
    )


def get_latest_responses(
    searches: DataFrame, max_results: int = PHOTOS_PER_HOTEL
) -> DataFrame:
    """Return the top ``results`` and a ``found`` flag from each query's latest successful response.

    Only that response is parsed. The output is staged because every fallback level reads it.
    """
    latest = (
        searches.filter(col("status_code") == HTTP_OK)
        .groupBy("query_text")
        .agg(max_by("body", struct("requested_at", "request_id")).alias("body"))
        .select(
            "query_text",
            F.slice(parse_search_results(), 1, max_results).alias("results"),
        )
    )
    found = coalesce(array_size("results") > 0, lit(False))
    return stage(latest.withColumn("found", found)).frame


def filter_searchable_hotels(hotels: DataFrame) -> DataFrame:
    """Keep hotel rows with a non-null id and name."""
    return hotels.select("hotel_id", "name", "parent_geo").filter(
        all_not_null("hotel_id", "name")
    )


def deduplicate_searchable_hotels(hotels: DataFrame) -> DataFrame:
    """Keep the first searchable row per hotel, ordered by name and city."""
    order = ["name", asc_nulls_last("parent_geo")]
    return top_per_group(filter_searchable_hotels(hotels), ["hotel_id"], order, 1).drop(
        "position"
    )


def build_fallback_queries() -> dict[int, Column]:
    """Return the search query expression for each fallback level."""
    city = coalesce("parent_geo", lit(""))
    return {
        NAME_AND_CITY_RUNG: trim(concat("name", lit(" "), city)),
        NAME_RUNG: trim("name"),
        CITY_RUNG: trim(concat(city, lit(" hotel"))),
        GENERIC_RUNG: lit(GENERIC_QUERY),
    }


def with_fallback_queries(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``query_N`` and ``found_N`` per fallback level; ``found_N`` is null without a response.

    Most hotels match at the first level, so only the rest go through the remaining joins.
    """
    query_status = responses.select("query_text", "found")

    def join_status(df: DataFrame, level: int) -> DataFrame:
        query_col = f"query_{level}"
        return df.join(
            query_status.toDF(query_col, f"found_{level}"), query_col, "left"
        )

    with_queries = hotels.withColumns(
        {f"query_{level}": query for level, query in build_fallback_queries().items()}
    )
    first_lookup = stage(join_status(with_queries, NAME_AND_CITY_RUNG)).frame
    is_found = col(f"found_{NAME_AND_CITY_RUNG}").eqNullSafe(True)
    fallbacks = join_status(
        join_status(first_lookup.filter(~is_found), NAME_RUNG), CITY_RUNG
    )
    hotel_queries = fallbacks.unionByName(
        first_lookup.filter(is_found), allowMissingColumns=True
    )
    # All hotels share the generic query, so use a scalar subquery instead of a join.
    generic_found = (
        query_status.filter(col("query_text") == GENERIC_QUERY).select("found").scalar()
    )
    return hotel_queries.withColumn(f"found_{GENERIC_RUNG}", generic_found)


def first_matching_query(*, stop_at_unanswered: bool = False) -> Column:
    """Return the ``rung``, ``query`` and ``found`` of the first query with results, or null."""
    candidates = []
    for level in RUNGS:
        query = col(f"query_{level}")
        found = col(f"found_{level}")
        candidate = struct(
            lit(level).alias("rung"), query.alias("query"), found.alias("found")
        )
        candidates.append(when(coalesce(found, lit(stop_at_unanswered)), candidate))
    return coalesce(*candidates)


def choose_queries(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``rung``, ``query_used`` and ``is_fallback`` of the first query with results."""
    query = col("_step.query")
    is_name_query = query.isin(
        col(f"query_{NAME_AND_CITY_RUNG}"), col(f"query_{NAME_RUNG}")
    )
    resolved = with_fallback_queries(hotels, responses).withColumn(
        "_step", first_matching_query()
    )
    return resolved.select(
        *hotels.columns,
        "_step.rung",
        query.alias("query_used"),
        (~is_name_query).alias("is_fallback"),
    )


def build_photo_rows(
    chosen_queries: DataFrame, responses: DataFrame, run_at: datetime
) -> DataFrame:
    """Build rows for the photos table from the output of ``choose_queries``."""
    results = responses.filter("found").select(
        col("query_text").alias("query_used"), "results"
    )
    matched = lookup_join(chosen_queries, results, "query_used", "inner")
    photos = explode_results(matched, col("results")).withColumn(
        "fetched_at", lit(run_at)
    )
    return photos.select(schemas.PHOTOS.names)


def get_pending_searches(hotels: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the queries that still need to be requested.

    A hotel's first query without a successful response is pending unless an earlier one matched.
    """
    hotel_queries = with_fallback_queries(
        filter_searchable_hotels(hotels), get_latest_responses(searches)
    )
    pending = (
        hotel_queries.select(
            "hotel_id", first_matching_query(stop_at_unanswered=True).alias("step")
        )
        .filter(isnotnull("step") & isnull("step.found"))
        .groupBy(col("step.query").alias("query_text"))
        .agg(
            countDistinct("hotel_id").alias("hotel_count"),
            F.min("step.rung").alias("best_rung"),
        )
    )
    failures = (
        searches.filter(~col("status_code").eqNullSafe(HTTP_OK))
        .groupBy("query_text")
        .agg(count("*").alias("failed_requests"))
    )
    return pending.join(failures, "query_text", "left").fillna(0, "failed_requests")


def cover_photos(photos: DataFrame) -> DataFrame:
    """Return each hotel's most liked photo with a URL, and the hotel's latest fetch time.

    Ties are broken by lowest photo id, then URL. Uses a single aggregation, so it also works on
    streaming DataFrames.
    """
    likes = coalesce("likes", lit(0))
    sort_key = struct(
        bitwise_not(likes).alias("likes_descending"),
        isnull("photo_id").alias("lacks_id"),
        "photo_id",
        col("url_regular").alias("photo_url"),
        likes.alias("likes"),
    )
    return (
        photos.groupBy("hotel_id")
        .agg(
            F.min(when(isnotnull("url_regular"), sort_key)).alias("best"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            "hotel_id",
            "best.photo_url",
            "best.photo_id",
            "best.likes",
            "last_fetched_at",
        )
    )
