"""Streaming jobs that incrementally maintain review aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, isnotnull, lit, weekday, when

from lodgelens.functions import measures
from lodgelens.functions.dates import utc_date
from lodgelens.functions.labels import is_negative, is_positive
from lodgelens.operators.hotels import get_hotel_cities
from lodgelens.operators.joins import broadcast_if_small, lookup_join
from lodgelens.operators.origins import count_reviews_by_country
from lodgelens.operators.ranking import greatest_per_key
from lodgelens.sources.changes import signed
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage
from lodgelens.streaming import sinks
from lodgelens.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamSource, Pace

LATE_AFTER_DAYS = 7

# Sum scores as decimals so repeated retractions don't accumulate floating-point error.
_SUM_DECIMAL_TYPE = "decimal(38, 20)"
_VERSION_PRECEDENCE = ("ingested_at", "hotel_id", "rating", "sentiment_score")

LIVE_COUNTRY_STATS_SCHEMA = """
    hotel_id string, country_label string, review_count bigint, last_ingested_at timestamp
"""

COUNTED_REVIEWS_SCHEMA = """
    review_id string, ingested_at timestamp, hotel_id string, rating bigint, sentiment_score double
"""

LIVE_HOTEL_METRICS_SCHEMA = f"""
    hotel_id string, review_count bigint,
    average_rating double, average_sentiment double, positive_ratio double,
    rating_sum double, rating_count bigint,
    score_sum {_SUM_DECIMAL_TYPE}, score_count bigint, positive_count bigint
"""

CITY_WEEKS_SCHEMA = """
    city string, week_start date, review_count bigint, average_rating double,
    negative_count bigint, late_count bigint, rating_sum double, rating_count bigint
"""


def stream_country_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain review counts per hotel and traveller origin in ``live_country_stats``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    source = StreamSource(warehouse, "stream_country_stats", "hotel_reviews")
    stats_sink = source.open_sink(
        "live_country_stats", LIVE_COUNTRY_STATS_SCHEMA, "hotel_id"
    )
    key_columns = ["hotel_id", "country_label"]
    last_ingested_at = F.max(when(col("sign") > 0, col("ingested_at"))).alias(
        "last_ingested_at"
    )

    def apply_batch(batch: MicroBatch) -> None:
        counts = count_reviews_by_country(
            batch.signed(), F.sum("sign").alias("net"), last_ingested_at
        )
        deltas = counts.select(
            *key_columns, col("net").alias("review_count"), "last_ingested_at"
        )
        sinks.add_to_totals(
            stats_sink, deltas, key_columns, batch.number, latest=["last_ingested_at"]
        )

    source.run(apply_batch, pace)
    return stats_sink.read()


def stream_hotel_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_hotel_metrics`` as new, duplicate and updated reviews arrive.

    Reviews are deduplicated to their latest version, which is stored in ``counted_reviews``. An
    update adds the new version to its hotel's totals and retracts the previous version from the
    hotel it was counted under, so a hotel's reviews never need to be re-aggregated.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    columns = ["review_id", *_VERSION_PRECEDENCE]

    def select_review_versions(reviews: DataFrame) -> DataFrame:
        return reviews.filter(isnotnull("review_id")).select(columns)

    source = StreamSource(
        warehouse, "stream_hotel_metrics", "hotel_reviews", select_review_versions
    )
    state_sink = source.open_sink(
        "counted_reviews", COUNTED_REVIEWS_SCHEMA, "review_id"
    )
    metrics_sink = source.open_sink(
        "live_hotel_metrics", LIVE_HOTEL_METRICS_SCHEMA, "hotel_id"
    )
    _, *internal_columns = measures.REVIEW_TOTAL_COLUMNS

    def with_measures(totals: DataFrame) -> DataFrame:
        return totals.select(
            "hotel_id", *measures.review_measure_columns(), *internal_columns
        )

    def apply_batch(batch: MicroBatch) -> None:
        net_counts = batch.signed().groupBy(columns).agg(F.sum("sign").alias("copies"))
        changed = stage(net_counts.filter(col("copies") != 0))
        if not changed.rows:
            return
        affected_state = state_sink.touched_by(changed.frame)
        previous_versions = sinks.filter_by_batch_keys(
            affected_state.rows, changed, "review_id"
        )
        # A counted version that was only moved within the source table reappears in the added rows.
        retained_versions = (
            previous_versions
            if batch.removed is None
            else previous_versions.subtract(batch.removed)
        )
        candidates = retained_versions.union(
            sinks.filter_by_batch_keys(batch.added, changed, "review_id")
        )
        latest_versions = stage(
            greatest_per_key(candidates, ["review_id"], _VERSION_PRECEDENCE)
        ).frame
        # Update the totals first: the deltas can't be recomputed once the state is overwritten.
        deltas = _aggregate_hotel_totals(signed(latest_versions, previous_versions))
        sinks.add_to_totals(
            metrics_sink, deltas, ["hotel_id"], batch.number, with_measures
        )
        unchanged = affected_state.rows.join(changed.frame, "review_id", "left_anti")
        state_sink.replace(unchanged.unionByName(latest_versions), affected_state)

    source.run(apply_batch, pace)
    return metrics_sink.read().drop(*internal_columns)


def _net_count(name: str, condition: Column | bool = True) -> Column:
    return F.sum(when(lit(condition), col("sign")).otherwise(0)).alias(name)


def _net_rating_aggregates() -> list[Column]:
    rating_sum = F.sum(col("rating").cast("double") * col("sign")).alias("rating_sum")
    return [rating_sum, _net_count("rating_count", isnotnull("rating"))]


def _aggregate_hotel_totals(reviews: DataFrame) -> DataFrame:
    signed_score = (col("sentiment_score") * col("sign")).cast(_SUM_DECIMAL_TYPE)
    return (
        reviews.filter(isnotnull("hotel_id"))
        .groupBy("hotel_id")
        .agg(
            _net_count("review_count"),
            *_net_rating_aggregates(),
            F.sum(signed_score).alias("score_sum"),
            _net_count("score_count", isnotnull("sentiment_score")),
            _net_count("positive_count", is_positive()),
        )
    )


def stream_city_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``city_weeks``: average rating and total, negative and late counts by city and week.

    A late-arriving review updates the week it was created in, with no limit on lateness. The
    hotel-to-city lookup is a snapshot taken when the stream starts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def derive_week_and_flags(reviews: DataFrame) -> DataFrame:
        return reviews.filter(isnotnull("created_date")).select(
            "hotel_id",
            "rating",
            date_sub("created_date", weekday("created_date")).alias("week_start"),
            is_negative().alias("negative"),
            (datediff(utc_date("ingested_at"), "created_date") > LATE_AFTER_DAYS).alias(
                "late"
            ),
        )

    source = StreamSource(
        warehouse, "stream_city_weeks", "hotel_reviews", derive_week_and_flags
    )
    weekly_sink = source.open_sink("city_weeks", CITY_WEEKS_SCHEMA)
    cities = broadcast_if_small(get_hotel_cities(warehouse.read("hotels_core")))
    key_columns = ["city", "week_start"]

    def with_average_rating(totals: DataFrame) -> DataFrame:
        return totals.select("*", measures.average_rating())

    def apply_batch(batch: MicroBatch) -> None:
        by_city_week = lookup_join(batch.signed(), cities, "hotel_id").groupBy(
            *key_columns
        )
        deltas = by_city_week.agg(
            _net_count("review_count"),
            _net_count("negative_count", col("negative")),
            _net_count("late_count", col("late")),
            *_net_rating_aggregates(),
        )
        sinks.add_to_totals(
            weekly_sink, deltas, key_columns, batch.number, with_average_rating
        )

    source.run(apply_batch, pace)
    return weekly_sink.read().drop(*measures.RATING_TOTAL_COLUMNS)
