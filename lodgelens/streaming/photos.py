"""Streaming jobs that consume the output of photo enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnull, when

from lodgelens.functions.dates import utc_hour
from lodgelens.functions.documents import parse_json_object
from lodgelens.operators.photos import HTTP_OK, cover_photos
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage
from lodgelens.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamSource, Pace
from lodgelens.streaming.sinks import add_to_totals, upsert_batch

OUTCOMES = ("hits", "no_results", "broken", "refused", "timeouts")
SEARCH_OUTCOMES_SCHEMA = (
    f"hour_start timestamp, request_count bigint, {' bigint, '.join(OUTCOMES)} bigint"
)
COVER_PHOTOS_SCHEMA = """
    hotel_id string, photo_url string, photo_id string, likes bigint, last_fetched_at timestamp
"""


def stream_best_photo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``cover_photos``, with the most-liked photo received so far for each hotel."""
    source = StreamSource(
        Warehouse(spark, data_dir, output_dir), "stream_best_photo", "hotel_photos"
    )
    covers_table = source.open_sink("cover_photos", COVER_PHOTOS_SCHEMA, "hotel_id")

    def select_best_photos(candidates_df: DataFrame) -> DataFrame:
        column_mapping = {"photo_url": "url_regular", "last_fetched_at": "fetched_at"}
        return cover_photos(candidates_df.withColumnsRenamed(column_mapping))

    def process_batch(batch: MicroBatch) -> None:
        upsert_batch(
            covers_table,
            stage(cover_photos(batch.added)),
            ["hotel_id"],
            select_best_photos,
        )

    source.run(process_batch, pace)
    return covers_table.read()


def stream_search_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``search_outcomes``, with photo service request counts by UTC hour and outcome."""
    source = StreamSource(
        Warehouse(spark, data_dir, output_dir),
        "stream_search_outcomes",
        "photo_searches",
    )
    outcomes_table = source.open_sink("search_outcomes", SEARCH_OUTCOMES_SCHEMA)
    outcome = (
        when(isnull("status_code"), "timeouts")
        .when(col("status_code") != HTTP_OK, "refused")
        .when(isnull("response"), "broken")
        .when(array_size("response.results") > 0, "hits")
        .otherwise("no_results")
    )
    outcome_counts = [
        F.sum(when(col("outcome") == name, col("sign")).otherwise(0)).alias(name)
        for name in OUTCOMES
    ]

    def process_batch(batch: MicroBatch) -> None:
        deltas_df = (
            batch.signed()
            .withColumn(
                "response",
                parse_json_object("body", "results array<struct<id: string>>"),
            )
            .withColumn("outcome", outcome)
            .groupBy(utc_hour("requested_at").alias("hour_start"))
            .agg(F.sum("sign").alias("request_count"), *outcome_counts)
        )
        add_to_totals(outcomes_table, deltas_df, ["hour_start"], batch.number)

    source.run(process_batch, pace)
    return outcomes_table.read()
