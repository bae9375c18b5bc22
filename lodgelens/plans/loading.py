"""Full loads: each source sheet overwrites its target table.

Returned DataFrames include the source ``row_no`` for lineage; the stored tables do not.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgelens import schemas
from lodgelens.clock import DEFAULT_RUN_AT
from lodgelens.operators.ingest import parse_hotels, parse_reviews
from lodgelens.operators.merge import update_matches
from lodgelens.operators.metrics import compute_load_metrics
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.sentiment.routing import ReviewScorer
from lodgelens.sources.sheets import (
    SOURCE_COLUMNS,
    read_csv_sheet,
    read_sheet,
    read_csv_sheet_with_lineage,
)
from lodgelens.sources.warehouse import Warehouse

DEFAULT_MERGE_DELAY = timedelta(minutes=5)


def _load_table(
    warehouse: Warehouse, job: str, table: str, df: DataFrame, *lineage_cols: str
) -> DataFrame:
    write_result = warehouse.table(table).replace(df, trace=["row_no", *lineage_cols])
    warehouse.report(job, rows_loaded=write_result.rows)
    return write_result.frame


def load_hotels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Overwrite the hotels table with the source hotel sheet.

    Rows are not filtered or deduplicated. IDs are trimmed and stripped of a trailing '.0';
    coordinates that aren't decimal numbers become null.
    """
    hotels = parse_hotels(read_sheet(spark, data_dir, "raw_hotels"), run_at)
    return _load_table(
        Warehouse(spark, data_dir, output_dir), "load_hotels", "hotels_core", hotels
    )


def load_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the reviews table with the source review sheet.

    Rows are not filtered or deduplicated. Unparseable numbers and dates become null. Sentiment is
    not scored at this stage.
    """
    reviews = parse_reviews(
        read_sheet(spark, data_dir, "raw_reviews"), run_at, date_formats
    )
    return _load_table(
        Warehouse(spark, data_dir, output_dir), "load_reviews", "hotel_reviews", reviews
    )


def load_review_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the reviews table with a directory of CSV files, parsed as in ``load_reviews``.

    Every file's header is validated before anything is written.
    """
    sheet = read_csv_sheet(spark, data_dir, schemas.REVIEW_SHEET)
    reviews = parse_reviews(sheet, run_at, date_formats)
    warehouse = Warehouse(spark, data_dir, output_dir)
    return _load_table(warehouse, "load_review_exports", "hotel_reviews", reviews)


def load_traced_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load a directory of CSV exports like ``load_review_exports``, with row-level lineage.

    The files need no row numbers and may differ in column order and line endings. Each returned
    row includes ``source_file``, ``source_row`` (1-based, excluding the header) and ``load_no``
    (its position in the whole load). Numbering is deterministic across reruns.
    """
    sheet = read_csv_sheet_with_lineage(spark, data_dir, schemas.REVIEW_SHEET)
    reviews = parse_reviews(sheet, run_at, date_formats, SOURCE_COLUMNS)
    warehouse = Warehouse(spark, data_dir, output_dir)
    loaded = _load_table(
        warehouse, "load_traced_exports", "hotel_reviews", reviews, *SOURCE_COLUMNS
    )
    return loaded.withColumnRenamed("row_no", "load_no")


def load_and_rate_hotels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    merged_at: datetime | None = None,
    date_formats: Sequence[str] = (),
    score: bool = False,
) -> DataFrame:
    """Load both sheets and merge each hotel's review count and mean rating into the hotels table.

    For hotels with reviews, ``last_updated`` is set to ``merged_at`` (default: five minutes after
    ``run_at``). The aggregates are also written to the metrics table. If ``score`` is True, reviews
    are scored during ingestion, equivalent to running ``score_reviews`` afterwards. Returns the
    hotels.
    """
    hotels = parse_hotels(read_sheet(spark, data_dir, "raw_hotels"), run_at)
    reviews = parse_reviews(
        read_sheet(spark, data_dir, "raw_reviews"), run_at, date_formats
    )
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.create_namespace()

    if score:
        scorer = ReviewScorer(warehouse.read("english_lexicon"))
        reviews = scorer.rescore(repartition_small_scan(reviews)).drop("route")
    reviews_result = warehouse.table("hotel_reviews").replace(reviews.drop("row_no"))
    metrics_result = warehouse.table("hotel_metrics").replace(
        compute_load_metrics(reviews_result.frame)
    )
    # Merge before writing so hotels are written once and readers never see them without metrics.
    rated_hotels = _with_ratings(
        hotels, metrics_result.frame, merged_at or run_at + DEFAULT_MERGE_DELAY
    )
    hotels_result = warehouse.table("hotels_core").replace(
        rated_hotels, trace=["row_no"]
    )
    warehouse.report(
        "load_and_rate_hotels",
        hotels_core=hotels_result.rows,
        hotel_reviews=reviews_result.rows,
        hotel_metrics=metrics_result.rows,
    )
    return hotels_result.frame


def merge_hotel_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Refresh the hotels' review counts and mean ratings from the stored reviews, without a reload.

    Hotels without reviews keep their existing values. Returns the hotels table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    hotels = warehouse.table("hotels_core")
    metrics = compute_load_metrics(warehouse.read("hotel_reviews"))
    write_result = hotels.replace(_with_ratings(hotels.read(), metrics, run_at))
    warehouse.report("merge_hotel_ratings", hotels_core=write_result.rows)
    return write_result.frame


def _with_ratings(
    hotels: DataFrame, metrics: DataFrame, merged_at: datetime
) -> DataFrame:
    audit_cols = {"last_updated": lit(merged_at)}
    return update_matches(hotels, metrics, "hotel_id", stamp=audit_cols).select(
        hotels.columns
    )
