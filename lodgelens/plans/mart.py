"""Build, incrementally refresh and search the dashboard mart."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from lodgelens.functions.measures import (
    REVIEW_TOTAL_COLUMNS,
    review_measure_columns,
    review_total_aggs,
    sums,
)
from lodgelens.functions.nulls import all_not_null
from lodgelens.functions.text import fold_place
from lodgelens.operators import mart
from lodgelens.operators.joins import prefilter, split_by_keys
from lodgelens.operators.metrics import compute_rated_review_metrics
from lodgelens.plans.metrics import get_metrics_table
from lodgelens.sources.changes import read_changes_since, signed
from lodgelens.sources.tables import CommitMetadata, Table, read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import WriteResult, stage

MART_TABLE = "hotel_dashboard"
MART_VIEW = "hotel_dashboard_view"
DEFAULT_FIRST_BUILD_BEFORE = datetime(2025, 9, 24, tzinfo=timezone.utc)

# Per-hotel totals, plus a review checksum to detect changes that leave the totals the same.
_SUM_COLUMNS = (*REVIEW_TOTAL_COLUMNS, "checksum")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def publish_mart(
    warehouse: Warehouse, metrics: DataFrame, metadata: CommitMetadata | None = None
) -> WriteResult:
    """Build and write the mart from the stored hotels and photos, and create or replace its view."""
    mart_df = mart.build_mart(
        warehouse.read("hotels_core"), metrics, warehouse.read("hotel_photos")
    )
    warehouse.create_namespace()
    write_result = warehouse.table(MART_TABLE).replace(mart_df, notes=metadata)
    warehouse.create_view(
        MART_VIEW, f"SELECT * FROM {warehouse.namespace}.{MART_TABLE}"
    )
    return write_result


def dashboard_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild_metrics: bool = True,
) -> DataFrame:
    """Build the wide dashboard table: coordinates, measures, photo, stars and label per hotel.

    Missing measures are imputed with the city average. Measures come from the metrics table, which
    is first rebuilt from the rated reviews unless ``rebuild_metrics`` is False.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    metrics_table = get_metrics_table(warehouse)
    if rebuild_metrics:
        metrics_table.replace(
            compute_rated_review_metrics(warehouse.read("hotel_reviews"))
        )
    write_result = publish_mart(warehouse, metrics_table.read())
    warehouse.report("dashboard_mart", hotels=write_result.rows)
    return write_result.frame


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_build_before: datetime = DEFAULT_FIRST_BUILD_BEFORE,
    start_over: bool = False,
) -> DataFrame:
    """Incrementally apply the reviews loaded since the mart's last refresh.

    On the first run, or if ``start_over`` is True, the mart is bootstrapped from the loads before
    ``first_build_before``. After that, new rows are added to ``mart_totals`` and replaced rows are
    subtracted; unchanged partitions are not read. If hotels or photos have changed, or another job
    has published the mart, it is rebuilt from those totals. Each table checkpoints its inputs in
    its commit metadata, so reruns and restarts are idempotent.

    Returns the mart with a ``refreshed`` flag on the hotels that the loads may have affected.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    totals = warehouse.own_table("mart_totals")
    if start_over or not totals.exists():
        _build_totals(
            warehouse,
            totals,
            (first_build_before - _EPOCH) // timedelta(microseconds=1),
        )

    checkpoints = {
        name: read_changes_since(warehouse, name).mark
        for name in ("hotels_core", "hotel_photos")
    }
    base_metadata = {**checkpoints, "first_build": totals.notes["first_build"]}

    def build_commit_metadata(table: Table) -> CommitMetadata:
        return {
            **base_metadata,
            "own_version": table.version + 1,
            "totals_version": totals.version,
        }

    table = warehouse.own_table(MART_TABLE)
    if not table.has_noted({**base_metadata, "own_version": table.version}):
        publish_mart(
            warehouse,
            totals.read().select("hotel_id", *review_measure_columns()),
            build_commit_metadata(table),
        )
        table = warehouse.own_table(MART_TABLE)

    _update_totals(warehouse, totals)
    is_changed = col("changed_in") > table.notes["totals_version"]
    metrics = totals.read().select(
        "hotel_id", *review_measure_columns(), is_changed.alias("touched")
    )
    changed_ids = stage(metrics.filter("touched").select("hotel_id"))
    if not changed_ids.rows:
        return table.read().withColumn("refreshed", lit(False))
    write_result = table.replace(
        _refresh_changed_hotels(table.read(), metrics, changed_ids),
        trace=["refreshed"],
        notes=build_commit_metadata(table),
        hotels_refreshed=count_if("refreshed"),
    )
    warehouse.report(
        "mart_incremental_refresh",
        **write_result.figures,
        applied=totals.notes["reviews"],
    )
    return write_result.frame


def _loaded_since(epoch_micros: int) -> Column:
    return col("ingested_at") >= timestamp_micros(lit(epoch_micros))


def _aggregate_signed_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate rated reviews into totals and a checksum per hotel and ``sign``."""
    checksum = F.sum(
        xxhash64("rating", "sentiment_score", "ingested_at").cast("decimal(20, 0)")
    )
    rated = reviews.filter(all_not_null("hotel_id", "rating"))
    return rated.groupBy("hotel_id", "sign").agg(
        *review_total_aggs(), checksum.alias("checksum")
    )


def _build_totals(warehouse: Warehouse, totals: Table, cutoff_micros: int) -> None:
    reviews = read_changes_since(warehouse, "hotel_reviews")
    initial_totals = _aggregate_signed_totals(
        signed(reviews.table.filter(~_loaded_since(cutoff_micros)))
    )
    metadata = {
        "reviews": reviews.mark,
        "loads_before": cutoff_micros,
        "first_build": totals.version,
    }
    totals.replace(
        initial_totals.select("hotel_id", *_SUM_COLUMNS, lit(0).alias("changed_in")),
        notes=metadata,
    )


def _update_totals(warehouse: Warehouse, totals: Table) -> None:
    """Apply review changes to the totals, tagging changed hotels with the new table version."""
    checkpoint, reviews, changes = read_changes_since(
        warehouse, "hotel_reviews", totals.notes["reviews"]
    )
    cutoff = totals.notes["loads_before"]
    metadata = {"reviews": checkpoint, "loads_before": None}
    if totals.has_noted(metadata):
        return
    current_totals = totals.read()
    if changes is None:
        retractions = current_totals.select(
            "hotel_id", lit(-1).alias("sign"), *_SUM_COLUMNS
        )
        deltas = _aggregate_signed_totals(signed(reviews)).unionByName(retractions)
    elif cutoff is None:
        deltas = _aggregate_signed_totals(changes)
    else:
        backlog = signed(reviews.filter(_loaded_since(cutoff)))
        deltas = _aggregate_signed_totals(
            changes.filter(~_loaded_since(cutoff)).unionByName(backlog)
        )
    net_deltas = (
        deltas.groupBy("hotel_id")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in _SUM_COLUMNS))
        .filter(col("checksum") != 0)
        .withColumn("changed_in", lit(totals.version + 1))
    )
    by_hotel = current_totals.unionByName(net_deltas).groupBy("hotel_id")
    updated = by_hotel.agg(
        *sums(*_SUM_COLUMNS), F.max("changed_in").alias("changed_in")
    )
    totals.replace(updated, notes=metadata)


def _refresh_changed_hotels(
    mart_df: DataFrame, metrics: DataFrame, changed_ids: WriteResult
) -> DataFrame:
    """Recompute changed hotels and those with measures imputed from an affected city's average."""
    changed_hotels = prefilter(mart_df, changed_ids.frame, "hotel_id", changed_ids.rows)
    affected_cities = stage(changed_hotels.select("city").distinct())
    candidates, unaffected = split_by_keys(
        mart_df, affected_cities.frame, "city", affected_cities.rows
    )

    previous = candidates.withColumn("_before", struct(*mart.MART_COLUMNS)).drop(
        "review_count"
    )
    listings = mart.with_city_averages(
        previous.join(metrics, "hotel_id", "left"),
        F.max("touched").alias("city_touched"),
    )
    is_imputed = isnull("average_rating") | isnull("average_sentiment")
    needs_refresh = coalesce(
        col("touched") | (is_imputed & col("city_touched")), lit(False)
    )
    row = when(needs_refresh, struct(*mart.MART_COLUMNS)).otherwise(col("_before"))
    merged = mart.with_display_measures(listings).withColumns(
        {"row": row, "refreshed": needs_refresh}
    )
    unchanged = unaffected.withColumn("refreshed", lit(False))
    return merged.select("row.*", "refreshed").unionByName(unchanged)


def hotel_search(
    spark: SparkSession,
    data_dir: str,
    *,
    place: str = "lam vinh khue",
    from_mart: bool = False,
) -> DataFrame:
    """Find hotels by place name, ignoring case, surrounding whitespace and accents.

    Metrics are computed from the rated reviews of the matching hotels only. If ``from_mart`` is
    True, the published mart is queried instead, which is faster but may be stale.
    """
    if from_mart:
        matches = read_table(spark, data_dir, MART_TABLE).filter(
            _matches_place("city", place)
        )
    else:
        matches = _read_rated_hotels_in_place(spark, data_dir, place)
    return matches.select(
        "hotel_id",
        "hotel_name",
        "city",
        "latitude",
        "longitude",
        "review_count",
        "average_rating_filled",
        "rating_stars",
    )


def _matches_place(city_col: str, place: str) -> Column:
    return fold_place(city_col) == fold_place(lit(place))


def _read_rated_hotels_in_place(
    spark: SparkSession, data_dir: str, place: str
) -> DataFrame:
    hotels = stage(
        read_table(spark, data_dir, "hotels_core").filter(
            _matches_place("parent_geo", place)
        )
    )
    reviews = read_table(spark, data_dir, "hotel_reviews")
    metrics = compute_rated_review_metrics(
        prefilter(reviews, hotels.frame, "hotel_id", hotels.rows)
    )
    ratings = metrics.select("hotel_id", "review_count", "average_rating")
    listings = stage(mart.join_listing_metrics(hotels.frame, ratings)).frame
    return mart.with_display_measures(mart.with_city_averages(listings))
