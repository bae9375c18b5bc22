"""Validate deliveries and upsert them into the stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from lodgelens.clock import DEFAULT_RUN_AT
from lodgelens.functions.cells import as_date, as_id, as_integer
from lodgelens.functions.labels import has_valid_rating
from lodgelens.functions.text import trim_to_null
from lodgelens.operators import ingest
from lodgelens.operators.joins import broadcast_if_small, lookup_join
from lodgelens.operators.merge import count_actions, replace_by_key, update_matches
from lodgelens.operators.partitioning import key_range
from lodgelens.plans.scoring import awaits_score
from lodgelens.sources.sheets import compute_delivery_id, read_sheet
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

# The columns of each sheet where type coercion can lose data.
_AUDITED_HOTEL_COLUMNS = ("locationid", "parentgeoid", "latitude", "longitude")
_AUDITED_REVIEW_COLUMNS = (
    "id",
    "locationid",
    "rating",
    "helpfulvotes",
    "createddate",
    "staydate",
)


def _quarantine_rows(
    warehouse: Warehouse, table_name: str, df: DataFrame, sheet_name: str
) -> int:
    """Append rows to a quarantine table once per delivery ``load_id``, and return their count."""
    table = warehouse.table(table_name)
    load_id = compute_delivery_id(warehouse.spark, warehouse.data_dir, sheet_name)
    existing_count = (
        table.read().filter(col("load_id") == load_id).count() if table.exists() else 0
    )
    return existing_count or table.append(df.withColumn("load_id", lit(load_id))).rows


def review_load_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Validate a review delivery and split it into accepted and quarantined rows.

    Valid rows are parsed and overwrite ``accepted_reviews``. Invalid rows are appended unparsed to
    ``quarantined_reviews`` with their reasons. Returns one row per source row and failed rule.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sheet = read_sheet(spark, data_dir, "raw_reviews")
    delivered_hotels = read_sheet(spark, data_dir, "raw_hotels").select(
        as_id("locationid")
    )
    known_hotels = (
        warehouse.read("hotels_core").select("hotel_id").union(delivered_hotels)
    )
    # Validate a narrow projection, then join the results back to the rows with the review text.
    violations = broadcast_if_small(
        _find_invalid_rows(sheet, known_hotels, date_formats)
    )

    invalid = sheet.join(violations.select("row_no", "reasons"), "row_no")
    valid = ingest.parse_reviews(
        sheet.join(violations, "row_no", "left_anti"), run_at, date_formats
    )
    quarantined = _quarantine_rows(
        warehouse, "quarantined_reviews", invalid, "raw_reviews"
    )
    accepted = warehouse.table("accepted_reviews").replace(valid.drop("row_no")).rows
    delivered = sheet.count()
    if accepted + quarantined != delivered:
        raise RuntimeError(
            f"{accepted} accepted and {quarantined} quarantined of {delivered} rows"
        )
    warehouse.report(
        "review_load_quarantine", accepted=accepted, quarantined=quarantined
    )
    return violations.select("row_no", "review_id", explode("reasons").alias("reason"))


def _is_unparseable(column: str, parsed: Column) -> Column:
    return trim_to_null(column).isNotNull() & parsed.isNull()


def _find_invalid_rows(
    sheet: DataFrame, known_hotels: DataFrame, formats: Sequence[str]
) -> DataFrame:
    bad_dates = [
        _is_unparseable(column, as_date(column, formats))
        for column in ingest.SOURCE_DATE_COLUMNS
    ]
    parsed = sheet.select(
        "row_no",
        as_id("id").alias("review_id"),
        as_id("locationid").alias("hotel_id"),
        as_integer("rating").alias("rating"),
        greatest(*bad_dates).alias("bad_date"),
    )
    last_rows = parsed.groupBy("review_id").agg(F.max("row_no").alias("last_row_no"))
    hotel_lookup = known_hotels.distinct().withColumn("listed", lit(True))
    rules = {
        "no_review_id": isnull("review_id"),
        "no_hotel_id": isnull("hotel_id"),
        "unknown_hotel": isnotnull("hotel_id") & isnull("listed"),
        "no_rating": isnull("rating"),
        "rating_out_of_range": ~has_valid_rating(),
        "bad_date": col("bad_date"),
        "superseded": col("row_no") < col("last_row_no"),
    }
    reasons = array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )
    joined = lookup_join(
        lookup_join(parsed, hotel_lookup, "hotel_id"), last_rows, "review_id"
    )
    results = joined.select("row_no", "review_id", reasons.alias("reasons"))
    return results.filter(size("reasons") > 0)


def load_coercion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count blank, parsed and unparseable values per id, numeric and date column of both sheets.

    Loading silently coerces unparseable values to null. This reports how many there are and the
    first affected row. The result is stored as ``coercion_report``.
    """
    hotels, reviews = (
        _audit_cells(
            sheet_name,
            read_sheet(spark, data_dir, sheet_name),
            column_map,
            audited_columns,
        )
        for sheet_name, column_map, audited_columns in (
            ("raw_hotels", ingest.HOTEL_COLUMNS, _AUDITED_HOTEL_COLUMNS),
            ("raw_reviews", ingest.REVIEW_COLUMNS, _AUDITED_REVIEW_COLUMNS),
        )
    )
    report = Warehouse(spark, data_dir, output_dir).table("coercion_report")
    return report.replace(hotels.unionByName(reviews)).frame


def _audit_cells(
    sheet_name: str,
    sheet: DataFrame,
    column_map: ingest.ColumnMap,
    audited_columns: tuple[str, ...],
) -> DataFrame:
    def build_stats(column: str) -> Column:
        parse_failed = col(column)
        return struct(
            lit(sheet_name).alias("sheet"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(parse_failed.isNull()).alias("blank_count"),
            count_if(~parse_failed).alias("loaded_count"),
            count_if(parse_failed).alias("unreadable_count"),
            F.min(when(parse_failed, col("row_no"))).alias("first_unreadable_row"),
        )

    def flag_parse_failure(column: str) -> Column:
        _, parse = column_map[column]
        return when(trim_to_null(column).isNotNull(), parse(column).isNull()).alias(
            column
        )

    flags = sheet.select("row_no", *map(flag_parse_failure, audited_columns))
    return flags.agg(array(*map(build_stats, audited_columns)).alias("counts")).select(
        inline("counts")
    )


def review_delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    accepted_only: bool = False,
    date_formats: Sequence[str] = (),
    unscored_apart: bool = False,
) -> DataFrame:
    """Upsert a review delivery into the stored reviews.

    The last delivered row per id replaces all stored rows with that id, including their scores, or
    is inserted. Rows without an id go to ``delivered_reviews_without_id``. With ``accepted_only``,
    ``review_load_quarantine`` runs first and quarantines all invalid rows.
    ``unscored_apart`` writes reviews pending scoring to separate partitions, so that a
    subsequent ``score_backfill`` neither reads nor rewrites the others.

    Returns the reviews table with each row's ``action``: 'replaced', 'inserted' or 'kept'.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if accepted_only:
        job_args = (spark, data_dir, warehouse.root.path)
        review_load_quarantine(*job_args, run_at=run_at, date_formats=date_formats)
        quarantined = warehouse.last_report("review_load_quarantine")["quarantined"]
        delivered = keys = warehouse.read("accepted_reviews")
    else:
        sheet = read_sheet(spark, data_dir, "raw_reviews")
        null_id_rows = sheet.filter(as_id("id").isNull())
        quarantined = _quarantine_rows(
            warehouse, "delivered_reviews_without_id", null_id_rows, "raw_reviews"
        )
        parsed = ingest.parse_reviews(sheet, run_at, date_formats)
        latest = ingest.deduplicate_keep_last(parsed, "review_id").drop("row_no")
        staged = stage(latest, ranges=collect_set(key_range("review_id")))
        delivered = staged.frame
        keys = staged.figures["ranges"]

    reviews = warehouse.table("hotel_reviews")
    affected = reviews.touched_by(keys)
    merged = replace_by_key(affected.rows, delivered, "review_id")
    action_counts = count_actions("inserted", "replaced", "kept")
    split_by = awaits_score() if unscored_apart else None
    written = reviews.replace(
        merged, affected, split_by=split_by, trace=["action"], **action_counts
    )
    counts = written.figures | {
        "kept": written.figures["kept"] + affected.others.count()
    }
    warehouse.report("review_delivery_upsert", **counts, quarantined=quarantined)
    return written.frame.unionByName(affected.others.withColumn("action", lit("kept")))


def hotel_delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Upsert a hotel delivery into the stored hotels, bumping ``last_updated`` only on change.

    An existing hotel takes its name, city and coordinates from the last delivered row for its id, and
    keeps its metrics and creation time. Rows without an id go to ``delivered_hotels_without_id``.
    Returns the hotels table with each row's ``action``: 'updated', 'inserted' or 'kept'.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sheet = read_sheet(spark, data_dir, "raw_hotels")
    null_id_rows = sheet.filter(as_id("locationid").isNull())
    quarantined = _quarantine_rows(
        warehouse, "delivered_hotels_without_id", null_id_rows, "raw_hotels"
    )

    hotels = warehouse.table("hotels_core")
    stored = hotels.read()
    delivered = ingest.deduplicate_keep_last(
        ingest.parse_hotels(sheet, run_at), "hotel_id"
    ).drop("row_no")
    details = delivered.select(*(name for name, _ in ingest.HOTEL_COLUMNS.values()))
    updated = update_matches(
        stored,
        details,
        "hotel_id",
        stamp={"last_updated": lit(run_at)},
        only_changes=True,
    )
    action = when(col("matched"), "updated").otherwise("kept")
    inserts = delivered.join(
        stored.select("hotel_id").distinct(), "hotel_id", "left_anti"
    )
    merged = updated.select(*stored.columns, action.alias("action")).unionByName(
        inserts.withColumn("action", lit("inserted"))
    )
    action_counts = count_actions("inserted", "updated", "kept")
    written = hotels.replace(merged, trace=["action"], **action_counts)
    warehouse.report(
        "hotel_delivery_upsert", **written.figures, quarantined=quarantined
    )
    return written.frame
