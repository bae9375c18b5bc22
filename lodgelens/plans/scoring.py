"""Compute sentiment scores and write them to the reviews table.

A review's score depends only on its own row, so it is computed as the table is rewritten. There is
no join back by id, so review text stays in its partition and duplicate ids are safe.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    trunc,
    xxhash64,
)

from lodgelens.functions.dates import utc_date
from lodgelens.operators.partitioning import key_range, repartition_small_scan
from lodgelens.operators.sentiment.routing import ReviewScorer, is_scorable
from lodgelens.plans.metrics import (
    get_metrics_table,
    upsert_metrics,
    read_metrics_with_full_schema,
)
from lodgelens.sources.changes import read_changes_since
from lodgelens.sources.models import load_detector
from lodgelens.sources.tables import PartitionFlag, read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import WriteResult, stage, write_parquet

# Review counts keyed by the first day of the month, such as '2025-03-01'.
RowCountsByMonth = dict[str, int]

_EMPTY_SCORING_COUNTS = {"reviews_fetched": 0, "reviews_scored": 0}
_SCORED_ROWS_PER_TASK = 250_000


def awaits_score() -> PartitionFlag:
    """Return the partition flag for scorable reviews that have no score yet."""
    return PartitionFlag("awaits_score", is_scorable() & isnull("sentiment_score"))


def _is_within_id_limit(reviews: DataFrame, limit: int | None) -> Column:
    """Build a filter for scorable reviews with the ``limit`` smallest ids (all if 0 or None)."""
    if not limit:
        return is_scorable()
    ids = reviews.filter(is_scorable()).select("review_id").distinct()
    (max_id,) = ids.orderBy("review_id").limit(limit).agg(F.max("review_id")).first()
    return is_scorable() & (col("review_id") <= lit(max_id))


def _write_scores(
    warehouse: Warehouse, limit: int | None, full_rules: bool, use_detector: bool
) -> WriteResult | None:
    """Score the stored reviews and rewrite the table.

    Returns the write result, whose rows include ``route``, or None if no review has text.
    """
    table = warehouse.table("hotel_reviews")
    reviews = table.read()
    if reviews.filter(isnotnull("text")).isEmpty():
        return None
    scorer = ReviewScorer(
        warehouse.read("english_lexicon"),
        full_rules=full_rules,
        detector=load_detector(warehouse) if use_detector else None,
    )
    repartitioned = repartition_small_scan(reviews, in_order_of="review_id")
    scored = scorer.rescore(repartitioned, _is_within_id_limit(reviews, limit))
    counts = {"reviews_fetched": F.count("text"), "reviews_scored": F.count("route")}
    is_clustered_by_id = table.version > 0 or repartitioned is not reviews
    return table.replace(
        scored, clustered=is_clustered_by_id, trace=["route"], **counts
    )


def score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int | None = None,
    full_rules: bool = False,
    use_detector: bool = False,
) -> DataFrame:
    """Score each review with the scorer for its language, and store the scores.

    Reviews with a null id or text keep their existing score and get a null ``route``. ``limit``
    restricts the run to that many ids, smallest first. ``full_rules`` scores English as
    ``en_compound_full_rules`` does. With ``use_detector``, reviews whose declared language maps to
    no scorer are routed by the model saved by ``language_detect``, not the character heuristic.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    write_result = _write_scores(warehouse, limit, full_rules, use_detector)
    warehouse.report(
        "score_reviews",
        **(write_result.figures if write_result else _EMPTY_SCORING_COUNTS),
    )
    if write_result:
        reviews = write_result.frame
    else:
        reviews = warehouse.read("hotel_reviews").withColumn(
            "route", lit(None).cast("string")
        )
    return reviews.select(
        "review_id", "hotel_id", "route", "sentiment_score", "ingested_at"
    )


def sentiment_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int | None = None,
    full_rules: bool = False,
    use_detector: bool = False,
) -> DataFrame:
    """Score the reviews as ``score_reviews`` does, then upsert each hotel's metrics.

    Both steps are idempotent, so an interrupted run can simply be restarted. If no review has
    text, the only change is to add any missing metrics columns. Returns the metrics table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    scores_result = _write_scores(warehouse, limit, full_rules, use_detector)
    if scores_result is None:
        table = get_metrics_table(warehouse)
        warehouse.report(
            "sentiment_refresh", **_EMPTY_SCORING_COUNTS, hotels_aggregated=0
        )
        return table.replace(read_metrics_with_full_schema(table)).frame
    metrics_result = upsert_metrics(warehouse)
    hotel_count = metrics_result.rows - metrics_result.figures["kept"]
    warehouse.report(
        "sentiment_refresh", **scores_result.figures, hotels_aggregated=hotel_count
    )
    return metrics_result.frame.drop("action")


def sentiment_trial_run(
    spark: SparkSession, data_dir: str, *, limit: int | None = 500
) -> DataFrame:
    """Compare stored and new scores for the ``limit`` smallest ids as a dry run, with no writes.

    A limit of 0 or None means all reviews.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    output_cols = ("review_id", "hotel_id", "language", "rating", "created_date")
    texts = reviews.select(*output_cols, "text", "sentiment_score")
    selected = texts.filter(_is_within_id_limit(reviews, limit))
    scorer = ReviewScorer(read_table(spark, data_dir, "english_lexicon"))
    scored = scorer.rescore(selected.withColumn("stored_score", col("sentiment_score")))
    return scored.select(
        *output_cols, "stored_score", "route", col("sentiment_score").alias("new_score")
    )


def score_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_step: int = 1_000_000,
) -> DataFrame:
    """Backfill missing review scores by ingestion month, resuming an interrupted run if possible.

    Each month is written to its own directory and checkpointed, regardless of size. Months that
    total at most ``rows_per_step`` rows are batched into one Spark job. The affected review
    partitions are rewritten once at the end; where a merge stored the pending rows separately, only
    those rows are rewritten. Returns the scored rows, including those from an interrupted run.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.table("hotel_reviews")
    journal = warehouse.journal("score_backfill")
    version_marker, reviews, _ = read_changes_since(warehouse, "hotel_reviews")
    pending_flag = awaits_score()
    is_stored = table.version > 0
    if is_stored:
        reviews = table.scan(table.parts_for(pending_flag))
    load_month = trunc(utc_date("ingested_at"), "month").alias("load_month")
    pending = reviews.filter(pending_flag.holds).select("*", load_month)
    scorer = ReviewScorer(warehouse.read("english_lexicon"))

    backlog = (
        pending.groupBy(col("load_month").cast("string").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            collect_set(key_range("review_id")).alias("ranges"),
        )
        .collect()
    )
    counts_by_month = dict(sorted((row.month, row.rows) for row in backlog))
    # A checkpoint is only valid if the reviews have not changed since it was written.
    can_resume = journal.last is not None and journal.last["reviews"] == version_marker
    month_dirs = journal.last["months"] if can_resume else {}
    remaining_months = {
        month: count
        for month, count in counts_by_month.items()
        if month not in month_dirs
    }
    batches = list(_batch_months(remaining_months, rows_per_step))
    if len(batches) > 1:
        # The reviews aren't partitioned by month, so stage them to avoid a full scan per batch.
        by_month = _filter_by_months(pending, remaining_months).hint(
            "rebalance", "load_month"
        )
        pending = stage(by_month, partition_by="load_month").frame
    for batch in batches:
        batch_dir = f"_backfills/{uuid.uuid4().hex}"
        scored = scorer.rescore(
            _repartition_by_month(_filter_by_months(pending, batch), batch)
        )
        write_parquet(
            scored, (warehouse.root / batch_dir).path, partition_by="load_month"
        )
        for month in batch:
            month_dirs = month_dirs | {month: f"{batch_dir}/load_month={month}"}
            journal.add({"reviews": version_marker, "months": month_dirs})

    reader = spark.read.schema(reviews.withColumn("route", lit("")).schema)
    backfilled = reader.parquet(
        *((warehouse.root / path).path for path in month_dirs.values())
    )
    if month_dirs:
        range_ids = {range_id for row in backlog for range_id in row.ranges}
        affected_partitions = table.touched_by(range_ids, pending_flag)
        # Stored rows are already partitioned, so only the newly scored rows are shuffled.
        by_range = backfilled.withColumn("_range", key_range("review_id")).hint(
            "rebalance", "_range"
        )
        scored_rows = (by_range if is_stored else backfilled).select(reviews.columns)
        merged = affected_partitions.rows.filter(~pending_flag.holds).unionByName(
            scored_rows
        )
        table.replace(merged, affected_partitions, clustered=is_stored)
    warehouse.report("score_backfill", scored_per_month=counts_by_month)
    return backfilled.select(
        "review_id", "hotel_id", load_month, "route", "sentiment_score"
    )


def _filter_by_months(df: DataFrame, counts_by_month: RowCountsByMonth) -> DataFrame:
    return df.filter(col("load_month").cast("string").isin(*counts_by_month))


def _repartition_by_month(
    df: DataFrame, counts_by_month: RowCountsByMonth
) -> DataFrame:
    """Repartition evenly, giving each month contiguous partitions to limit its file count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    total_rows = sum(counts_by_month.values())
    num_partitions = cores * math.ceil(total_rows / _SCORED_ROWS_PER_TASK / cores)
    month_position = array_position(
        lit(list(counts_by_month)), col("load_month").cast("string")
    ).cast("int")
    bounds = lit(
        [
            offset / total_rows * num_partitions
            for offset in accumulate(counts_by_month.values(), initial=0)
        ]
    )
    start = get(bounds, month_position - 1)
    end = get(bounds, month_position)
    hash_fraction = pmod(xxhash64("review_id", "text"), lit(2**32)) / 2**32
    return df.repartitionById(
        num_partitions, (start + (end - start) * hash_fraction).cast("int")
    )


def _batch_months(
    counts_by_month: RowCountsByMonth, rows_per_step: int
) -> Iterator[RowCountsByMonth]:
    batch = {}
    for month, count in counts_by_month.items():
        if batch and sum(batch.values()) + count > rows_per_step:
            yield batch
            batch = {}
        batch[month] = count
    if batch:
        yield batch
