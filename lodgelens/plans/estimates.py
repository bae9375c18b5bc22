"""Approximate aggregates from fixed-size sketches, and a sample for manually auditing scores."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from lodgelens.functions.labels import is_negative, sentiment_label
from lodgelens.functions.language import language_group
from lodgelens.functions.measures import sums
from lodgelens.functions.nulls import all_not_null
from lodgelens.functions.text import word_bigrams, words
from lodgelens.operators.hotels import get_hotel_cities, with_city
from lodgelens.operators.joins import lookup_join, prefilter
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.ranking import top_per_group
from lodgelens.sources.changes import Changes, read_changes_since, signed
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

# 2^14 registers give a standard error under 1% in at most 8 KB.
_REVIEWER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Phrase sketches are large, so each group's sketches are pre-merged across this many tasks.
_SKETCH_MERGE_PARTITIONS = 512


def approx_city_reviewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct reviewers per city and year, per city, and overall.

    ``reviewer_sketches`` stores a HyperLogLog sketch per city and year, and all estimates come from
    their unions. Later runs merge new rows incrementally. Sketches do not support deletes,
    so a city's sketches are rebuilt if a review was removed or its set of hotels changed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.own_table("reviewer_sketches")
    changes = read_changes_since(warehouse, "hotel_reviews", table.notes.get("reviews"))
    cities = get_hotel_cities(
        warehouse.read("hotels_core").filter(isnotnull("parent_geo"))
    )
    # Rows with a null year store a fingerprint of each city's hotel ids for change detection.
    fingerprints = cities.groupBy("city").agg(
        bit_xor(xxhash64("hotel_id")).alias("roster")
    )
    if changes.rows is None:
        sketches = _build_sketches(
            _join_reviews_to_cities(signed(changes.table), cities)
        )
    else:
        sketches = _update_sketches(table.read(), changes, cities, fingerprints)
    state = sketches.unionByName(fingerprints, allowMissingColumns=True)
    stored = table.replace(state, notes={"reviews": changes.mark}).frame.filter(
        isnull("roster")
    )
    estimate = hll_sketch_estimate(hll_union_agg("reviewers")).alias(
        "reviewer_estimate"
    )
    return stored.rollup("city", "review_year").agg(*sums("review_count"), estimate)


def _join_reviews_to_cities(reviews: DataFrame, cities: DataFrame) -> DataFrame:
    valid = reviews.filter(all_not_null("user_id", "created_date"))
    year = F.year("created_date").alias("review_year")
    return lookup_join(valid, cities, "hotel_id", "inner").select(
        "city", year, "user_id", "sign"
    )


def _build_sketches(city_reviews: DataFrame) -> DataFrame:
    return city_reviews.groupBy("city", "review_year").agg(
        F.sum("sign").alias("review_count"),
        # Hash the id first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("user_id"), _REVIEWER_SKETCH_BITS).alias("reviewers"),
    )


def _update_sketches(
    stored: DataFrame, changes: Changes, cities: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    by_reviewer = _join_reviews_to_cities(changes.rows, cities).groupBy(
        "city", "review_year", "user_id"
    )
    net_changes = stage(by_reviewer.agg(*sums("sign")).filter(col("sign") != 0)).frame
    changed_cities = fingerprints.join(stored, ["city", "roster"], "left_anti").select(
        "city"
    )
    stale = stage(
        changed_cities.union(
            net_changes.filter(col("sign") < 0).select("city")
        ).distinct()
    )
    mergeable_cities = fingerprints.join(stale.frame, "city", "left_anti")
    merged = (
        stored.filter(isnull("roster"))
        .drop("roster")
        .unionByName(_build_sketches(net_changes))
        .join(mergeable_cities, "city", "left_semi")
        .groupBy("city", "review_year")
        .agg(*sums("review_count"), hll_union_agg("reviewers").alias("reviewers"))
    )
    if not stale.rows:
        return merged
    stale_city_reviews = _join_reviews_to_cities(
        signed(changes.table), cities.join(stale.frame, "city", "left_semi")
    )
    return merged.unionByName(_build_sketches(stale_city_reviews))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of each city's sentiment scores."""
    score = col("sentiment_score")
    scored = read_table(spark, data_dir, "hotel_reviews").filter(score.isNotNull())
    quantiles = percentile_approx(score, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        with_city(scored, read_table(spark, data_dir, "hotels_core"))
        .groupBy("city")
        .agg(
            count("*").alias("score_count"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_complaint_phrases(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent bigrams in negative reviews, per language group.

    Every bigram with at least ``min_share`` of its group's total is reported, and none with under
    half of that. Each task shuffles one frequent-items sketch per group, not its distinct bigrams.
    """
    # A sketch that tracks n items has an error of at most 3.5 / n of the total. Here that is
    # min_share / 4, which is the margin on either side of the threshold.
    threshold = min_share * 0.75
    max_items_tracked = math.ceil(14 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("phrase"), lit(max_items_tracked)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )

    reviews = read_table(spark, data_dir, "hotel_reviews")
    phrases = (
        repartition_small_scan(
            reviews.filter(isnotnull("text") & is_negative()).select("language", "text")
        )
        .select(
            language_group("language").alias("language_group"),
            words("text").alias("words"),
        )
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .withColumn("phrase", explode(word_bigrams("words")))
    )
    estimates = inline("frequent").alias("phrase", "count_estimate")
    return (
        phrases.groupBy("language_group", "merger")
        .agg(sketch.alias("sketch"), count("*").alias("total_phrases"))
        .groupBy("language_group")
        .agg(top_k.alias("frequent"), *sums("total_phrases"))
        .select("language_group", estimates, "total_phrases")
        .filter(col("count_estimate") >= col("total_phrases") * threshold)
    )


def sentiment_audit_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    per_stratum: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Write ``sentiment_audit_sample``: scored reviews stratified evenly by language group and label.

    ``sample_weight`` is the number of reviews that each sampled row represents. Sampling uses a
    seeded hash, so it is independent of partitioning. Text is joined back only for sampled rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    review_columns = ["review_id", "language_group", "sentiment_score", "text"]
    stratum_keys = ["language_group", "sentiment_label"]
    population = (
        warehouse.read("hotel_reviews")
        .filter(all_not_null("review_id", "sentiment_score", "text"))
        .withColumn("language_group", language_group("language"))
        .select(*review_columns, sentiment_label().alias("sentiment_label"))
        .withColumn("ticket", xxhash64(lit(seed), *review_columns))
    )
    # The ``ticket`` hash is enough to distinguish versions of a review, so no text is shuffled.
    join_keys = [*stratum_keys, "ticket", "review_id"]
    candidates = stage(population.select(*join_keys).distinct()).frame
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sampled_keys = top_per_group(
        candidates, stratum_keys, ["ticket", "review_id"], per_stratum
    )
    staged_keys = stage(sampled_keys.join(stratum_sizes, stratum_keys))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    sample = (
        prefilter(population, staged_keys.frame, "review_id", staged_keys.rows)
        .join(staged_keys.frame, join_keys)
        .select(
            *review_columns,
            "sentiment_label",
            "stratum_size",
            weight.alias("sample_weight"),
        )
        .distinct()
    )
    return warehouse.table("sentiment_audit_sample").replace(sample).frame
