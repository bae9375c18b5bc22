"""Test the physical plan properties that the jobs rely on to scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    desc,
    grouping_id,
    lit,
    median,
    nullif,
    spark_partition_id,
    when,
)

from lodgelens.operators.cube import cube_distinct_counts, for_every_subset
from lodgelens.operators.joins import (
    MOST_BROADCAST_KEYS,
    broadcast_if_small,
    lookup_join,
    prefilter,
)
from lodgelens.operators.mart import build_mart, build_listings_with_photos
from lodgelens.operators.merge import update_matches
from lodgelens.operators.metrics import compute_rated_review_metrics
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.ranking import exact_median, top_per_group, with_running_weight
from lodgelens.operators.sentiment.routing import ReviewScorer
from lodgelens.sources.tables import read_table
from tests.support import LARGE_DATA_CONF, frame, sample_dir, settings, tuples


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture
def reviews(spark):
    return read_table(spark, sample_dir("sf0.001"), "hotel_reviews")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of sequential IDs in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000 + 1)
    return spark.range(60_000, numPartitions=8).select("id", key.alias("key"))


def test_metrics_use_column_pruning_and_predicate_pushdown(reviews):
    plan = get_executed_plan(compute_rated_review_metrics(reviews))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    assert (
        "ReadSchema: struct<hotel_id:string,rating:bigint,sentiment_score:double>"
        in plan
    )


def test_scoring_runs_in_one_jvm_pass_and_tokenises_once_per_scorer(spark, reviews):
    scorer = ReviewScorer(read_table(spark, sample_dir("sf0.001"), "english_lexicon"))
    plan = get_executed_plan(scorer.rescore(reviews))
    assert not re.search("Exchange|Join|Python", plan)
    assert plan.count("FileScan") == 1 and plan.count("IsWhite_Space") == 2


def test_mart_scans_and_shuffles_each_table_once(spark, reviews):
    hotels_df, photos_df = (
        read_table(spark, sample_dir("sf0.001"), name)
        for name in ("hotels_core", "hotel_photos")
    )
    inputs = hotels_df, compute_rated_review_metrics(reviews), photos_df
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(build_listings_with_photos(*inputs))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (3, 3)
    assert not any("sf0.001" in file for file in build_mart(*inputs).inputFiles())


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, skewed, how):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("greatest"))
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_executed_plan(skewed.join(lookup_df, "key", how))
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed, lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    "most_bytes, join", [(10_000, "BroadcastHash"), (1_000, "SortMerge")]
)
def test_merge_source_is_broadcast_only_within_size_threshold(
    spark, skewed, monkeypatch, most_bytes, join
):
    monkeypatch.setattr("lodgelens.operators.joins.MOST_BROADCAST_BYTES", most_bytes)
    target_df = skewed.withColumn("note", lit("old"))
    source_df = broadcast_if_small(
        frame(spark, "key bigint, note string", (2, "x" * 999))
    )
    with settings(spark, LARGE_DATA_CONF):
        merged_df = update_matches(target_df, source_df, "key")
        assert f"{join}Join" in get_executed_plan(merged_df)
    assert merged_df.filter("matched").count() == 40


def test_prefilter_broadcasts_keys_only_within_key_limit(spark, skewed):
    keys_df = frame(spark, "key bigint", (2,), (None,))
    df = skewed.withColumn("key", nullif("key", lit(0)))
    assert prefilter(df, keys_df, "key", MOST_BROADCAST_KEYS + 1) is df
    with settings(spark, LARGE_DATA_CONF):
        filtered_df = prefilter(df, keys_df, "key", 2)
        assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert tuples(filtered_df.groupBy("key").count()) == [(None, 20_000), (2, 40)]


def test_cube_does_not_shuffle_values_per_grouping_set(spark, skewed):
    df = skewed.select(
        "key", *((col("id") % n).alias(name) for name, n in zip("ab", (2, 7)))
    )
    counts_df = cube_distinct_counts(df, ["a", "b"], "key", "keys")
    plan_after_explode = get_executed_plan(counts_df).partition("Generate explode")[0]
    assert plan_after_explode.count("Exchange") == 1
    assert not re.search(r"Exchange hashpartitioning.*key#", plan_after_explode)
    expected = df.cube("a", "b").agg(grouping_id(), countDistinct("key"))
    assert tuples(counts_df.select("a", "b", "totalled", "keys")) == tuples(expected)


def test_cube_bounds_exploded_rows_per_task(spark):
    dimensions = {name: col("id") % 3 for name in "abcdefgh"}
    df = spark.range(100_000).withColumns(dimensions)
    with mock.patch(
        "lodgelens.operators.cube.for_every_subset", wraps=for_every_subset
    ) as explode_spy:
        cube_distinct_counts(df, list(dimensions), "id", "ids")
    partition_sizes_df = (
        explode_spy.call_args.args[0].groupBy(spark_partition_id()).count()
    )
    assert (
        max(size for _, size in partition_sizes_df.collect()) * 2 ** len(dimensions)
        < 600_000
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["key"], ["id"], 3))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_running_weights_and_medians_span_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        cumulative_df = with_running_weight(
            skewed, ["key"], [desc("id")], lit(1)
        ).filter("key = 0")
        assert cumulative_df.select(spark_partition_id()).distinct().count() > 1
        assert tuples(cumulative_df) == [
            (3 * n, 0, 19_999 - n, 20_000) for n in range(20_000)
        ]
        expected = skewed.groupBy("key").agg(median("id"))
        assert tuples(exact_median(skewed, ["key"], "id")) == tuples(expected)


def test_only_scans_with_too_few_splits_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
