"""Approximate aggregates stay within their error bounds, and the audit sample is unbiased."""

import random
from collections import Counter

import pandas as pd
import pytest

from lodgelens.plans import estimates
from lodgelens.plans.shared_sql import CITIES, LANGUAGE_GROUP, label, words
from lodgelens.sources.tables import read_table
from tests.support import assert_same_rows, query_duckdb, sample_dir, settings, tuples

REVIEWS_WITH_CITY = (
    f"hotel_reviews JOIN {CITIES} USING (hotel_id) WHERE city IS NOT NULL"
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_reviewer_estimates(spark, data_dir):
    exact_sql = f"""
        SELECT city, year(created_date) AS review_year, count(*), count(DISTINCT user_id)
        FROM {REVIEWS_WITH_CITY} AND user_id IS NOT NULL AND created_date IS NOT NULL
        GROUP BY ROLLUP (city, review_year) HAVING count(*) > 0"""
    estimated = tuples(estimates.approx_city_reviewers(spark, data_dir))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimated, tuples(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert group == expected_group
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantile_estimates(spark, data_dir):
    scored_reviews_sql = f"{REVIEWS_WITH_CITY} AND sentiment_score IS NOT NULL"
    exact_sql = f"SELECT city, list(sentiment_score) FROM {scored_reviews_sql}"
    scores_by_city = dict(tuples(query_duckdb(data_dir, f"{exact_sql} GROUP BY city")))
    rows = estimates.approx_sentiment_quantiles(spark, data_dir).collect()
    assert sorted(row.city for row in rows) == sorted(scores_by_city)
    for row in rows:
        scores = scores_by_city[row.city]
        assert row.score_count == len(scores)
        assert (row.min_score, row.max_score) == (min(scores), max(scores))
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores)
                <= (quantile + 0.002) * len(scores) + 1
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.002) * len(scores) - 1
            )


def assert_frequent_phrases(spark, data_dir):
    negative_reviews_sql = "hotel_reviews WHERE sentiment_score < -0.3"
    tokens_sql = f"SELECT {LANGUAGE_GROUP}, {words('text')} FROM {negative_reviews_sql}"
    counts, totals = Counter(), Counter()
    for group, tokens in tuples(
        query_duckdb(data_dir, f"{tokens_sql} AND text IS NOT NULL")
    ):
        counts.update((group, " ".join(bigram)) for bigram in zip(tokens, tokens[1:]))
        totals[group] += len(tokens[1:])
    reported = estimates.approx_complaint_phrases(spark, data_dir).collect()
    for group, phrase, estimate, total in reported:
        assert total == totals[group] and counts[group, phrase] >= 0.001 * total
        assert abs(estimate - counts[group, phrase]) <= 0.001 * total
    frequent_phrases = {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert frequent_phrases <= {row[:2] for row in reported}


def test_phrase_estimates(spark, data_dir):
    assert_frequent_phrases(spark, data_dir)


def test_phrase_estimates_when_cardinality_exceeds_sketch_capacity(spark, given):
    rng = random.Random(4)

    def generate_word():
        return str(
            rng.randrange(10**6) if rng.random() < 0.5 else int(rng.paretovariate(0.7))
        )

    texts = (" ".join(generate_word() for _ in range(300)) for _ in range(1_000))
    assert_frequent_phrases(
        spark,
        given(hotel_reviews=[{"text": t, "sentiment_score": -1.0} for t in texts]),
    )


def test_audit_sample_is_stratified_and_unbiased(spark, data_dir):
    population_sql = f"""
        SELECT DISTINCT review_id, {LANGUAGE_GROUP} AS language_group, sentiment_score, text,
            {label("sentiment_score")} AS sentiment_label
        FROM hotel_reviews"""
    population = query_duckdb(data_dir, population_sql).to_pandas().dropna()
    join_keys = list(population.columns)
    stratum = ["language_group", "sentiment_label"]
    population["size"] = population.groupby(stratum)["text"].transform("size")
    for column in ("review_id", "sentiment_score"):
        ranks = population.groupby(stratum)[column].rank()
        population[f"place_by_{column}"] = (ranks - 0.5) / population["size"]

    sample = estimates.sentiment_audit_sample(spark, data_dir).toArrow().to_pandas()
    joined = pd.merge(sample, population, on=join_keys, validate="one_to_one")
    assert (
        len(joined) == len(sample) and (joined["stratum_size"] == joined["size"]).all()
    )
    sizes = population.groupby(stratum).size()
    assert joined.groupby(stratum).size().to_dict() == sizes.clip(upper=25).to_dict()
    assert joined.groupby(stratum)["sample_weight"].sum().to_dict() == pytest.approx(
        sizes.to_dict()
    )
    if len(joined):
        assert (joined.filter(like="place_by").mean() - 0.5).abs().max() < 0.08


def test_audit_sample_depends_on_seed_not_partitioning(spark, out):
    data_dir = sample_dir("sf0.01")
    baseline_df = estimates.sentiment_audit_sample(spark, data_dir, out, seed=1)
    assert_same_rows(read_table(spark, out, "sentiment_audit_sample"), baseline_df)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert_same_rows(
            estimates.sentiment_audit_sample(spark, data_dir, seed=1), baseline_df
        )
    assert tuples(estimates.sentiment_audit_sample(spark, data_dir, seed=2)) != tuples(
        baseline_df
    )
