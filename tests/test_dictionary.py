"""Dictionary lookup strategies return the same entries, and broadcast lookups avoid a shuffle."""

import math

import pytest
from pyspark.sql.functions import array, coalesce, col, concat, get, lit, struct, when

from lodgelens.operators import dictionary
from lodgelens.operators.dictionary import MAX_INLINE_TERMS, Dictionary
from lodgelens.operators.sentiment.learned import with_learned_score
from lodgelens.operators.subjects import with_subjects
from lodgelens.operators.topics import with_topic
from tests.support import frame
from tests.test_plans import get_executed_plan


@pytest.mark.parametrize("way", ["inline", "broadcast", "joined"])
def test_lookup_preserves_term_order_and_nulls(spark, monkeypatch, way):
    if way == "joined":
        monkeypatch.setattr(dictionary, "MOST_BROADCAST_BYTES", 0)
    entries = {"tốt": (0.1, [1, 2]), "": (None, []), "bad": (-2.0, None)}
    schema = "term string, weight double, lengths array<int>"
    lookup_df = frame(
        spark, schema, *((term, *entry) for term, entry in entries.items())
    )
    term_lists = [
        ["bad", "Bad", None, "tốt", "bad"],
        None,
        [],
        [None],
        [""],
        [""],
        ["other"],
    ]
    input_df = frame(spark, "id int, terms array<string>", *enumerate(term_lists))

    max_inline_terms = MAX_INLINE_TERMS if way == "inline" else 1
    lookup = Dictionary(
        lookup_df, col("term"), struct("weight", "lengths"), max_inline_terms
    )
    result_df = lookup.look_up(input_df, "terms", "entries")
    assert ("Join" in get_executed_plan(result_df)) == (way == "joined")
    expected = [terms and [entries.get(term) for term in terms] for terms in term_lists]
    assert [row.entries for row in sorted(result_df.collect())] == expected


def test_large_sentiment_model_scores_without_shuffle(spark):
    term = when(col("id") == 0, "very good").otherwise(col("id").cast("string"))
    weights_df = spark.range(MAX_INLINE_TERMS + 1).withColumns(
        {"term": term, "weight": lit(3.0)}
    )
    scored_df = with_learned_score(
        frame(spark, "text string", ("Very good!",)), weights_df
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert scored_df.first().score == pytest.approx(math.tanh(3 / 2))


def test_subjects_and_topics_avoid_shuffle_with_large_vocabulary(spark):
    known_term = get(lit(["en:bed", "en:", "en:awful"]), col("id").cast("int"))
    term = coalesce(known_term, concat(lit("en:"), "id"))
    terms_df = spark.range(MAX_INLINE_TERMS + 1).withColumn("term", term)
    texts_df = frame(spark, "language string, text string", ("en", "An awful bed."))
    complaints_df = with_subjects(texts_df, terms_df.withColumn("role", col("id") % 3))
    assert "Exchange" not in get_executed_plan(complaints_df)
    assert complaints_df.first().subjects == ["en:bed"]

    model_df = terms_df.select(
        "term", array(lit(1.0), 1 / (col("id") + 1)).alias("counts")
    )
    topics_df = with_topic(
        frame(spark, "terms array<string>", (["en:bed", "en:"],)), model_df, 2
    )
    assert "Exchange" not in get_executed_plan(topics_df)
    assert topics_df.first().topic == 2
