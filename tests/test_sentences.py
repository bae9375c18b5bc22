"""Batch tokenization matches the regex tokenizer without generating a row per word."""

import random
from collections import Counter
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql.functions import col, isnotnull, lit, lower, split, transform

from lodgelens.functions.text import ANY_SCRIPT_WORD, compose, matches
from lodgelens.operators import subjects, topics
from lodgelens.operators.sentences import tokenize_with_sentence_padding, count_bigrams
from tests.support import frame

TEXTS_SCHEMA = "id int, language string, marked boolean, text string"


@pytest.fixture(scope="module")
def texts(spark):
    """Return random mixed-script, punctuated texts with regex-tokenized reference ``sentences``."""
    rng = random.Random(1)
    characters = (
        "abAB  .!?;\n。！？,'1_\0\ufefféốİΣßДกิ漢か방😀𠀀𐐀ࡰ\U00031350\U000e0041"
    )
    samples = [
        "".join(rng.choices(characters, k=rng.randint(0, 30))) for _ in range(600)
    ]
    samples[300:300] = [None, "", "...", "a" + " " * 2**21 + "b.", ""]
    rows = [
        (n, rng.choice(["en", "vi", "", None]), rng.choice([True, False, None]), text)
        for n, text in enumerate(samples)
    ]
    return (
        frame(spark, TEXTS_SCHEMA, *rows)
        .withColumn("parts", split(lower(compose("text")), r"[.!?;\n。！？]+"))
        .withColumn(
            "sentences", transform("parts", lambda part: matches(part, ANY_SCRIPT_WORD))
        )
    )


def test_counts_bigrams_within_sentences(texts):
    counts, marked_counts = Counter(), Counter()
    for row in texts.filter(isnotnull("text")).collect():
        bigrams = [pair for words in row.sentences for pair in pairwise([*words, ""])]
        keys = [(row.language, *pair) for pair in [("", ""), *bigrams]]
        counts.update(keys)
        marked_counts.update(keys if row.marked else [])
    actual = count_bigrams(texts, col("marked")).collect()
    assert Counter(actual) == Counter(
        (*pair, n, marked_counts[pair]) for pair, n in counts.items()
    )


def test_tokenization_preserves_order_and_pads_each_sentence(texts):
    def pad_sentences(sentences):
        return [
            word and f"x:{word}" for words in sentences for word in [None, None, *words]
        ]

    for row in texts.withColumn(
        "terms", tokenize_with_sentence_padding(lit("x:"), gap=2)
    ).collect():
        assert row.terms == (row.sentences and pad_sentences(row.sentences))


def test_word_role_classification_avoids_explode(spark):
    reviews = frame(
        spark,
        TEXTS_SCHEMA,
        *((n, "en", n < 5, "An awful bed. No view!") for n in range(50)),
    )
    with mock.patch.object(subjects, "stage", wraps=subjects.stage) as stage_spy:
        subjects.classify_word_roles(reviews, col("marked"))
    plan = (
        stage_spy.call_args_list[0]
        .args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Generate" not in plan and "regexp_extract_all" not in plan


def test_topic_fit_deduplicates_term_sets_and_preserves_counts(spark):
    rows = [
        ["en:bed", "en:view", "en:"],
        ["en:view", "en:bed", "en:"],
        ["en:staff", "en:"],
    ] * 20
    complaints = frame(spark, "terms array<string>", *((terms,) for terms in rows))
    with mock.patch.object(
        topics, "_with_memberships", wraps=topics._with_memberships
    ) as spy:
        fit = topics.fit_topics(complaints, 2, 0.001, 2)
    assert {call.args[0].count() for call in spy.call_args_list} == {2}
    doc_counts = {row.term: sum(row.counts) for row in fit.model.collect()}
    assert doc_counts == pytest.approx(
        {"en:bed": 40, "en:view": 40, "en:staff": 20, "en:": 60}
    )
