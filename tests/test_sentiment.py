"""Tests for the sentiment scorers against hand-calculated scores."""

import math
import unicodedata

import pytest
from pyspark.sql.functions import col

from lodgelens.operators.dictionary import MAX_INLINE_TERMS
from lodgelens.operators.sentiment.english import (
    english_dictionary,
    with_compound_score,
)
from lodgelens.operators.sentiment.english_extended import (
    extended_dictionary,
    with_extended_score,
)
from lodgelens.operators.sentiment.routing import ReviewScorer
from lodgelens.operators.sentiment.vietnamese import (
    with_lexicon_score,
    with_phrase_score,
)
from lodgelens.plans.scorers import en_compound_full_rules, en_compound_score
from tests.support import frame, sample_dir, tuples

parametrize_inline_and_join = pytest.mark.parametrize(
    "most_inline_terms", [MAX_INLINE_TERMS, 1]
)


@pytest.fixture
def lexicon(spark):
    valences = {
        "good": 2.0,
        "bad": -2.0,
        "no": -1.2,
        "kind": 2.4,
        "die": -2.9,
        "smiling": 1.6,
    }
    return frame(
        spark,
        "term string, kind string, weight double",
        *((term, "valence", weight) for term, weight in valences.items()),
        ("very", "booster", 0.3),
        ("not", "negator", -0.5),
    )


def texts(spark, cases):
    return frame(spark, "text string", *((text,) for text in cases))


def normalise_scores(raw_scores):
    return {
        text: round(total / math.sqrt(total**2 + 15), 3)
        for text, total in raw_scores.items()
    }


def test_built_in_lexicon_adds_distinct_substring_and_per_token_matches(spark):
    expected = {
        "tuyệt vời": 1.0,
        "Không tốt!": 0.333,
        "buồn": -0.2,
        "không\n hài... lòng": -0.333,
        "tệ, tệ!": -1.0,
        "ngon ngon ngon": 0.933,
        "abc": 0.0,
        " ": 0.0,
        None: 0.0,
    }
    assert (
        dict(with_lexicon_score(texts(spark, expected), "text").collect()) == expected
    )


@parametrize_inline_and_join
def test_compound_rules(spark, lexicon, most_inline_terms):
    raw_scores = {
        '"Good".': 2,
        "GOOD room": 2.733,
        "GOOD ROOM": 2,
        "very bad": -2.3,
        "very x good": 2 + 0.3 * 0.95,
        "very x y good": 2 + 0.3 * 0.9,
        "very x y z good": 2,
        "not very good": 2.3 * -0.5,
        "very not good": -1 - 0.3 * 0.95,
        "not ... - ... good": -1,
        "good BUT bad but bad": 1 - 3 - 3,
        "good!!!!!!": 2 + 4 * 0.292,
        "bad?": -2,
        "bad???": -2 - 3 * 0.18,
        "bad????": -2 - 0.96,
        "good bad!": 0,
        "x " * 20_000 + "good": 2,
        "": 0,
        None: 0,
    }
    dictionary = english_dictionary(lexicon, most_inline_terms)
    scored = with_compound_score(texts(spark, raw_scores), col("text"), dictionary)
    assert dict(scored.collect()) == normalise_scores(raw_scores)


def test_extended_rules(spark, lexicon):
    raw_scores = {
        "room :)": 2.0,
        "room :-(": -1.5,
        "room\N{SMILING FACE WITH SUNGLASSES}": 1.6,
        "breakfast to die for": 3.0,
        "no": -1.2,
        "no good": 2 * -0.74,
        "never good": 2 * -0.74,
        "never this good": 2 * 1.25,
        "without doubt good": 2,
        "the least good": 2 * -0.74,
        "at least good": 2,
        "kind staff": 2.4,
        "kind of good": 2 - 0.293,
        "hardly good": 2 - 0.293,
        "shouldn't be bad": -2 * -0.74,
        "not good": 2 * -0.5,
        "VERY good": 2 + 0.3 + 0.733,
        "VERY GOOD": 2.3,
        "good but bad!": 1 - 3 - 0.292,
        "": 0,
        None: 0,
    }
    scored = with_extended_score(
        texts(spark, raw_scores), col("text"), extended_dictionary(lexicon)
    )
    assert dict(scored.collect()) == normalise_scores(raw_scores)


def test_idioms_emoticons_and_emoji_use_defaults_unless_lexicon_overrides(spark):
    raw_scores = {
        "room👍": 2.0,
        "not 👍🏽": 2.0 * -0.74,
        "😡😡": -6.0,
        "🙂": -0.5,
        "room =] ;-D": 2.0 + 2.3 + 0.733,
        "(To die for)": 3.0,
        "it was the bomb, yeah right": 3.0 - 2.0,
        "the bomber": 0,
        "a kiss of death!": -1.5 - 0.292,
    }
    entries = [("🙂", "valence", -0.5), ("death", "valence", -3.0)]
    lexicon = frame(spark, "term string, kind string, weight double", *entries)
    scored = with_extended_score(
        texts(spark, raw_scores), col("text"), extended_dictionary(lexicon)
    )
    assert dict(scored.collect()) == normalise_scores(raw_scores)


def test_extended_scores_correlate_with_core_scores(spark):
    data_dir = sample_dir("sf0.001")
    core = en_compound_score(spark, data_dir).withColumnRenamed("score", "core")
    joined = en_compound_full_rules(spark, data_dir).join(core, "review_id")
    assert joined.corr("score", "core") > 0.9


@parametrize_inline_and_join
def test_longer_phrases_override_nested_but_not_overlapping_matches(
    spark, most_inline_terms
):
    phrases = {"tốt": 0.9, "không tốt": -1.2, "tốt lắm": 1.5, "không tốt gì cả": -2.4}
    expected = {
        "TỐT, tốt": (2, 0.6),
        unicodedata.normalize("NFD", "Không\n\ntốt"): (1, -0.4),
        "không tốt lắm": (2, 0.1),
        "không tốt gì": (1, -0.4),
        "không tốt gì cả không tốt gì cả": (2, -1.0),
        "tốtlắm": (0, 0.0),
        "": (0, 0.0),
    }
    lexicon = frame(spark, "phrase string, weight double", *phrases.items())
    scored = with_phrase_score(
        texts(spark, expected), "text", lexicon, most_inline_terms
    )
    assert {
        text: (matches, score) for text, matches, score in scored.collect()
    } == expected


def test_routes_by_declared_language_then_falls_back_to_text(spark, lexicon):
    reviews = frame(
        spark,
        "review_id string, language string, text string, sentiment_score double",
        (None, "vi", "tốt", 0.5),
        ("1", " VI-vn ", "good", 0.5),
        ("2", "English", "tốt", 0.5),
        ("3", "fr", "tốt", None),
        ("4", None, "good", 0.5),
        ("5", "en", None, 0.5),
    )
    scored = ReviewScorer(lexicon).rescore(reviews)
    assert tuples(scored.select("review_id", "route", "sentiment_score")) == [
        (None, None, 0.5),
        ("1", "lexicon", 0.0),
        ("2", "compound", 0.0),
        ("3", "lexicon", 0.667),
        ("4", "compound", 0.459),
        ("5", None, 0.5),
    ]
