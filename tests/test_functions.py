"""Tests for column functions against hand-computed expected values."""

import unicodedata
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lodgelens.functions import cells, dates, documents, geo, labels, language, text
from lodgelens.functions.measures import exact_rounded_mean
from tests.awkward import NBSP, WIDE_SPACE
from tests.support import evaluate, frame, tuples, utc

TEXT_CASES = {
    text.trim: {f"{NBSP}\n a b{WIDE_SPACE}\t": "a b", "à": "à", " ": "", None: None},
    text.words: {
        "Phòng TỐT, a_b 42!": ["phòng", "tốt", "a_b", "42"],
        "?!": [],
        None: None,
    },
    text.spaced_tokens: {
        f'"Wasn\'t" ... check-in!{NBSP}“OK”': ["Wasn't", "check-in", "“OK”"],
        "": [],
    },
    text.words_of_any_script: {"Café 部屋は 7": ["café", "部", "屋", "は"], None: None},
    text.compose: {unicodedata.normalize("NFD", "tuyệt vời"): "tuyệt vời", None: None},
    text.fold_place: {" Đà NẴNG ": "da nang", None: None},
    cells.as_id: {
        "12.0": "12",
        " 12.00 ": "12",
        "012": "012",
        "1.50": "1.50",
        "a.0": "a.0",
        " ": None,
    },
    cells.as_integer: {
        "5": 5,
        " +5.00 ": 5,
        "-1": -1,
        "4.5": None,
        "1e1": None,
        "five": None,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    },
    cells.as_double: {
        " 16.05 ": 16.05,
        "-1.605E+01": -16.05,
        "16,05": None,
        "16.05°": None,
        "NaN": None,
        "1e999": None,
        "1f": None,
    },
    cells.as_date: {
        "2024-02-29": date(2024, 2, 29),
        " 2025-03-14T23:59:59 ": date(2025, 3, 14),
        "2025-03-14 24:00:00": None,
        "2025-02-30": None,
        "2025-03": None,
        "14/03/2025": None,
    },
    language.usable_code: {
        " RU ": "ru",
        "vi\n": "vi",
        "zhCN": "zhcn",
        "en-us": None,
        "English": None,
    },
    language.primary_code: {
        "en-US": "en",
        "en_AU": "en",
        "zhCN": "zhcn",
        "-en": None,
        "abcde-x": None,
    },
    language.country_label: {"ru": "Russia", "zhcn": "Other/Unknown", None: None},
    language.language_group: {
        " VI-vn ": "vi",
        "English": "en",
        "fr": "other",
        None: "other",
    },
    language.declared_route: {"vie": "lexicon", "EN": "compound", "fr": None, "": None},
    language.looks_vietnamese: {
        "Đ" + "a" * 18: True,
        "đ" + "a" * 19: False,
        "très élevé": False,
        "": False,
    },
    documents.is_json_object: {
        ' {"a": [1, {"b": null}], "a": 2}\n': True,
        "{}": True,
        '{"a": 1} x': False,
        '{"a": 1}]': False,
        '{"a": 1},{"a": 1}': False,
        '{"a": 1,}': False,
        '{"a": NaN}': False,
        "{'a': 1}": False,
        '{"a": [1': False,
        "[{}]": False,
        "null": False,
        "": False,
        None: False,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    assert evaluate(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_star_buckets_include_lower_bound(spark):
    stars = {4.5: 5, 4.49: 4, 4.0: 4, 3.0: 3, 2.0: 2, 1.99: 1, None: 1}
    expected = {rating: "★" * count for rating, count in stars.items()}
    assert evaluate(spark, labels.rating_stars, stars, "double") == expected


def test_threshold_and_null_scores_are_neutral(spark):
    expected = {
        0.3: "Neutral",
        0.31: "Positive",
        -0.3: "Neutral",
        -0.31: "Negative",
        None: "Neutral",
    }
    assert evaluate(spark, labels.sentiment_label, expected, "double") == expected


def test_lat_long_has_no_scientific_notation_or_trailing_zeros(spark):
    expected = {
        (16.0, 108.25): "16,108.25",
        (100.0, -0.00001): "100,-0.00001",
        (-0.0000004, -1.2345675): "0,-1.234568",
        (1e40, 0.0): "1" + "0" * 40 + ",0",
        (None, 108.25): None,
    }
    df = frame(spark, "latitude double, longitude double", *expected).select(
        "*", geo.lat_long()
    )
    assert {(lat, lon): formatted for lat, lon, formatted in df.collect()} == expected


def test_exact_mean_rounds_half_to_even_at_two_decimals(spark):
    groups = {
        "half, to even below": [4] * 7 + [5],
        "half, to even above": [4] * 5 + [5] * 3,
        "half that no double holds": [2] * 13 + [3] * 27,
        "negative half": [-4] * 7 + [-5],
        "thirds": [1, 2, 2],
        "too large to sum": [2**63 - 1] * 3,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    ratings_df = frame(spark, "name string, rating bigint", *rows, ("unrated", None))
    expected = {
        name: float(round(Fraction(sum(v), len(v)), 2)) for name, v in groups.items()
    }
    means_df = ratings_df.groupBy("name").agg(exact_rounded_mean("rating"))
    assert dict(means_df.collect()) == {**expected, "unrated": None}


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps_df = frame(
        spark,
        "at timestamp",
        (utc(1969, 12, 31, 23, 59, 59, 5),),
        (utc(2025, 3, 1, 0, 10),),
    )
    assert tuples(timestamps_df.select(dates.utc_date("at"), dates.utc_hour("at"))) == [
        (date(1969, 12, 31), utc(1969, 12, 31, 23)),
        (date(2025, 3, 1), utc(2025, 3, 1)),
    ]


def test_object_members_distinguishes_strings_from_numbers_and_keeps_duplicate_keys(
    spark,
):
    document = '{"a": 4, "a": "4", "q\\"": 4.0, "n": null}'
    members = evaluate(spark, documents.object_members, [document])[document]
    assert members == [("a", "4"), ("a", '"4'), ('q"', "4.0"), ("n", None)]


def test_handles_long_runs_of_repeated_characters(spark):
    size = 200_000
    texts_df = frame(
        spark,
        "dashes string, chain string, document string",
        (
            "a" + "-" * size + " b",
            "a-" * size + "a",
            '{"k": "' + "\\n" * size + '", "rooms": 5}',
        ),
    )
    sizes_df = texts_df.select(
        F.size(text.spaced_tokens("dashes")),
        F.size(text.spaced_tokens("chain")),
        F.size(documents.object_members("document")),
    )
    assert tuple(sizes_df.first()) == (2, 1, 2)
