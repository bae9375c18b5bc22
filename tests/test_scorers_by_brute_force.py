"""Test the scorers against pure-Python references on random texts made of edge-case fragments."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lodgelens.functions.language import looks_vietnamese
from lodgelens.functions.text import WHITE_SPACE
from lodgelens.operators.sentiment.english import (
    english_dictionary,
    with_compound_score,
)
from lodgelens.operators.sentiment.english_extended import (
    extended_dictionary,
    with_extended_score,
)
from lodgelens.operators.sentiment.vietnamese import (
    BUILT_IN_LEXICON,
    with_lexicon_score,
)
from tests.support import evaluate, frame

LEXICON = {
    "good": ("valence", 1.9),
    "bad": ("valence", -2.5),
    "so-so": ("valence", -0.1),
    "café": ("valence", 0.7),
    "k": ("valence", 0.2),
    "10": ("valence", 1.0),
    "very": ("booster", 0.293),
    "barely": ("booster", -0.293),
    "isn't": ("negator", -0.74),
}
SEPARATORS = [" "] * 25 + [
    *WHITE_SPACE,
    *"!!??.,'-_\"",
    "",
    "",
    " ... ",
    "\u200b",
    "\u0301",
    "İ",
    "🌴",
    "½",
]


def generate_texts(fragments):
    rng = random.Random(8)

    def generate_fragment():
        apply_case = rng.choice([str.lower, str.lower, str.upper, str.title])
        return apply_case(rng.choice(fragments)) + rng.choice(SEPARATORS)

    return {
        "".join(generate_fragment() for _ in range(rng.randint(0, 9)))
        for _ in range(3_000)
    }


@pytest.fixture(scope="module")
def vietnamese_texts():
    # The last two fragments each contain two phrases that overlap by one letter.
    return generate_texts(
        [*" ".join(BUILT_IN_LEXICON).split(), *BUILT_IN_LEXICON, "tốtệ", "bẩngon"]
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = ((term, *entry) for term, entry in LEXICON.items())
    return frame(spark, "term string, kind string, weight double", *rows)


def compute_lexicon_score(text):
    tokens = re.findall(r"\w+", text.lower())
    counts = {p: (p in " ".join(tokens)) + tokens.count(p) for p in BUILT_IN_LEXICON}
    total = sum(count * BUILT_IN_LEXICON[phrase] for phrase, count in counts.items())
    return round(min(1, max(-1, total / 3)), 3)


def compute_compound_score(text):
    stripped_tokens = (
        token.strip(string.punctuation) for token in re.split(f"[{WHITE_SPACE}]", text)
    )
    tokens = [token for token in stripped_tokens if token]
    terms = [token.lower() for token in tokens]
    entries = [LEXICON.get(term, (None, 0)) for term in terms]
    total = 0
    for index, (kind, value) in enumerate(entries):
        if kind != "valence":
            continue
        if tokens[index].isupper() and any(map(str.islower, text)):
            value += math.copysign(0.733, value)
        for damping, (preceding_kind, weight) in zip(
            (1, 0.95, 0.9), reversed(entries[:index])
        ):
            if preceding_kind == "booster":
                value += weight * damping * (-1 if value < 0 else 1)
            elif preceding_kind == "negator":
                value *= weight
        if "but" in terms:
            value *= 0.5 if index < terms.index("but") else 1.5
        total += value
    if abs(total) <= 1e-9:
        return 0
    question_emphasis = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96)
    total += math.copysign(0.292 * min(text.count("!"), 4) + question_emphasis, total)
    return round(total / math.sqrt(total * total + 15), 3)


def make_text_df(spark, texts):
    return frame(spark, "text string", *((text,) for text in texts))


def test_built_in_lexicon_score_matches_reference(spark, vietnamese_texts):
    scored_df = with_lexicon_score(make_text_df(spark, vietnamese_texts), "text")
    assert dict(scored_df.collect()) == {
        text: compute_lexicon_score(text) for text in vietnamese_texts
    }


def test_vietnamese_letter_ratio_check_matches_reference(spark, vietnamese_texts):
    texts = {text + "x" * 80 for text in vietnamese_texts}
    expected = {
        t: 20 * len(re.findall("[ăđơưẠ-ỹ]", t.lower())) > len(t.lower()) for t in texts
    }
    assert evaluate(spark, looks_vietnamese, texts) == expected
    assert len(set(expected.values())) == 2


def test_english_compound_score_matches_reference(spark, lexicon):
    texts = generate_texts([*LEXICON, "but", "room"])
    scored_df = with_compound_score(
        make_text_df(spark, texts), col("text"), english_dictionary(lexicon)
    )
    assert dict(scored_df.collect()) == {
        text: compute_compound_score(text) for text in texts
    }


def test_scorers_handle_long_runs_of_repeated_characters(spark, lexicon):
    df = make_text_df(
        spark, [f"a{char * 300_000}b {char * 300_000} good ngon" for char in ".x "]
    )
    for scored_df in (
        with_lexicon_score(df, "text"),
        with_compound_score(df, col("text"), english_dictionary(lexicon)),
        with_extended_score(df, col("text"), extended_dictionary(lexicon)),
    ):
        assert scored_df.agg(F.min("score")).first()[0] > 0.4
