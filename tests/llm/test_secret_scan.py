"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lodgelens.llm.queries import secret_report
from lodgelens.llm.secret_scan import max_window_entropy, secret_spans
from tests.llm.support import write_corpus
from tests.support import evaluate, tuples

FAKE_API_KEY = "q7Zp2LxV9rKd4WmT8bYc3NhG"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
FRAGMENTS = [*"=: \"'\n😀é", "token=", "API_Key", "ſecret=", "AKIA", "QQ77QQ7"]
FRAGMENTS += ["deadbeef", "0a1b2c3"]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def get_high_entropy_strings(text, spans):
    return [text[span.start : span.end] for span in spans if span.kind == "entropy"]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)]
    texts += [None, "😀 0123456789abcdef" * 5_000, "f" * 50_000]
    spans_by_text = evaluate(spark, secret_spans, texts)
    for text, spans in spans_by_text.items():
        assert [
            tuple(span) for span in spans if span.kind != "entropy"
        ] == find_reference_spans(text)
    assert {
        span.kind for spans in spans_by_text.values() for span in spans
    } >= REFERENCE_RULES.keys()


@pytest.mark.parametrize("window", [1, 6])
def test_incremental_entropy_matches_per_window_recomputation(spark, window):
    rng = random.Random(2)
    values = [
        "".join(rng.choices("aaabbcd", k=rng.randint(1, 30))) for _ in range(200)
    ] + ["a" * 9]
    max_entropies = evaluate(
        spark, lambda column: max_window_entropy(col(column), "abcd", window), values
    )
    for value, max_entropy in max_entropies.items():
        windows = [value[n : n + window] for n in range(len(value) - window + 1)]
        assert max_entropy == (
            pytest.approx(max(map(entropy, windows)), abs=1e-8) if windows else None
        )


def test_detects_nearly_all_random_keys_for_each_charset(spark):
    rng = random.Random(3)
    for letters in ("ABCDEF", string.ascii_lowercase, string.ascii_letters + "+/"):
        keys = ["".join(rng.choices(letters + string.digits, k=40)) for _ in range(200)]
        spans_by_key = evaluate(spark, secret_spans, keys)
        assert (
            sum(
                get_high_entropy_strings(key, spans) == [key]
                for key, spans in spans_by_key.items()
            )
            >= 194
        )


def test_detects_padded_key_and_ignores_benign_strings(spark):
    padded = "A" * 300 + FAKE_API_KEY + "A" * 300
    assert entropy(padded) < 1
    expected = {
        f"😀 use {FAKE_API_KEY}, please": [FAKE_API_KEY],
        padded: [padded],
        "ab12" * 20: [],
        "Donaudampfschifffahrtsgesellschaft quickBrownFoxJumpsOverLazyDog2": [],
        "/usr/local/share/HTTPWorker/v2/big-file_x 73019482650918273645": [],
        "3f2b8c1d-9e4a-47d6-b05c-1a8e7f6d2c93": [],
        f"sha256-{FAKE_API_KEY} {FAKE_API_KEY}EXAMPLE": [],
    }
    spans_by_text = evaluate(spark, secret_spans, expected)
    assert {
        text: get_high_entropy_strings(text, spans)
        for text, spans in spans_by_text.items()
    } == expected


def test_allow_list_only_suppresses_entropy_spans(spark):
    text = f"token={FAKE_API_KEY}"
    spans_by_text = evaluate(
        spark, lambda column: secret_spans(column, allow_list=["^q7Z"]), [text]
    )
    assert [span.kind for span in spans_by_text[text]] == ["assign"]


def test_secret_report_runs_without_shuffle_or_python_udfs(spark, tmp_path):
    table = pa.table({"doc_id": [1], "text": ["é Token: '3f2b8c1d9e4a47d6b05c1a8e'"]})
    report = secret_report(spark, write_corpus(tmp_path, documents=table))
    digest = hashlib.sha256(b"assign:2:34,hex:10:34").hexdigest()
    assert tuples(report) == [
        (1, 1, 0, 1, digest, "assign:2:34,hex:10:34,entropy:10:34", 1)
    ]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
