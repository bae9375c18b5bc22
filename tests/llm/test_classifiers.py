"""Tests for the language and quality classifiers on held-out documents."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from lodgelens.llm.corpus import read_corpus
from lodgelens.llm.language import fit_language_model
from lodgelens.llm.quality import fit_quality_model
from lodgelens.llm.queries import document_languages, document_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support import evaluate, frame, sample_dir, tuples

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def generate_low_quality_text(rng):
    """Generate a synthetic navigation menu or all-caps line."""
    return rng.choice([" | ".join(words(rng, 20)), "!! ".join(words(rng, 20)).upper()])


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 8, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    edge_cases = [
        (None, None, "en"),
        (1, "", "de"),
        (1, "unlabelled", None),
        (2, "123", "digits"),
    ]
    return fit_language_model(
        frame(spark, LABELLED_DOCUMENTS_SCHEMA, *rows, *rows[:3], *edge_cases)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(2)
    texts = [
        "\n".join(
            generate_text(rng, 2) if n % 2 else generate_low_quality_text(rng)
            for _ in range(6)
        )
        for n in range(200)
    ]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (5, 1),
        (7, 0),
        (900, 0),
        (901, 1),
        (905, 1),
        (4, 9),
    ]
    labels = frame(
        spark, LABELS_SCHEMA, *((n, n % 2) for n in range(200)), *edge_case_labels
    )
    return fit_quality_model(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), labels
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    predictions = document_languages(spark, data_dir)
    rows = predictions.join(read_corpus(spark, data_dir), "doc_id").collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98


def test_predicts_quality_of_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    labels = read_corpus(spark, data_dir, "labels")
    held_out = (
        document_quality(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    accuracy_by_label = dict(held_out.groupBy("quality").agg(accuracy).collect())
    assert accuracy_by_label[0] > 0.9 and accuracy_by_label[1] > 0.97


@pytest.mark.parametrize(
    "query, table, wrong",
    [
        (document_languages, "documents", {"lang": "xx"}),
        (document_quality, "labels", {"quality": 0}),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path, query, table, wrong
):
    data_dir = sample_dir("sf0.001")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    rows = [
        r | wrong if is_held_out(r["doc_id"]) else r for r in tables[table].to_pylist()
    ]
    tables[table] = pa.Table.from_pylist(rows[::-1], tables[table].schema)
    assert tuples(query(spark, write_corpus(tmp_path, **tables))) == tuples(
        query(spark, data_dir)
    )


def test_language_model_trains_on_all_labelled_documents(spark):
    # Each synthetic text repeats a unique character, so its label can't be learned from other rows.
    rng = random.Random(7)
    rows = [(n, chr(0x4E00 + n) * 12, rng.choice(["ja", "zh"])) for n in range(5_000)]
    model = fit_language_model(frame(spark, LABELLED_DOCUMENTS_SCHEMA, *rows))
    predictions = (
        model.predict(pa.array([text for _, text, _ in rows])).field("lang").to_pylist()
    )
    assert sum(lang == row[2] for lang, row in zip(predictions, rows)) > 0.97 * len(
        rows
    )


def test_detects_rare_language_after_averaging_many_shards(spark):
    rng = random.Random(8)
    languages = ["en"] * 1_000 + ["de"] * 500 + ["ru"] * 2
    rows = [(n, generate_text(rng, 8, lang), lang) for n, lang in enumerate(languages)]
    model = fit_language_model(
        frame(spark, LABELLED_DOCUMENTS_SCHEMA, *rows), shard_bytes=2**15
    )
    unseen_texts = pa.array([generate_text(rng, 3, lang) for lang in SYLLABLES])
    assert model.predict(unseen_texts).field("lang").to_pylist() == list(SYLLABLES)


def test_code_switched_text_is_labelled_per_span(spark, language_model):
    rng = random.Random(3)
    parts = [
        ("en", generate_text(rng, 5)),
        ("de", generate_text(rng, 1, "de")),
        ("ru", generate_text(rng, 1, "ru")),
    ]
    text = "😀 " + " ".join(part for _, part in parts)
    result = evaluate(spark, language_model.identify, [text])[text]
    assert [
        (span.lang, text[span.start : span.end] + ".") for span in result.spans
    ] == parts
    english_ratio = len(parts[0][1].split()) / (len(text.split()) - 1)
    assert (result.lang, result.score) == ("en", pytest.approx(english_ratio, abs=0.02))


def test_language_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    rng = random.Random(4)
    long_text = generate_text(rng, 2_000) + " " + generate_text(rng, 3_000, "de")
    long_word = "schung" * 50_000
    non_alphabetic_texts = [None, "", " \n", "12 + 3 😀", "́"]
    results = evaluate(
        spark,
        language_model.identify,
        [long_text, long_word, "漢", *non_alphabetic_texts],
    )
    assert (
        results[long_text].lang == results[long_word].lang == "de"
        and results["漢"].lang in SYLLABLES
    )
    assert all(
        tuple(results[text]) == ("und", 0.0, []) for text in non_alphabetic_texts
    )


def test_quality_is_scored_per_line_and_weighted_by_length(spark, quality_model):
    rng = random.Random(5)
    lines = [
        generate_text(rng, 3),
        generate_text(rng, 2),
        "",
        generate_low_quality_text(rng),
        generate_low_quality_text(rng),
        " ",
        generate_text(rng, 2),
    ]
    text = "\n".join(lines)
    result = evaluate(spark, quality_model.assess, [text])[text]
    line_predictions = [
        (text[line.start : line.end], line.good > 0.5) for line in result.lines
    ]
    assert line_predictions == [
        (line, line.endswith(".")) for line in lines if line.strip()
    ]
    good_ratio = sum(len(line) for line, is_good in line_predictions if is_good) / sum(
        len(x) for x, _ in line_predictions
    )
    assert result.score == pytest.approx(good_ratio, abs=0.03)


def test_blank_texts_score_zero_and_long_texts_are_not_truncated(spark, quality_model):
    rng = random.Random(6)
    long_text = "\n".join(
        [generate_text(rng, 2) for _ in range(1_000)]
        + [generate_low_quality_text(rng) for _ in range(9_000)]
    )
    results = evaluate(spark, quality_model.assess, [None, "", " \n\n", long_text])
    assert [tuple(results[text]) for text in (None, "", " \n\n")] == [(0.0, [])] * 3
    assert (
        len(results[long_text].lines) == 10_000
        and 0.03 < results[long_text].score < 0.15
    )


def test_empty_training_data_yields_neutral_predictions(spark):
    empty_df = frame(spark, LABELLED_DOCUMENTS_SCHEMA)
    language = evaluate(spark, fit_language_model(empty_df).identify, ["text"])["text"]
    model = fit_quality_model(empty_df, frame(spark, LABELS_SCHEMA))
    assert (
        language.lang == "und"
        and evaluate(spark, model.assess, ["text"])["text"].score == 0.5
    )
