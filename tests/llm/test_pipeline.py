"""End-to-end tests of the pipeline stages, and of every query on edge-case and empty tables."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import get, length, lit, pmod

import corpus_pipeline
from lodgelens.llm import queries
from lodgelens.llm.corpus import read_corpus
from lodgelens.staging import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    words,
    write_corpus,
)
from tests.support import frame

ROW_LEVEL_JOBS = [
    queries.personal_data_report,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.secret_report,
    queries.document_quality,
    queries.near_duplicate_classes,
]
PACKING_JOBS = [queries.packed_sequences, queries.training_shards, corpus_pipeline.run]


def write_test_corpus(
    spark,
    folder,
    rows,
    benchmark_text="a made-up benchmark item that no document holds",
):
    """Write the corpus tables, assigning languages round-robin by document ID."""
    lang = get(lit(list(SYLLABLES)), pmod("doc_id", lit(3)).cast("int"))
    docs = documents(spark, rows).withColumns({"lang": lang, "n_chars": length("text")})
    return write_corpus(
        folder,
        documents=docs.toArrow(),
        benchmark=frame(
            spark, "item_id long, text string", (1, benchmark_text)
        ).toArrow(),
        labels=frame(
            spark, "doc_id long, quality int", (904, 1), (903, 0), (900, 0)
        ).toArrow(),
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: generate_text(rng, 20, list(SYLLABLES)[n % 3]) for n in range(90)}
    benchmark_text = " ".join(words(rng, 40))
    unique_line = generate_text(rng, 9)
    multilingual_text = " ".join(
        word for lang in SYLLABLES for word in words(rng, 30, lang)
    )
    dropped_by_stage = {
        "language_id": {300: "12 345 !!!", 303: None, 306: multilingual_text},
        "line_dedup": {309: clean[0], 312: replace_random_words(rng, clean[3], 2)},
        "near_duplicates": {315: clean[6].replace(". ", ".\n")},
        "decontamination": {
            318: f"{generate_text(rng, 9)} {benchmark_text} {generate_text(rng, 3)}"
        },
    }
    texts = clean | {321: f"{clean[9]}\n{unique_line}"}
    texts |= {
        n: text for cases in dropped_by_stage.values() for n, text in cases.items()
    }
    data_dir = write_test_corpus(spark, tmp_path, texts.items(), benchmark_text)

    docs, remaining_ids = read_corpus(spark, data_dir), set(texts)
    input_dtypes = docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        docs = stage(apply_filter(spark, docs, data_dir)).frame
        remaining_ids -= dropped_by_stage[name].keys()
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            remaining_ids
        ), name
        assert docs.dtypes == input_dtypes
    deduplicated_doc = docs.filter("doc_id = 321").first()
    assert (deduplicated_doc.text, deduplicated_doc.n_chars) == (
        unique_line,
        len(unique_line),
    )
    assert {
        piece.doc_id for piece in pack(spark, docs, data_dir).collect()
    } == remaining_ids


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_queries_handle_edge_case_and_empty_tables(spark, tmp_path, rows):
    data_dir = write_test_corpus(spark, tmp_path, rows)
    with ThreadPoolExecutor(5) as pool:
        results = list(
            pool.map(
                lambda job: job(spark, data_dir).collect(),
                PACKING_JOBS + ROW_LEVEL_JOBS,
            )
        )
    assert all(bool(result) == bool(rows) for result in results)
    for result in results[len(PACKING_JOBS) :]:
        assert Counter(row.doc_id for row in result) == Counter(
            doc_id for doc_id, _ in rows
        )
