"""Test benchmark decontamination against a dense SVD, exhaustive alignment and injected leaks."""

import random
import tracemalloc
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.llm import decontamination
from lodgelens.llm import latent_space as latent
from lodgelens.llm.decontamination import (
    LeakSearchConfig,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from lodgelens.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import frame, tuples

ITEMS_SCHEMA = "item_id long, text string"


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(1)
    for _ in range(100):
        item, text = rng.integers(4, size=rng.integers(1, 9)), rng.integers(4, size=12)
        weights = np.array([np.ones(len(item)), rng.random(len(item))])

        @cache
        def compute_lcs_weight(row, i, j):
            if i == len(item) or j == len(text):
                return 0
            aligned_weight = compute_lcs_weight(row, i + 1, j + 1) + weights[row, i] * (
                item[i] == text[j]
            )
            return max(
                aligned_weight,
                compute_lcs_weight(row, i + 1, j),
                compute_lcs_weight(row, i, j + 1),
            )

        expected = [compute_lcs_weight(0, 0, 0), compute_lcs_weight(1, 0, 0)]
        assert weighted_lcs(item, text, weights) == pytest.approx(expected)


def test_idf_and_randomized_svd_match_dense_reference(spark):
    rng = random.Random(2)
    topics = [words(rng, 14, lang) for lang in SYLLABLES]
    texts = [
        " ".join(rng.choices(topics[n % 5 % 3], k=rng.randint(20, 70)))
        for n in range(150)
    ]
    passages = latent.Passages.of(Words.of(pa.array(texts)))
    terms = np.setdiff1d(passages.terms, [latent.PADDING_TERM])
    has_term = (passages.terms[:, :, None] == terms).any(axis=1)
    idf = latent.compute_idf(documents(spark, enumerate(texts)))
    assert idf[terms] == pytest.approx(
        np.log1p((len(has_term) + 1) / (has_term.sum(axis=0) + 1))
    )

    matrix = has_term * idf[terms]
    _, expected_values, expected_vectors = np.linalg.svd(
        2 * matrix / np.linalg.norm(matrix, axis=1)[:, None]
    )
    packed_rows = ((value, 2.0) for value in passages.packed_terms().to_pylist())
    passages_df = frame(spark, "terms binary, scale double", *packed_rows).repartition(
        3
    )
    values, vectors = latent.randomized_svd(
        passages_df, latent.TermSpace.over(terms, idf), 3, 2
    )
    assert values == pytest.approx(expected_values[:3], rel=1e-3)
    assert np.abs(expected_vectors[:3] @ vectors) == pytest.approx(np.eye(3), abs=0.01)


def test_latent_space_is_fitted_on_all_passages(spark):
    rng = random.Random(4)
    vocabulary = words(rng, 300)
    texts = [" ".join(rng.choices(vocabulary, k=160)) for _ in range(2_000)]
    benchmark = frame(spark, ITEMS_SCHEMA, (1, " ".join(words(rng, 20, "de"))))
    with mock.patch.object(
        latent, "randomized_svd", wraps=latent.randomized_svd
    ) as mock_svd:
        find_leaks(documents(spark, enumerate(texts)), benchmark)
    fitted_passages = latent.unpack_terms(
        mock_svd.call_args.args[0].toArrow()["terms"].combine_chunks()
    )
    assert len(fitted_passages) == 2_000 * 9 + 1


def compute_gram_product_in_one_task(spark, monkeypatch, batches, space, thin_matrix):
    monkeypatch.setattr(
        latent, "sum_over_partitions", lambda _, compute, __: compute(batches)
    )
    return latent._gram_product(spark.range(0), space, thin_matrix)


def make_record_batch(terms, scale=1.0):
    return pa.record_batch({"terms": [terms.tobytes()], "scale": [scale]})


@pytest.mark.parametrize("rank", [1, 8, 19])
def test_gram_product_matches_dense_reference_with_overlapping_passages(
    spark, monkeypatch, rank
):
    rng = random.Random(5)
    np_rng = np.random.default_rng(5)
    known_words = words(rng, 90)
    oov_words = words(rng, 40, "ru")
    texts = [
        " ".join(rng.choices(known_words + oov_words, k=rng.randint(1, 200)))
        for _ in range(60)
    ]
    texts = [" ".join(oov_words), *texts, *[texts[0]] * 3, f"{known_words[0]} " * 500]
    terms = latent.Passages.of(Words.of(pa.array(texts))).terms
    idf = np.append(np_rng.uniform(1, 9, latent.PADDING_TERM), 0).astype(np.float32)
    known_terms = np.unique(
        latent.hashes_to_terms(Words.of(pa.array(known_words)).hashes)
    )
    matrix = (terms[:, :, None] == known_terms).any(axis=1) * idf[known_terms]
    matrix = 3 * matrix / np.linalg.norm(idf[terms], axis=1)[:, None]
    space = latent.TermSpace.over(known_terms, idf)
    thin_matrix = np_rng.standard_normal((len(known_terms), rank))
    # The first three batches cover empty input, only out-of-vocabulary words, and a single passage.
    batches = [
        make_record_batch(part, 3.0) for part in np.split(terms, [0, 2, 3, 67, 130])
    ]
    product = compute_gram_product_in_one_task(
        spark, monkeypatch, batches, space, thin_matrix
    )
    assert product == pytest.approx(matrix.T @ (matrix @ thin_matrix), abs=1e-3)


def test_gram_product_on_long_text_does_not_materialize_all_projections(
    spark, monkeypatch
):
    terms = latent.Passages.of(
        Words.of(pa.array([generate_text(random.Random(6), 400)]))
    ).terms
    space = latent.TermSpace.over(terms, np.ones(latent.PADDING_TERM + 1, np.float32))
    thin_matrix = np.ones((space.columns[latent.PADDING_TERM], 136))
    baseline = compute_gram_product_in_one_task(
        spark, monkeypatch, [make_record_batch(terms)], space, thin_matrix
    )
    batches = [make_record_batch(np.tile(terms, (600, 1)))]
    tracemalloc.start()
    try:
        product = compute_gram_product_in_one_task(
            spark, monkeypatch, batches, space, thin_matrix
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.allclose(product, 600 * baseline, rtol=1e-4)
    assert peak_bytes < 600 * len(terms) * thin_matrix.shape[1] * np.float32().itemsize


def test_prefilter_skips_most_full_projections_without_losing_candidates(spark):
    rng = random.Random(7)
    items = [" ".join(words(rng, 30)) for _ in range(60)]
    # Range from exact copies to near-total rewrites so some cosines fall close to the threshold.
    texts = [
        replace_random_words(rng, item, num_replacements)
        for item in items[::3]
        for num_replacements in range(0, 30, 2)
    ]
    texts += [generate_text(rng, 200) for _ in range(50)]
    corpus = documents(spark, enumerate(texts))
    index_cls = decontamination._Index
    item_passages = decontamination._build_item_passages(
        frame(spark, ITEMS_SCHEMA, *enumerate(items)), None
    )
    index = index_cls.build(
        item_passages, corpus, latent.count_passages_by_term(corpus), LeakSearchConfig()
    )
    tokenized = Words.of(pa.array(texts))
    passages = latent.Passages.of(tokenized)
    project = latent.TermSpace.project
    cosines = project(index.space, passages.terms, index.basis) @ index.probes
    passage_indices, item_ids = np.nonzero(cosines >= index.search.least_cosine)

    with (
        mock.patch.object(
            latent.TermSpace, "project", autospec=True, side_effect=project
        ) as mock_project,
        mock.patch.object(index_cls, "_verify", return_value=None) as mock_verify,
    ):
        index.best_leaks(tokenized, passages)
    verified_pairs = sorted(
        (call.args[2], call.args[3].item_id) for call in mock_verify.call_args_list
    )
    assert len(verified_pairs) > 100 and verified_pairs == list(
        zip(passages.starts[passage_indices], item_ids)
    )
    num_full_projections = sum(
        len(call.args[1])
        for call in mock_project.call_args_list
        if call.args[2] is index.basis
    )
    assert num_full_projections < len(passages.terms) / 10


def test_detects_copies_excerpts_and_paraphrases_without_false_positives(spark):
    rng = random.Random(3)
    items = [" ".join(words(rng, rng.randint(16, 70))) for _ in range(150)]
    long_item = words(rng, 400)
    injected_leaks = {n: items[n].upper().replace(" ", ",\n", 3) for n in range(30)}
    injected_leaks |= {
        n: replace_random_words(rng, items[n], len(items[n].split()) // 4)
        for n in range(30, 130)
    }
    injected_leaks[150] = " ".join(long_item[200:245])
    texts = {
        n: f"{generate_text(rng, n % 9)} {leak} {generate_text(rng, n % 7)}"
        for n, leak in injected_leaks.items()
    }
    texts[0] = f"{generate_text(rng, 5_000)} {texts[0]}"
    shuffled_items = [
        " ".join(rng.sample(item.split(), len(item.split()))) for item in items[130:]
    ]
    clean_texts = dict(
        enumerate(
            [*shuffled_items, *(generate_text(rng, 20) for _ in range(200))],
            start=1_000,
        )
    )

    benchmark = frame(spark, ITEMS_SCHEMA, *enumerate([*items, " ".join(long_item)]))
    corpus = documents(spark, (texts | clean_texts).items())
    # Use two blocks with the same passages-per-dimension ratio as the default config.
    leaks = find_leaks(
        corpus, benchmark, search=LeakSearchConfig(rank=64, block_passages=256)
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (n, n) for n in injected_leaks
    ]
    for leak in leaks:
        assert (leak.overlap == 1) == (leak.doc_id not in range(30, 130))
        matched_text = texts[leak.doc_id][leak.start : leak.end]
        assert (
            len(set(matched_text.split()) & set(injected_leaks[leak.doc_id].split()))
            >= 8
        )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    benchmark = frame(
        spark, f"{ITEMS_SCHEMA}, solution string", (7, " ".join(question), "Forty-two")
    )
    corpus = documents(
        spark,
        [(1, f"{paraphrase}? It is forty two."), (2, f"{paraphrase}? It is forty.")],
    )
    corpus = corpus.union(
        documents(spark, [(n, " ".join(question[::-2])) for n in (3, 4)])
    )
    corpus = corpus.union(
        documents(spark, [(n, " ".join(question[-2::-2])) for n in range(5, 9)])
    )
    leaks = find_leaks(corpus, benchmark, answer="solution")
    assert tuples(leaks.select("doc_id", "item_id", "has_answer")) == [(1, 7, True)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "this row was delivered twice with both of its lines"
    items = [
        (None, item),
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one id"),
        (1, "ha " * 99),
    ]
    decontaminated = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), frame(spark, ITEMS_SCHEMA, *items)
    )
    assert tuples(decontaminated) == tuples(
        documents(spark, [row for row in EDGE_CASE_ROWS if row[0] != 905])
    )
    assert find_leaks(
        documents(spark, EDGE_CASE_ROWS), frame(spark, ITEMS_SCHEMA)
    ).isEmpty()
