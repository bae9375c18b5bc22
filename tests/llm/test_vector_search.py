"""Tests that pruned vector search matches brute-force scoring of all pairs."""

from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lodgelens.llm import vector_search
from lodgelens.llm.queries import nearest_embeddings
from lodgelens.llm.queries_sql import TOP_INNER_PRODUCTS
from lodgelens.llm.vector_search import VectorBucket, top_inner_products
from tests.llm.support import write_corpus
from tests.support import assert_same_rows, frame, sample_dir, tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def search_brute_force(queries, vectors, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def search_with_duckdb(data_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        return pa.table(connection.sql(TOP_INNER_PRODUCTS).arrow())


def test_multi_round_search_handles_uneven_lengths_ties_and_large_scores(spark):
    rng = np.random.default_rng(1)
    samples = (
        rng.normal(size=(2_000, 3)) * rng.lognormal(4, 0.2, size=(2_000, 1))
    ).astype(int)
    edge_cases = [
        [0, 0, 0],
        [],
        [5],
        [0, 0, 0, 2**30 + 1],
        [0, 0, 0, 2**30 + 3],
        [0, 0, 0, -9],
    ]
    vectors = (
        np.abs(samples[:900]).tolist()
        + samples[900:].tolist()
        + [[90, 90, 90]] * 1_000
        + edge_cases
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += rows[:3]
    queries = rows[::40] + rows[-9:]
    input_dfs = frame(spark, VECTORS_SCHEMA, *queries), frame(
        spark, VECTORS_SCHEMA, *rows
    )
    result = top_inner_products(*input_dfs, k=7, bucket_size=128, block_size=32)
    assert tuples(result) == sorted(search_brute_force(queries, rows, 7))


def test_thousands_of_queries_share_one_compact_copy_of_the_vectors(spark):
    vectors = np.random.default_rng(3).integers(-100, 100, size=(4_000, 64))
    vectors_df = frame(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    with mock.patch.object(
        vector_search, "map_batches", wraps=vector_search.map_batches
    ) as spy:
        result = top_inner_products(vectors_df, vectors_df, k=1)
    tile_dfs = [
        call.args[0] for call in spy.call_args_list if "members" in call.args[0].columns
    ]
    assert 0 < sum(df.toArrow().nbytes for df in tile_dfs) < 4 * vectors.size

    scores = vectors.astype(float) @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert tuples(result) == [
        (n, 1, row.argmax(), row.max()) for n, row in enumerate(scores)
    ]


@pytest.mark.parametrize("bits", [11, 12, 25, 27, 31])
def test_inner_products_are_exact_around_dtype_precision_limits(bits):
    vector = np.array([[2**bits + 1, 2]])
    factors = VectorBucket(np.arange(1), vector).factors(
        slice(1), np.linalg.norm(vector)
    )
    assert int((factors @ factors.T)[0, 0]) == (2**bits + 1) ** 2 + 4


def test_bucket_selects_pruning_strategy_by_local_threshold():
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(4_000, 4))
    scales = (
        rng.uniform(900, 1_000, (4_000, 1))
        / np.linalg.norm(directions, axis=1)[:, None]
    )
    bucket = VectorBucket(np.arange(4_000), (directions * scales).astype(int))
    query = np.array([[1_000, 30, -20, 0]])

    def count_candidates(cosine):
        groups = [
            members for _, members in bucket.candidates(query, np.array([cosine * 1e6]))
        ]
        candidate_ids = set(bucket.ids[groups[0]]) if groups else set()
        assert candidate_ids >= set(
            bucket.ids[bucket.vectors @ query[0] >= cosine * 1e6]
        )
        return len(candidate_ids)

    assert count_candidates(-0.5) == count_candidates(0.3) == 4_000
    assert 0 < count_candidates(0.85) < 400
    assert count_candidates(1.01) == 0


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_nearest_embeddings_matches_reference_sql(spark, tmp_path, table):
    edge_cases = [
        (0, [0.5, -0.001]),
        (50, [-1.0, -1.0]),
        (50, [-1.0, -1.0]),
        (-100, [0.25]),
        (3, []),
        (None, [9.0, 9.0]),
        (100, None),
        (150, [1.0, None]),
        (4, [float("nan"), 1.0]),
        (5, [1.0, float("-inf")]),
    ]
    embeddings_df = frame(
        spark,
        "vec_id long, embedding array<float>",
        *(edge_cases if table == "odd" else []),
    )
    data_dir = write_corpus(tmp_path, embeddings=embeddings_df.toArrow())
    data_dir = sample_dir("sf0.01") if table == "sample" else data_dir
    assert_same_rows(nearest_embeddings(spark, data_dir), search_with_duckdb(data_dir))
