"""Tests for union-find, line dedup and the Jaccard join against brute-force all-pairs results."""

import random
import string
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql.functions import avg, col, desc, encode, explode, xxhash64

from lodgelens.llm import line_dedup, tiles
from lodgelens.llm.line_dedup import LineSimilarityConfig, dedup_lines
from lodgelens.llm.lsh_forest import LshForestConfig
from lodgelens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lodgelens.llm.union_find import UnionFind
from lodgelens.operators import joins
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    replace_random_words,
    jaccard,
    tokenize_words,
    generate_text,
    words,
)
from tests.support import frame, settings, tuples


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def shingles(sequence, width):
    return {
        tuple(sequence[n : n + width]) for n in range(max(len(sequence) - width + 1, 1))
    } - {()}


def find_similar_pairs(shingle_sets):
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]


def generate_near_duplicate_chain(rng, text, steps, edits_per_step):
    """Generate texts where consecutive entries are similar but the first and last are not."""
    return [
        text := replace_random_words(rng, text, edits_per_step) for _ in range(steps)
    ]


def test_union_find_merges_chains_and_stars_incrementally(spark):
    rng = random.Random(1)
    nodes = list(range(-150, 150))
    shuffled = rng.sample(nodes[:60], 60)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(100)),
        (5, 5),
        (1, 0),
    ]
    edges += [(149, leaf) for leaf in range(110, 140)]
    rng.shuffle(edges)
    union_find = UnionFind()
    for batch in (edges[:170], [], edges[170:]):
        union_find.union(frame(spark, "a long, b long", *batch))
    roots = union_find.find(spark.range(-150, 150), "id", "root")
    assert dict(roots.collect()) == find_connected_components(nodes, edges)


def test_line_dedup_keeps_one_line_per_component(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(line_dedup, "_STRAYS_PER_TASK", 4)
    monkeypatch.setattr(line_dedup, "_WAVE_GROWTH", 12)
    rng = random.Random(2)
    base_line = " ".join(words(rng, 50))
    lines = [
        replace_random_words(rng, base_line, rng.randint(0, 5)) for _ in range(120)
    ]
    for _ in range(12):
        lines += generate_near_duplicate_chain(rng, " ".join(words(rng, 30)), 5, 1)
    lines += (
        ["Home"] * 150 + [" Home\r", "home", "", " "] * 3 + ["ha " * 9, "ha " * 900]
    )
    lines += [generate_text(rng, 2) for _ in range(100)]
    rng.shuffle(lines)
    lines_by_doc = [lines[start : start + 7] for start in range(0, len(lines), 7)]

    shingle_sets = {line.strip(): shingles(line.strip(), 8) for line in lines}
    component = find_connected_components(
        list(shingle_sets), find_similar_pairs(shingle_sets)
    )
    seen = set()

    def should_keep(line):
        is_new = component[line.strip()] not in seen
        seen.add(component[line.strip()])
        return is_new or not line.strip()

    expected = [
        (n, "\n".join(filter(should_keep, doc_lines)))
        for n, doc_lines in enumerate(lines_by_doc)
    ]
    corpus = documents(spark, enumerate(map("\n".join, lines_by_doc)))
    assert tuples(dedup_lines(corpus).select("doc_id", "text")) == expected


def test_line_dedup_has_high_recall_at_similarity_threshold(spark):
    rng, rows = random.Random(6), []
    for shingle_count in (18, 90, 450):
        for _ in range(1_000):
            letters = "".join(
                rng.choices(string.ascii_letters, k=shingle_count * 10 // 9 + 7)
            )
            length = shingle_count + 7
            rows.append((shingle_count, f"{letters[:length]}\n{letters[-length:]}"))
    recall_expr = avg((~col("text").contains("\n")).cast("int"))
    recall = dict(
        dedup_lines(documents(spark, rows)).groupBy("doc_id").agg(recall_expr).collect()
    )
    assert min(recall.values()) > 0.985, recall


@pytest.mark.parametrize("bands", [10, 17])
def test_signature_holds_min_hash_per_bin_for_any_line_length(spark, bands):
    rng = random.Random(7)
    config = LineSimilarityConfig(bands=bands)
    lines = [
        "".join(rng.choices("abcdé漢", k=length)) for length in (*range(9, 19), 300)
    ]
    shingle_rows = [
        (line, line[n : n + 8]) for line in lines for n in range(len(line) - 7)
    ]
    hashed = frame(spark, "line string, shingle string", *shingle_rows).select(
        "line", xxhash64("line"), xxhash64(encode("shingle", "UTF-16LE")).alias("hash")
    )
    num_bins, expected = bands * config.band_size, {}
    for line, line_id, shingle_hash in hashed.orderBy(desc("hash")).collect():
        signature = expected.setdefault(
            line_id, [1 + (line in lines[-2:]), *[None] * num_bins]
        )
        signature[1 + ((shingle_hash & 0xFFFF) * num_bins >> 16)] = shingle_hash

    corpus = documents(spark, enumerate([*lines, *lines[-2:]]))
    signatures = line_dedup._compute_minhash_signatures(
        line_dedup._explode_lines(corpus, config), config
    )
    assert {
        line_id: signature for line_id, *signature in signatures.collect()
    } == expected


def test_unique_lines_are_not_ranked_by_position(spark):
    rng = random.Random(8)
    near_dup, exact_dup, *unique_lines = (
        "".join(rng.choices(string.ascii_letters, k=90)) for _ in range(50)
    )
    texts = [
        "\n".join([near_dup, exact_dup, "Home", *unique_lines]),
        "\n".join([f"{near_dup}!", exact_dup, "Home"]),
    ]
    ranking_spy = mock.Mock(wraps=line_dedup._later_occurrences)
    with mock.patch.object(line_dedup, "_later_occurrences", ranking_spy):
        result = dedup_lines(documents(spark, enumerate(texts)))
    assert tuples(result.select("doc_id", "text")) == [(0, texts[0]), (1, "")]
    assert ranking_spy.call_args.args[0].count() == 6


def test_line_dedup_preserves_edge_case_rows_and_columns(spark):
    long_line = generate_text(random.Random(3), 3_000)
    short_lines = [f"{n}" for n in range(30_000)]
    dedup_cases = [
        ((1, long_line + "\nend"), long_line + "\nend"),
        ((2, "Also: " + long_line), ""),
        ((3, "\n".join(short_lines * 2)), "\n".join(short_lines)),
        ((None, "end\nnull ids come last"), "null ids come last"),
    ]
    result = dedup_lines(
        documents(spark, [*EDGE_CASE_ROWS, *(row for row, _ in dedup_cases)])
    )
    expected = documents(
        spark, [*EDGE_CASE_ROWS, *((row[0], text) for row, text in dedup_cases)]
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert tuples(result) == tuples(expected)
    # Predicate pushdown must not make Spark re-split the long text once per line.
    assert result.filter("length(text) > 100000").count() == 2


@pytest.mark.parametrize(
    "forest",
    [
        LshForestConfig(),
        LshForestConfig(crowd=8, block_documents=16, block_shingles=999),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, forest, without_broadcasts):
    rng = random.Random(4)
    base_text = " ".join(words(rng, 150))
    boilerplate = generate_text(rng, 9)
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(90)
    ] + [base_text.upper()] * 40
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 4))}" for _ in range(60)
    ]
    texts += [generate_text(rng, 6) for _ in range(40)] + generate_near_duplicate_chain(
        rng, generate_text(rng, 500), 4, 70
    )
    texts += ["Hi", "hi!"]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "s t u v w x y",
        "s t u v w x y z",
    ]
    for _ in range(10):
        texts += generate_near_duplicate_chain(rng, " ".join(words(rng, 60)), 4, 1)
    rng.shuffle(texts)

    pairs = find_similar_pairs(
        {n: shingles(tokenize_words(text), 5) for n, text in enumerate(texts)}
    )
    roots = find_connected_components(range(len(texts)), pairs)
    expected = [
        (n, roots[n], sum(n in pair for pair in pairs), roots[n] == n) for n in roots
    ]
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)), forest)
    assert tuples(clusters.drop("text_hash")) == expected


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    original_as_tiles = tiles.as_tiles
    member_counts = []

    def count_members(*args):
        tiles_df = original_as_tiles(*args)
        member_counts.append(tiles_df.select(explode("members")).count())
        return tiles_df

    monkeypatch.setattr(tiles, "as_tiles", count_members)
    text = " ".join(words(random.Random(5), 80))
    num_docs = 3_000
    corpus = documents(spark, ((n, f"{text} page {n}") for n in range(num_docs)))
    forest = LshForestConfig(block_documents=64)
    clusters = (
        cluster_near_duplicates(corpus, forest).groupBy("class_id", "n_links").count()
    )
    assert tuples(clusters) == [(0, num_docs - 1, num_docs)]
    assert sum(member_counts) <= 2 * forest.trees * num_docs


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    duplicates = [
        (None, "One id stands for this text!"),
        (906, "A document that has no id at all."),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    expected = {*EDGE_CASE_ROWS, duplicates[1]} - {
        (None, "a document that has no id at all")
    }
    assert tuples(deduplicated) == tuples(documents(spark, expected))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9), (0.8, 0.999), (0.5, 0.99), (1.0, 0.999)]
)
def test_shortest_prefix_meets_target_recall_in_worst_case(threshold, recall):
    forest = LshForestConfig(threshold=threshold, recall=recall)
    full_depth_trees = 2 * forest.spare_trees
    miss_probability = (1 - threshold**forest.depth) ** full_depth_trees
    miss_probability *= (1 - threshold**forest.shortest_prefix) ** (
        forest.trees - full_depth_trees
    )
    assert 1 - miss_probability >= recall
    assert (
        LshForestConfig(threshold=threshold, recall=0.99999).shortest_prefix
        <= forest.shortest_prefix
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="more trees"):
        LshForestConfig(trees=2)
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarityConfig(threshold=0)
