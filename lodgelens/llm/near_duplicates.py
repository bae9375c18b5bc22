"""Near-duplicate document detection using a Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into one set.
2. An LSH forest collects potentially similar sets into candidate groups.
3. Only candidate texts are shuffled, and their exact similarities are computed tile by tile.
4. Union-find clusters the matching pairs into connected components.

Jaccard distance obeys the triangle inequality, so in a large group, all sets within half the
maximum distance of a common centre match each other and are counted without pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
)

from lodgelens.llm import arrays, tiles
from lodgelens.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    join_decisions,
    sanitize_text,
)
from lodgelens.llm.lsh_forest import (
    LshForestConfig,
    find_candidate_groups,
    compute_signatures,
)
from lodgelens.llm.tasks import map_batches, slice_text_batches
from lodgelens.llm.union_find import UnionFind
from lodgelens.llm.words import Words
from lodgelens.operators.joins import broadcast_if_small, lookup_join
from lodgelens.operators.ranking import top_per_group
from lodgelens.staging import stage

_MAX_MATRIX_CELLS = 2**22
# A centre holds the shingles found in a majority of the sample. Its choice doesn't affect results.
_CENTRE_SAMPLE_SIZE = 9


def cluster_near_duplicates(
    documents: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows, returning each row's id, ``text_hash`` and these columns.

    - ``n_links``: the number of other rows meeting the similarity threshold, exact copies included.
    - ``class_id``: the smallest id in the row's cluster (connected component), including its own.
    - ``is_first``: whether it is that document; null ids sort last and ties break by text hash.

    Case and punctuation are ignored, shingles are compared by 64-bit hashes, and a text with fewer
    words than a shingle has one shingle. Null texts and texts without words match nothing.
    Duplicate rows match like any other copies and get identical results.
    """
    signatures = stage(compute_signatures(documents, forest)).frame
    shingle_sets = stage(_deduplicate_shingle_sets(signatures)).frame
    members = _with_texts(
        shingle_sets.join(find_candidate_groups(shingle_sets, forest), "set_id"),
        documents,
    )
    verified_edges = stage(_verify(stage(members).frame, forest)).frame
    clusters = UnionFind()
    clusters.union(verified_edges)

    link_counts = verified_edges.groupBy(col("a").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    clustered = clusters.find(
        shingle_sets.join(link_counts, "set_id", "left"), "set_id", "root"
    )
    representatives = (
        clusters.find(shingle_sets, "set_id", "root")
        .groupBy("root")
        .agg(F.min("first").alias("lead"))
    )
    set_results = lookup_join(clustered, representatives, "root", "inner").select(
        "fingerprint",
        "lead",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
    )
    representative = coalesce("lead", corpus_sort_key())
    return signatures.join(set_results, "fingerprint", "left").select(
        *DOCUMENT_KEY,
        representative["doc_id"].alias("class_id"),
        coalesce("links", lit(0)).alias("n_links"),
        (representative == corpus_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep one row for the first document in each cluster, preserving all columns."""
    row_counts = (
        cluster_near_duplicates(documents, forest)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    needs_dedup = col("is_first") & (col("count") > 1)
    duplicates = stage(
        row_counts.filter(needs_dedup | ~col("is_first")),
        repeated=count_if(needs_dedup),
    )
    deduped = join_decisions(
        documents,
        broadcast_if_small(duplicates.frame.select(*DOCUMENT_KEY)),
        "left_anti",
    )
    if duplicates.figures["repeated"]:
        repeated_keys = broadcast_if_small(
            duplicates.frame.filter(needs_dedup).select(*DOCUMENT_KEY)
        )
        deduped = deduped.union(
            join_decisions(documents, repeated_keys, "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return each distinct shingle set with an id, row count (``copies``) and ``first`` document."""
    return (
        signatures.filter(col("shingles") > 0)
        .groupBy("fingerprint", "shingles", "signature")
        .agg(F.min(corpus_sort_key()).alias("first"), count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _with_texts(shingle_sets: DataFrame, documents: DataFrame) -> DataFrame:
    columns = ["group", "set_id", "copies", "shingles"]
    set_lookup = broadcast_if_small(
        shingle_sets.select("first.doc_id", "first.text_hash", *columns)
    )
    return (
        join_decisions(documents.select("doc_id", "text"), set_lookup, "inner")
        .select(*columns, sanitize_text("row.text").alias("text"))
        .dropDuplicates(["set_id"])
    )


def _verify(members: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return edges from set ``a`` to a set ``b`` in its cluster, with partial ``links`` counts."""
    weight = greatest("shingles", lit(forest.block_shingles // forest.block_documents))
    group_weights = members.groupBy("group").agg(F.sum(weight).alias("weight"))
    large_groups = group_weights.filter(col("weight") > forest.block_shingles)
    core = stage(
        _find_core_members(
            members.join(broadcast_if_small(large_groups), "group", "left_semi"), forest
        )
    ).frame
    core_totals = core.groupBy("group").agg(
        F.min("set_id").alias("b"), F.sum("copies").alias("total")
    )
    core_edges = lookup_join(core, core_totals, "group", "inner").select(
        col("set_id").alias("a"), "b", (col("total") - col("copies")).alias("links")
    )

    core_flags = core.select("set_id", lit(False).alias("is_open"))
    flagged = (
        members.drop("text").join(core_flags, "set_id", "left").fillna(True, "is_open")
    )
    tile_assignments = tiles.assign_block_pair_tiles(
        flagged, ["set_id"], weight, forest.block_shingles
    )
    texts = tile_assignments.join(members.select("set_id", "text"), "set_id")
    tiles_df = tiles.as_tiles(texts, "set_id", "copies", "is_open", "text")
    tile_edges = map_batches(
        tiles_df, partial(_count_links, forest), "a long, b long, links long"
    )
    return tile_edges.unionByName(core_edges)


def _find_core_members(members: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return the members within half the maximum Jaccard distance of their group's centre."""
    min_similarity = (1 + forest.threshold) / 2 + 1e-12

    def compute_centre(sample: pa.Table) -> pa.Table:
        shingles, _ = Words.of(sample["text"]).shingle_sets(forest.shingle_words)
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        centre = unique_shingles[2 * counts > len(sample)]
        return pa.table({"group": sample["group"][:1], "centre": [centre.tobytes()]})

    def filter_near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            shingles, sizes = Words.of(batch["text"]).shingle_sets(forest.shingle_words)
            centres, offsets = arrays.unpack_binary(batch["centre"], np.uint64)
            pairs = zip(
                np.split(shingles, np.cumsum(sizes)), np.split(centres, offsets[1:-1])
            )
            overlap_sizes = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            core_rows = batch.filter(
                overlap_sizes / (sizes + np.diff(offsets) - overlap_sizes)
                >= min_similarity
            )
            yield {name: core_rows[name] for name in ("group", "set_id", "copies")}

    samples = top_per_group(members, ["group"], ["set_id"], _CENTRE_SAMPLE_SIZE)
    centres = samples.groupBy("group").applyInArrow(
        compute_centre, "group long, centre binary"
    )
    with_centres = lookup_join(members, centres, "group", "inner")
    return map_batches(
        with_centres, filter_near_centre, "group long, set_id long, copies long"
    )


def _count_links(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        members = batch["members"].flatten()
        ids = members.field("set_id").to_numpy()
        copies = members.field("copies").to_numpy()
        is_unresolved = np.array(members.field("is_open"))
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for tile, left_mask, right_mask in tiles.iter_tiles(batch):
            words = Words.of(members.field("text")[tile])
            similarities = _jaccard(
                *words.shingle_sets(forest.shingle_words), left_mask, right_mask
            )
            adjacency = np.zeros((len(left_mask), len(left_mask)), bool)
            adjacency[np.ix_(left_mask, right_mask)] = similarities >= forest.threshold
            adjacency = (adjacency | adjacency.T) & (
                is_unresolved[tile, None] | is_unresolved[tile]
            )
            np.fill_diagonal(adjacency, False)
            link_counts[tile] = adjacency @ copies[tile]
            roots[tile] = tiles.find_component_roots(
                ids[tile], lambda a, b: adjacency[a, b]
            )
        yield {
            "a": ids[link_counts > 0],
            "b": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }


def _jaccard(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Compute Jaccard similarities between the left and right sets by matrix multiplication."""
    order = np.argsort(shingles)
    is_new = arrays.is_run_start(shingles[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    row_indices = arrays.parent_indices(sizes)[order][is_shared]
    col_indices = np.cumsum(is_new[is_shared]) - 1
    num_cols = col_indices.max(initial=-1) + 1
    chunk_size = _MAX_MATRIX_CELLS // len(sizes)
    overlap_sizes = np.zeros((left_mask.sum(), right_mask.sum()))
    for start in range(0, num_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_cols - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlap_sizes += incidence[left_mask] @ incidence[right_mask].T
    return overlap_sizes / (sizes[left_mask, None] + sizes[right_mask] - overlap_sizes)
