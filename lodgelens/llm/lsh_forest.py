"""An LSH forest over MinHash signatures for finding potentially similar shingle sets.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search", WWW 2005.
Each tree is a trie of MinHash digits, stored as sorted keys. The search starts at a set's leaves
and shortens the prefixes until it reaches the target recall, leaving oversized nodes for last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from lodgelens.llm import arrays, tiles
from lodgelens.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from lodgelens.llm.tasks import SLICE_BYTES, map_batches, slice_text_batches
from lodgelens.llm.union_find import UnionFind
from lodgelens.llm.words import Words
from lodgelens.operators.joins import broadcast_if_small, lookup_join
from lodgelens.staging import stage

_DIGIT_DTYPE = np.dtype(np.uint16)
_TREE_BYTES = 4


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold, target ``recall`` at that threshold, and LSH forest parameters."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    trees: int = 24
    depth: int = 8
    # A node with more than `crowd` documents is oversized. The block_* fields cap the block size.
    crowd: int = 256
    block_documents: int = 1024
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if self._miss(1) ** self.trees > self._allowed_miss / 4:
            raise ValueError("this recall needs more trees")

    @cached_property
    def shortest_prefix(self) -> int:
        """The prefix length at which the whole forest meets the target recall, with a margin."""
        depth = self.depth
        while self._miss(depth) ** self.trees > self._allowed_miss / 4:
            depth -= 1
        return depth

    @cached_property
    def spare_trees(self) -> int:
        """The number of trees where each side of a pair can search only its leaf and meet recall."""
        leaf_miss_rate = self._miss(self.depth)
        prefix_miss_rate = self._miss(self.shortest_prefix)
        leaf_trees = self.trees
        while (
            leaf_miss_rate**leaf_trees * prefix_miss_rate ** (self.trees - leaf_trees)
            > self._allowed_miss
        ):
            leaf_trees -= 1
        return leaf_trees // 2

    @cached_property
    def least_agreement(self) -> int:
        """A high-probability lower bound on the matching signature digits of near-duplicates."""
        n, p = self.trees * self.depth, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self._allowed_miss / 1000 for probability in cdf)

    @property
    def _allowed_miss(self) -> float:
        """The trees' share of the false-negative budget; 0.1% is left for signature comparison."""
        return 0.999 * (1 - self.recall)

    def _miss(self, depth: int) -> float:
        return 1 - self.threshold**depth


def compute_signatures(documents: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return each row's key, number of ``shingles``, 128-bit ``fingerprint`` and ``signature``."""
    schema = "doc_id long, text_hash long, shingles long, fingerprint binary, signature binary"
    return map_batches(
        select_keyed_texts(documents),
        partial(_compute_batch_signatures, forest),
        schema,
    )


def find_candidate_groups(
    shingle_sets: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Assign a common ``group`` to candidate near-duplicate sets (``set_id``, ``signature``).

    Comparisons within each node's blocks connect a large cluster of near-duplicates, since every
    tree sorts it differently. Only sets outside a large node's biggest component are then compared
    across blocks.
    """
    groups = UnionFind()

    def union_candidates(tile_assignments: DataFrame) -> DataFrame:
        tiles_df = tiles.as_tiles(
            tile_assignments.join(shingle_sets, "set_id"), "set_id", "signature"
        )
        edges = stage(
            map_batches(tiles_df, partial(_link_candidates, forest), "a long, b long")
        ).frame
        groups.union(edges)
        return edges

    block_args = (["key", "set_id"], lit(1), forest.block_documents)
    nodes = stage(_find_search_nodes(shingle_sets, forest), largest=F.max("size"))
    edges = union_candidates(tiles.assign_single_block_tiles(nodes.frame, *block_args))
    if (nodes.figures["largest"] or 0) > forest.block_documents:
        large_nodes = nodes.frame.filter(col("size") > forest.block_documents)
        with_roots = groups.find(large_nodes, "set_id", "root")
        component_sizes = with_roots.groupBy("group", "root").count()
        largest_components = component_sizes.groupBy("group").agg(
            F.max(struct("count", "root")).alias("main")
        )
        is_unresolved = (col("root") != col("main.root")).alias("is_open")
        flagged = lookup_join(with_roots, largest_components, "group", "inner").select(
            *large_nodes.columns, is_unresolved
        )
        edges = edges.union(
            union_candidates(
                tiles.assign_block_pair_tiles(stage(flagged).frame, *block_args)
            )
        )
    candidate_ids = edges.select(explode(array("a", "b")).alias("set_id")).distinct()
    return groups.find(candidate_ids, "set_id", "group")


def _compute_batch_signatures(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    num_digits = forest.trees * forest.depth
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=num_digits, dtype=np.uint32) | 1
    )
    # Each digit requires a pass over the shingles, so a slice should fit in the CPU cache.
    for batch in slice_text_batches(batches, SLICE_BYTES // 4):
        shingles, counts = Words.of(batch["text"]).shingle_sets(forest.shingle_words)
        has_shingles = counts > 0
        starts = arrays.lengths_to_offsets(counts)[:-1][has_shingles]
        hashes32 = (shingles >> 32).astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        signatures = np.zeros((len(counts), num_digits), _DIGIT_DTYPE)
        signatures[has_shingles] = arrays.mix64(minhashes.T.astype(np.uint64))
        fingerprints = np.zeros((len(counts), 2), np.uint64)
        fingerprints[has_shingles] = np.add.reduceat(
            [shingles, arrays.mix64(shingles)], starts, 1
        ).T
        row_offsets = np.arange(len(counts) + 1)
        yield {
            **{name: batch[name] for name in DOCUMENT_KEY},
            "shingles": counts,
            "fingerprint": arrays.pack_binary(fingerprints.ravel(), row_offsets * 2),
            "signature": arrays.pack_binary(
                signatures.ravel(), row_offsets * num_digits
            ),
        }


def _find_search_nodes(shingle_sets: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return the trie nodes to search for each set, with the set's full ``key`` in that tree.

    Searching at the shortest prefix is cheap when the node is small. Oversized nodes mostly come
    from boilerplate, so a set searches only its leaf in the trees with the largest nodes, as far as
    the target recall allows. Sets that do search an oversized node also search their leaf, so they
    are still compared with the leaf-only sets there.
    """
    key_bytes = forest.depth * _DIGIT_DTYPE.itemsize
    keys = (
        concat(
            lit(tree.to_bytes(_TREE_BYTES)),
            substring("signature", tree * key_bytes + 1, key_bytes),
        )
        for tree in range(forest.trees)
    )
    prefix = substring(
        "key", 1, _TREE_BYTES + forest.shortest_prefix * _DIGIT_DTYPE.itemsize
    )
    leaves = shingle_sets.select("set_id", explode(array(*keys)).alias("key"))
    leaves = leaves.withColumn("top", xxhash64(prefix))
    shared_prefixes = (
        leaves.groupBy("top").agg(count("*").alias("size")).filter(col("size") > 1)
    )

    size_window = Window.partitionBy("set_id").orderBy(desc("size"), "key")
    is_oversized = col("size") > forest.crowd
    use_prefix = ~is_oversized | (row_number().over(size_window) > forest.spare_trees)
    nodes = array(when(use_prefix, col("top")), when(is_oversized, xxhash64("key")))
    return (
        leaves.join(broadcast_if_small(shared_prefixes), "top")
        .select("set_id", "key", "size", array_distinct(nodes).alias("nodes"))
        .select("set_id", "key", "size", explode("nodes").alias("group"))
        .filter(isnotnull("group"))
    )


def _link_candidates(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        members = batch["members"].flatten()
        ids = members.field("set_id").to_numpy()
        digits = arrays.unpack_binary(members.field("signature"), _DIGIT_DTYPE)[
            0
        ].reshape(len(ids), -1)
        roots = ids.copy()
        for tile, _, _ in tiles.iter_tiles(batch):
            is_match = partial(_signatures_match, digits[tile], forest.least_agreement)
            roots[tile] = tiles.find_component_roots(ids[tile], is_match)
        edges = np.unique(np.array([ids, roots])[:, ids != roots], axis=1)
        yield {"a": edges[0], "b": edges[1]}


def _signatures_match(
    digits: np.ndarray, least: int, one: int, others: np.ndarray
) -> np.ndarray:
    return (digits[others] == digits[one]).sum(axis=1) >= least
