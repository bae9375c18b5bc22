"""Exact top-k inner product search over vectors bucketed by norm.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
SIGMOD 2015. To beat a query's current k-th best score, a vector needs a cosine similarity of at
least that score divided by the product of the query's norm and the bucket's maximum norm. If this
local threshold exceeds 1, the bucket is pruned. If it is high, it bounds each coordinate of the
vector's direction to an interval. Otherwise vectors can only be pruned by norm.

Buckets are searched in descending norm order, in rounds of increasing size. A task holds one block
of queries and streams its shard of the round's buckets, and thresholds rise both within a task
and between rounds. Neither side is broadcast or collected.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lodgelens.llm import arrays
from lodgelens.llm.tasks import map_batches
from lodgelens.operators.ranking import top_per_group, with_running_weight
from lodgelens.staging import stage

_WAVE_GROWTH = 16
_FOCUS_COORDINATES = 3
_MIN_COSINE_FOR_COORDINATE_PRUNING = 0.7
# Cost of an inner product with a gathered vector, relative to one in a dense matrix multiplication.
_GATHER_COST = 8
# Sized so that the scores of one matrix product fit in a core's cache.
_QUERIES_PER_PRODUCT = 256
_MEMBERS_PER_PRODUCT = 256
# Buckets are replicated for every query block, so blocks are as large as memory allows.
_ELEMENTS_PER_BLOCK = 2**23
_TASKS_PER_CORE = 2
# Bounds are relaxed by this much, so that floating-point error never prunes a tie.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_HIT_SCHEMA = "query_no long, query_id long, vec_id long, score long"
_PACKED_VECTOR_SCHEMA = "vec_id long, length double, size int, vector binary"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bucket_size: int = 4096,
    block_size: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, or all of them if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. A query never matches
    a vector with its own id. Inputs aren't deduplicated: a duplicate query gets its own results,
    and a duplicate vector can take several ranks. Vectors with fewer dimensions are zero-padded.

    Rows are dropped if their id, their vector or a component is null, or if their squared norm
    overflows a 64-bit integer, since their scores could then overflow too.

    A task holds about ``block_size`` queries; by default, as many as fit a fixed memory budget.
    """
    if min(k, bucket_size) < 1 or (block_size is not None and block_size < 1):
        raise ValueError("k, bucket_size and block_size must be positive")
    buckets = stage(_buckets(stage(_pack_valid_vectors(vectors)).frame, bucket_size))
    numbered = _pack_valid_vectors(queries).withColumn(
        "query_no", monotonically_increasing_id()
    )
    staged_queries = stage(numbered, size=coalesce(F.max("size"), lit(0)))
    block_size = (
        block_size
        or _ELEMENTS_PER_BLOCK // (staged_queries.figures["size"] + 2 * k) + 1
    )
    num_blocks = staged_queries.rows // block_size + 1
    num_tasks = queries.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE

    top_k = queries.sparkSession.createDataFrame(
        [], f"{_HIT_SCHEMA}, position int"
    ).limit(0)
    start, end = 0, 1
    while start < buckets.rows:
        tiles = _build_tiles(
            _assign_query_blocks(
                staged_queries.frame, top_k.filter(col("position") == k), num_blocks
            ),
            buckets.frame.filter(col("bucket").between(start, end - 1)),
            num_blocks,
            shares=min(max(num_tasks // num_blocks, 1), min(end, buckets.rows) - start),
        )
        hits = map_batches(tiles, partial(_search_tile, k), _HIT_SCHEMA)
        merged = top_k.drop("position").union(hits)
        top_k = stage(
            top_per_group(merged, ["query_no"], [desc("score"), "vec_id"], k)
        ).frame
        start, end = end, end * _WAVE_GROWTH
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if it isn't finite or would overflow."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def _pack_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and pack each vector's ``size`` components into the narrowest int type."""
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return map_batches(
        typed.filter(isnotnull("vec_id")), _pack_vector_batches, _PACKED_VECTOR_SCHEMA
    )


def _pack_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in map(pa.RecordBatch.drop_null, batches):
        sizes = batch["vector"].value_lengths().to_numpy()
        # A null component becomes NaN, which propagates to the vector's norm.
        squares = (
            batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float) ** 2
        )
        norms = np.sqrt(np.bincount(arrays.parent_indices(sizes), squares, len(sizes)))
        is_valid = norms * (1 + _TOLERANCE) < 2**31.5
        components = batch["vector"].filter(is_valid).flatten().to_numpy()
        dtype = np.min_scalar_type(-1 - np.abs(components).max(initial=0))
        yield {
            "vec_id": batch["vec_id"].filter(is_valid),
            "length": norms[is_valid],
            "size": sizes[is_valid],
            "vector": arrays.pack_binary(
                components.astype(dtype), arrays.lengths_to_offsets(sizes[is_valid])
            ),
        }


def _buckets(vectors: DataFrame, size: int) -> DataFrame:
    """Split vectors into buckets of ``size`` by descending norm, even if many norms are tied."""
    ranked = with_running_weight(
        vectors.withColumn("row", monotonically_increasing_id()),
        [],
        [desc("length"), "vec_id", "row"],
        lit(1),
    )
    return ranked.groupBy(floor(col("weight_before") / size).alias("bucket")).agg(
        F.max("length").alias("longest"),
        collect_list(struct("vec_id", "size", "vector")).alias("members"),
    )


def _assign_query_blocks(
    queries: DataFrame, kth_best: DataFrame, num_blocks: int
) -> DataFrame:
    """Add each query's ``block``, score threshold (``to_beat``) and required norm (``needed``)."""
    thresholds = kth_best.select(
        "query_no", col("score").cast("double").alias("to_beat")
    )
    unbounded = lit(-np.inf)
    return (
        queries.join(thresholds, "query_no", "left")
        .withColumn("needed", coalesce(try_divide("to_beat", "length"), unbounded))
        .withColumn("block", pmod(xxhash64("query_no"), lit(num_blocks)))
    )


def _build_tiles(
    queries: DataFrame, buckets: DataFrame, num_blocks: int, shares: int
) -> DataFrame:
    """Build one partition per query block and bucket shard, with queries sorted before buckets."""
    min_norms = queries.groupBy("block").agg(F.min("needed").alias("needed"))
    candidate_buckets = (
        buckets.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .join(broadcast(min_norms), "block")
        .filter(col("longest") * (1 + _TOLERANCE) >= col("needed"))
        .select("block", (col("bucket") % shares).alias("share"), "bucket", "members")
    )
    replicated_queries = queries.select(
        "block",
        explode(sequence(lit(0), lit(shares - 1))).alias("share"),
        struct("query_no", "vec_id", "size", "vector", "to_beat").alias("query"),
    )
    return (
        replicated_queries.unionByName(candidate_buckets, allowMissingColumns=True)
        .repartitionById(
            num_blocks * shares, (col("block") * shares + col("share")).cast("int")
        )
        .sortWithinPartitions(asc_nulls_first("bucket"))
        .select("query", "members")
    )


class VectorBucket:
    """Vectors sorted by descending norm, with a lazy per-coordinate index of their directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self._singles = self.vectors.astype(np.float32)

    def candidates(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        norms: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """Yield groups of queries, each with all members that might reach their ``thresholds``."""
        norms = np.linalg.norm(queries, axis=1) if norms is None else norms
        min_norms = np.where(
            thresholds > 0, thresholds / np.maximum(norms, 1) * (1 - _TOLERANCE), 0
        )
        cutoffs = np.searchsorted(-self.lengths, -min_norms, side="right")
        min_cosines = min_norms / max(self.lengths[0], 1)
        use_norm_pruning = cutoffs > 0
        selective = np.flatnonzero(
            use_norm_pruning & (min_cosines >= _MIN_COSINE_FOR_COORDINATE_PRUNING)
        )
        for group in _group_by_nearest_axis(
            queries, selective[np.argsort(min_cosines[selective])]
        ):
            directions = queries[group] / norms[group, None]
            max_cutoff = cutoffs[group].max()
            angles = np.arccos(min_cosines[group, None])
            members = self._within_angles(
                directions, angles, max_cutoff // _GATHER_COST
            )
            if members is not None:
                use_norm_pruning[group] = False
                yield group, members[members < max_cutoff]
        remaining = np.flatnonzero(use_norm_pruning)
        for group in _pieces(
            remaining[np.argsort(cutoffs[remaining])], _QUERIES_PER_PRODUCT
        ):
            yield group, slice(cutoffs[group[-1]])

    def factors(self, members: np.ndarray | slice, query_norm: float) -> np.ndarray:
        """Return the members in the fastest dtype that keeps inner product partial sums exact."""
        bound = max(query_norm, 1) * max(self.lengths[0], 1)
        if bound < 2**23:
            return self._singles[members]
        return self.vectors[members].astype(float if bound < 2**52 else np.int64)

    def _within_angles(
        self, unit_queries: np.ndarray, angles: np.ndarray, scan_limit: int
    ) -> np.ndarray | None:
        """Prune members on the queries' largest coordinates; return None if over ``scan_limit``."""
        directions, order, sorted_coords = self._coordinate_index
        focus_coords = np.argsort(-np.abs(unit_queries.sum(axis=0)))[
            :_FOCUS_COORDINATES
        ]
        axis_angles = np.arccos(np.clip(unit_queries[:, focus_coords], -1, 1))
        low = np.cos(np.minimum(axis_angles + angles, np.pi)).min(axis=0) - _TOLERANCE
        high = np.cos(np.maximum(axis_angles - angles, 0)).max(axis=0) + _TOLERANCE
        start, end = np.searchsorted(sorted_coords[focus_coords[0]], [low[0], high[0]])
        if end - start > scan_limit:
            return None
        scanned = order[focus_coords[0], start:end]
        values = directions[np.ix_(scanned, focus_coords)]
        return scanned[((values >= low) & (values <= high)).all(axis=1)]

    @cached_property
    def _coordinate_index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        directions = self.vectors / np.maximum(self.lengths, 1)[:, None]
        order = np.argsort(directions.T, axis=1)
        return directions, order, np.take_along_axis(directions.T, order, axis=1)


def _pieces(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _group_by_nearest_axis(
    queries: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Group the queries at ``indices`` by the axis and sign of their largest coordinate."""
    largest_coords = np.abs(queries[indices]).argmax(axis=1)
    signed_axes = largest_coords * 2 + (queries[indices, largest_coords] < 0)
    indices = indices[np.argsort(signed_axes, kind="stable")]
    for start, end in pairwise(arrays.lengths_to_offsets(np.bincount(signed_axes))):
        yield from _pieces(indices[start:end], _QUERIES_PER_PRODUCT)


class _QueryBlock:
    """A block of queries with their top ``k`` hits from the buckets searched so far."""

    def __init__(self, queries: pa.StructArray, k: int):
        self.k = k
        self.numbers = queries.field("query_no").to_numpy()
        self.own_ids = queries.field("vec_id").to_numpy()
        self.vectors = _to_padded_matrix(queries, 1)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.to_beat = queries.field("to_beat").fill_null(-np.inf).to_numpy().copy()
        self.ids, self.scores = np.full((2, len(queries), k), _NO_SCORE)

    def search(self, members: pa.StructArray) -> None:
        dim = self.vectors.shape[1]
        # Truncate extra dimensions, which would only be multiplied by the queries' zero padding.
        bucket = VectorBucket(
            members.field("vec_id").to_numpy(), _to_padded_matrix(members, dim)[:, :dim]
        )
        for group, candidates in bucket.candidates(
            self.vectors, self.to_beat, self.lengths
        ):
            factors = bucket.factors(candidates, self.lengths[group].max())
            if not len(factors):
                continue
            queries = self.vectors[group].astype(factors.dtype)
            # A bucket improves the results of few queries, so filter on their maximum score first.
            max_scores = [
                (chunk @ queries.T).max(axis=0)
                for chunk in _pieces(factors, _MEMBERS_PER_PRODUCT)
            ]
            can_improve = np.max(max_scores, axis=0) >= self.to_beat[group]
            if can_improve.any():
                self._keep_best(
                    group[can_improve],
                    bucket.ids[candidates],
                    queries[can_improve] @ factors.T,
                )

    def hits(self) -> dict:
        hit_indices = query_indices, _ = np.nonzero(self.scores > _NO_SCORE)
        query_columns = {
            "query_no": self.numbers[query_indices],
            "query_id": self.own_ids[query_indices],
        }
        return query_columns | {
            "vec_id": self.ids[hit_indices],
            "score": self.scores[hit_indices],
        }

    def _keep_best(
        self, group: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.k
        is_hit = (ids != self.own_ids[group, None]) & (
            scores >= self.to_beat[group, None]
        )
        if np.count_nonzero(is_hit) > 2 * k * len(group):
            scores[~is_hit] = _NO_SCORE
            is_hit &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        rows, columns = np.divmod(np.flatnonzero(is_hit), len(ids))
        ids = np.append(self.ids[group], ids[columns])
        scores = np.append(self.scores[group], scores[rows, columns].astype(np.int64))
        rows = np.append(np.repeat(np.arange(len(group)), k), rows)
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[arrays.ranges(0, np.bincount(rows)) < k].reshape(-1, k)
        self.ids[group], self.scores[group] = ids[top_k], scores[top_k]
        self.to_beat[group] = np.maximum(self.to_beat[group], scores[top_k[:, -1]])


def _search_tile(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    queries, block = [], None
    for batch in batches:
        queries.append(batch["query"].drop_null())
        for members in batch["members"].drop_null():
            block = block or _QueryBlock(pa.concat_arrays(queries), k)
            block.search(members.values)
    if block:
        yield block.hits()


def _to_padded_matrix(rows: pa.StructArray, min_dim: int) -> np.ndarray:
    sizes = rows.field("size").to_numpy()
    packed = rows.field("vector")
    widths = np.diff(arrays.unpack_binary(packed, np.uint8)[1]) // np.maximum(sizes, 1)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dim)), np.int64)
    for width in np.unique(widths[widths > 0]):
        mask = np.arange(matrix.shape[1]) < (sizes * (widths == width))[:, None]
        matrix[mask] = arrays.unpack_binary(
            packed.filter(widths == width), np.dtype(f"i{width}")
        )[0]
    return matrix
