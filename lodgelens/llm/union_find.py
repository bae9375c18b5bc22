"""Union-find over a table of parent pointers, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from lodgelens.operators.joins import broadcast_if_within_limit
from lodgelens.staging import WriteResult, stage

_POINTER_BYTES = 96
_POINTERS_PER_TASK = 500_000
_HOPS_PER_JUMP = 3


class UnionFind:
    """Disjoint sets of long integers, each identified by its smallest member, the root.

    Every root is attached to its smallest adjacent root, pointer jumping flattens the trees, and
    the edges are remapped to the new roots. The number of iterations is logarithmic in the set
    size. A node's neighbours are only ever aggregated to their minimum, and each step is staged
    to shared storage, so both very large sets and executor loss are tolerated.
    """

    def __init__(self) -> None:
        self._roots: WriteResult | None = None  # (node, root) for all non-root nodes.

    def find(self, df: DataFrame, node_col: str, root_col: str) -> DataFrame:
        """Add ``root_col`` with the root of ``node_col``. An isolated node is its own root."""
        return _follow_pointers(
            df.withColumn(root_col, col(node_col)), root_col, self._roots
        )

    def union(self, links: DataFrame) -> None:
        """Merge the sets of ``a`` and ``b`` for each row of ``links``."""
        edges = stage(_find_root_links(links, self._roots))
        while edges.rows:
            min_neighbours = edges.frame.groupBy(col("a").alias("node")).agg(
                F.min("b").alias("root")
            )
            pointers = _compress_paths(
                stage(_coalesce_by_row_count(min_neighbours, edges.rows))
            )
            if self._roots is None:
                self._roots = pointers
            else:
                roots = _follow_pointers(
                    self._roots.frame, "root", pointers
                ).unionByName(pointers.frame)
                self._roots = stage(
                    _coalesce_by_row_count(roots, self._roots.rows + pointers.rows)
                )
            if pointers.rows == edges.rows:  # Every edge became a pointer.
                break
            edges = stage(
                _coalesce_by_row_count(
                    _find_root_links(edges.frame, pointers), edges.rows
                )
            )


def _follow_pointers(
    df: DataFrame, column: str, pointers: WriteResult | None
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    if pointers is None:
        return df
    lookup = pointers.frame.select(col("node").alias("_from"), col("root").alias("_to"))
    lookup = broadcast_if_within_limit(lookup, pointers.rows * _POINTER_BYTES)
    joined = df.join(lookup, col(column) == col("_from"), "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_from", "_to")


def _find_root_links(links: DataFrame, pointers: WriteResult | None) -> DataFrame:
    """Return the distinct links between different sets, from the larger root to the smaller."""
    remapped = _follow_pointers(
        _follow_pointers(links.select("a", "b"), "a", pointers), "b", pointers
    )
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return remapped.filter(col("a") != col("b")).select(*endpoints).distinct()


def _compress_paths(pointers: WriteResult) -> WriteResult:
    """Compress paths until every node points at a root."""
    while True:
        compressed = pointers.frame
        for _ in range(_HOPS_PER_JUMP):
            compressed = _follow_pointers(
                compressed.withColumn("before", col("root")), "root", pointers
            )
        changed_count = count_if(col("before") != col("root"))
        pointers = stage(
            _coalesce_by_row_count(compressed, pointers.rows), moved=changed_count
        )
        if not pointers.figures["moved"]:
            return pointers._replace(frame=pointers.frame.drop("before"))


def _coalesce_by_row_count(df: DataFrame, max_rows: int) -> DataFrame:
    return df.coalesce(max_rows // _POINTERS_PER_TASK + 1)
