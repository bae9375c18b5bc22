"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the path length, the edge count never grows, and a node's neighbours
are only ever aggregated to their minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from lodgelens.operators.joins import lookup_join
from lodgelens.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), label each ``node`` with the smallest node in its ``component``.

    The smallest node of each component is omitted from the ``node`` column.
    """
    endpoints = (greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    staged = stage(edges.filter(col("a") != col("b")).select(*endpoints).distinct())
    changed_count = staged.rows
    while changed_count:
        staged = stage(_small_star(_large_star(staged.frame)), moved=count_if("moved"))
        changed_count = staged.figures["moved"]
    return staged.frame.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges, "low"), "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_changed = col("low") != col("lowest")
    return (
        lookup_join(edges, _min_neighbours(edges, "high"), "high", "inner")
        .select(
            when(is_changed, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (is_changed | col("moved")).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
