"""Exact distinct counts for every grouping set of a cube."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    sequence,
    when,
)

_EXPANDED_ROWS_PER_TASK = 500_000


def for_every_subset(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Expand each row into one row per grouping set, with the excluded dimensions set to null.

    ``totalled`` is a bitmask of the excluded dimensions, with the first dimension as the most
    significant bit. Unlike Spark's ``cube``, this preserves the input partitioning.
    """
    grouping_ids = sequence(lit(0), lit(2 ** len(dimensions) - 1))
    masked_dimensions = {
        name: when(getbit("totalled", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return rows.withColumn("totalled", explode(grouping_ids)).withColumns(
        masked_dimensions
    )


def cube_distinct_counts(
    rows: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct non-null values for every combination produced by ``for_every_subset``.

    ``cube`` would shuffle each value once per grouping set, so rows are repartitioned by value
    before expansion instead. However frequent a value is, it has at most one row per combination.
    A task holds all its expanded rows, which Spark can't estimate from the shuffle size, so the
    partition count is derived from the row count.
    """
    non_null_rows = rows.filter(isnotnull(value_col)).select(*dimensions, value_col)
    min_partitions = (
        non_null_rows.count() * 2 ** len(dimensions) // _EXPANDED_ROWS_PER_TASK + 1
    )
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = non_null_rows.distinct().repartition(num_partitions, value_col)
    expanded = for_every_subset(partitioned, dimensions).distinct()
    return expanded.groupBy("totalled", *dimensions).agg(count("*").alias(output_col))
