"""Skew-safe ranking within groups that never moves an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    row_number,
    spark_partition_id,
    struct,
)

from lodgelens.staging import stage

SortOrder = Sequence[Column | str]


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``by`` values for each key, ordering nulls lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Using an
    aggregate allows partial aggregation before the shuffle, and any additional ``aggregates`` are
    computed in the same pass.
    """
    used_cols = {*keys, *(column for column in by if isinstance(column, str))}
    sort_cols = [
        c if isinstance(c, str) else c.alias(f"_by_{i}") for i, c in enumerate(by)
    ]
    row_struct = struct(
        *sort_cols, *(name for name in df.columns if name not in used_cols)
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped = df.groupBy(*keys).agg(F.max(row_struct).alias("_row"), *extra_aggs)
    return grouped.select(
        *(c if c in keys else f"_row.{c}" for c in df.columns), *aggregates
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``position``.

    Spark also applies the limit before the shuffle, so a task emits at most ``limit`` rows per
    group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_running_weight(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum (``weight_before``) and total (``group_weight``).

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly so that a large group spans many partitions, and the group-wide window only processes
    one subtotal per partition. The ``keys`` columns must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = stage(partitioned).frame
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        F.sum(weight).alias("_subtotal")
    )
    group_window = Window.partitionBy(*keys)
    running_total = F.sum("_subtotal").over(group_window.orderBy("_range"))
    offsets = subtotals.select(
        *keys,
        "_range",
        (running_total - col("_subtotal")).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("group_weight"),
    )
    partition_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weight_before = col("_offset") + F.sum(weight).over(partition_window) - weight
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, weight_before.alias("weight_before"), "group_weight"
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return a histogram per group: each value's row count (``weight``), rows below, and total."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    return with_running_weight(histogram, keys, [value_col], col("weight"))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` of non-null values, regardless of cardinality."""
    distribution = value_distribution(df.filter(isnotnull(value_col)), keys, value_col)
    n_below = col("weight_before")
    spans_midpoint = col("group_weight").between(
        n_below * 2, (n_below + col("weight")) * 2
    )
    return (
        distribution.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
