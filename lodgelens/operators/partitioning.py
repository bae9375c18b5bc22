"""Partitioning helpers for task parallelism and table storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import left, length, lit, pmod

_RANGE_SUFFIX_LENGTH = 7
_PARTITIONS = 4096


def key_range(key: str) -> Column:
    """Return the partition for an id by hashing all but its last seven characters.

    This co-locates sequential ids issued around the same time, so daily changes touch few
    partitions. Prefixes are hashed to a fixed number of partitions, which also suits random ids.
    """
    prefix = left(key, length(key) - _RANGE_SUFFIX_LENGTH)
    return pmod(F.hash(prefix), lit(_PARTITIONS))


def repartition_small_scan(df: DataFrame, in_order_of: str | None = None) -> DataFrame:
    """Repartition a scan with too few splits across all cores; return large scans unchanged.

    When writing to a partitioned table, pass its key as ``in_order_of`` to range-partition by it
    and keep related rows together.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return (
        df.repartitionByRange(parallelism, in_order_of)
        if in_order_of
        else df.repartition(parallelism)
    )
