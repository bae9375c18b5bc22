"""Join helpers that handle key skew and avoid shuffling the large side where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from lodgelens.staging import stage

MOST_BROADCAST_BYTES = 128 * 2**20
# Per-row and per-field overhead in a broadcast hash table.
_ROW_BYTES, _FIELD_BYTES = 48, 16
MOST_BROADCAST_KEYS = MOST_BROADCAST_BYTES // (_ROW_BYTES + _FIELD_BYTES)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides read directly from a shuffle. A lookup that
    was just aggregated by the join key is already partitioned by it, so a hot key would stay in
    one task. Joining on a computed copy of the key forces the shuffle that AQE needs.
    """
    key_aliases = {key: f"_lookup_{key}" for key in _normalize_join_keys(on)}
    rekeyed = lookup.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    )
    equal = Column.eqNullSafe if match_nulls else Column.__eq__
    condition = [equal(col(key), col(alias)) for key, alias in key_aliases.items()]
    return df.join(rekeyed.drop(*key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Stage a lookup, estimate its size, and add a broadcast hint if it is small enough.

    Without the hint, Spark learns the size of a computed lookup only after it has started
    shuffling the other side too. That is expensive when the other side has large text columns.
    """
    staged = stage(lookup, bytes=estimate_broadcast_bytes(lookup.columns))
    return broadcast_if_within_limit(staged.frame, staged.figures["bytes"])


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the broadcast size of ``columns`` in bytes."""
    value_bytes = octet_length(struct(*columns).cast("string"))
    return coalesce(
        F.sum(value_bytes + _ROW_BYTES + _FIELD_BYTES * len(columns)), lit(0)
    )


def broadcast_if_within_limit(lookup: DataFrame, estimated_bytes: int) -> DataFrame:
    return broadcast(lookup) if estimated_bytes <= MOST_BROADCAST_BYTES else lookup


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], max_key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and non-matches, without a shuffle.

    Null keys match each other. ``max_key_count`` is an upper bound on the rows in ``keys_df``.
    If there are too many key hashes to broadcast, every row is treated as a possible match.
    """
    if max_key_count > MOST_BROADCAST_KEYS:
        return df, df.filter(lit(False))
    key_hash = xxhash64(*_normalize_join_keys(on))
    hashes = broadcast(keys_df.select(key_hash.alias("_wanted")))
    hash_matches = key_hash == col("_wanted")
    return df.join(hashes, hash_matches, "left_semi"), df.join(
        hashes, hash_matches, "left_anti"
    )


def prefilter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], max_key_count: int
) -> DataFrame:
    """Keep rows that may match ``keys_df``. An exact join must follow to drop false positives."""
    candidates, _ = split_by_keys(df, keys_df, on, max_key_count)
    return candidates


def _normalize_join_keys(on: str | Sequence[str]) -> Sequence[str]:
    return [on] if isinstance(on, str) else on
