"""Keyed merges: what SQL's MERGE would leave in the target, as a new DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_if,
    first,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lodgelens.operators.joins import broadcast_if_small, lookup_join


def require_unique(source: DataFrame, key: str) -> DataFrame:
    """Return the same rows, but fail the job that reads them if a key is repeated.

    For a source that was aggregated by the key, the check needs no shuffle of its own.
    """
    others = [first(name).alias(name) for name in source.columns if name != key]
    complaint = format_string(f"merge source has more than one row with {key} %s", key)
    return (
        source.groupBy(key)
        .agg(count("*").alias("_copies"), *others)
        .filter(assert_true(col("_copies") == 1, complaint).isNull())
        .select(source.columns)
    )


def update_matches(
    target: DataFrame,
    source: DataFrame,
    key: str,
    *,
    stamp: Mapping[str, Column] | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Give target rows the values of the source row with their key, and flag them as ``matched``.

    A null in the source overwrites too, and a null key matches nothing. Matched rows also get the
    values in ``stamp``. With ``only_changes``, rows that already have the values don't match.
    """
    columns = [name for name in source.columns if name != key]
    updates = require_unique(source.filter(isnotnull(key)), key)
    joined = lookup_join(
        target, updates.select(key, struct(*columns).alias("_update")), key
    )
    matched = isnotnull("_update")
    if only_changes:
        matched &= ~col("_update").eqNullSafe(struct(*columns))
    values = {**{name: col("_update")[name] for name in columns}, **(stamp or {})}
    merged = {
        name: when(matched, new).otherwise(col(name)) for name, new in values.items()
    }
    return joined.withColumns({**merged, "matched": matched}).drop("_update")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Update the target rows that have a source row's key, and insert the other source rows.

    ``action`` says which happened: 'updated', 'inserted', or 'kept' for the other target rows.
    Null is a key like any other, so that merging the same source again adds nothing.
    """
    rows = require_unique(source, key).select(struct(*source.columns).alias("_source"))
    same_key = col(key).eqNullSafe(col("_source")[key])
    joined = target.withColumn("_stored", lit(True)).join(rows, same_key, "full")
    is_kept = isnull("_source")
    merged = {
        name: when(is_kept, col(name)).otherwise(col("_source")[name])
        for name in source.columns
    }
    action = when(is_kept, "kept").when(col("_stored"), "updated").otherwise("inserted")
    return joined.withColumns({**merged, "action": action}).drop("_source", "_stored")


def replace_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Let each source row take the place of all target rows with its key, or add it.

    ``action`` says which happened: 'replaced', 'inserted', or 'kept' for the other target rows.
    A null key matches nothing.
    """
    keys = broadcast_if_small(require_unique(source.select(key), key))
    # Joined in the same way both times, the keys are read and sent to the tasks once.
    kept = lookup_join(target, keys, key, "left_anti")
    stored_keys = lookup_join(target.select(key).distinct(), keys, key, "left_semi")
    replaced = stored_keys.withColumn("action", lit("replaced"))
    written = source.join(replaced, key, "left").fillna("inserted", "action")
    return kept.withColumn("action", lit("kept")).unionByName(written)


def count_actions(*actions: str) -> dict[str, Column]:
    """Aggregates that count a merge's rows by their ``action``."""
    return {action: count_if(col("action") == action) for action in actions}
