"""Helpers that merge a micro-batch into a table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lodgelens.operators.joins import lookup_join, prefilter, split_by_keys
from lodgelens.sources.tables import CommitMetadata, Table
from lodgelens.staging import WriteResult, stage


def filter_by_batch_keys(df: DataFrame, batch: WriteResult, key_col: str) -> DataFrame:
    """Return rows whose key is in the batch. Other rows are shuffled only for very large batches."""
    candidates_df = prefilter(df, batch.frame, key_col, batch.rows)
    return lookup_join(
        candidates_df, batch.frame.select(key_col).distinct(), key_col, "left_semi"
    )


def upsert_batch(
    table: Table,
    batch: WriteResult,
    key_cols: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Upsert a batch, using ``merge_fn`` to combine its rows with existing rows of the same key.

    ``merge_fn`` must handle each key independently, including null, and return an existing row
    unchanged if it is the only row for its key.
    """
    if not batch.rows:
        return
    selection = table.touched_by(batch.frame)
    if table.is_empty:
        merged_df = merge_fn(batch.frame)
    else:
        matched_df, unmatched_df = split_by_keys(
            selection.rows, batch.frame, key_cols, batch.rows
        )
        combined_df = matched_df.select(batch.frame.columns).unionByName(batch.frame)
        merged_df = unmatched_df.unionByName(
            merge_fn(combined_df).select(unmatched_df.columns)
        )
    table.replace(merged_df, selection, notes=commit_metadata)


def add_to_totals(
    table: Table,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    batch_id: int,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    latest: Sequence[str] = (),
) -> None:
    """Add a batch's deltas to the stored sums and counts of the same names, exactly once.

    The first non-key column is the row count; a key is deleted when its count reaches 0. Columns
    in ``latest`` keep their maximum instead. ``add_derived_columns`` adds the remaining columns.
    """
    metric_schema = deltas_df.drop(*key_cols).schema

    def merge_totals(df: DataFrame) -> DataFrame:
        agg_exprs = (
            (F.max if field.name in latest else F.sum)(field.name).cast(field.dataType)
            for field in metric_schema
        )
        totals_df = (
            df.groupBy(*key_cols).agg(*agg_exprs).toDF(*key_cols, *metric_schema.names)
        )
        return add_derived_columns(totals_df.filter(col(metric_schema.names[0]) != 0))

    commit_metadata = {"batch": batch_id}
    if not table.has_noted(commit_metadata):
        upsert_batch(table, stage(deltas_df), key_cols, merge_totals, commit_metadata)
