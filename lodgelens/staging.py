"""Helpers that materialize a DataFrame as Parquet and collect metrics during the write."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from lodgelens.session import new_scratch_path
from lodgelens.sources.locations import Location

# A directory is only read after its write returns, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_temp_dirs: ContextVar[list[Location]] = ContextVar("temporary_folders")


class WriteResult(NamedTuple):
    """A DataFrame backed by the written files, with its row count and observed metrics."""

    frame: DataFrame
    rows: int
    figures: dict[str, Any]


def write_parquet(
    frame: DataFrame,
    path: str,
    *,
    partition_by: str | Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
    **figures: Column,
) -> WriteResult:
    """Write to a new directory, computing the aggregate metrics in ``figures`` in the same pass."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in figures.items())
    observed_df = frame.observe(observation, count("*").alias("rows"), *metric_exprs)
    observed_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS, **(options or {})).parquet(
        path, partitionBy=partition_by
    )
    metrics = dict(observation.get)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return WriteResult(materialized_df, metrics.pop("rows"), metrics)


def stage(
    frame: DataFrame,
    *,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
    **figures: Column,
) -> WriteResult:
    """Materialize an intermediate result in the shared scratch directory.

    This truncates the lineage in a way that survives executor loss, lets each reader prune
    columns, and gives the planner an accurate size when it decides whether to broadcast.
    """
    path = new_scratch_path(frame.sparkSession, "stage")
    result = write_parquet(
        frame, path, partition_by=partition_by, options=options, **figures
    )
    _temp_dirs.get([]).append(Location(frame.sparkSession, path))
    return result


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete only the directories that ``stage`` created within this context."""
    staging_dirs: list[Location] = []
    token = _temp_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _temp_dirs.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()
