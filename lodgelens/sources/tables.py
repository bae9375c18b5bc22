"""Versioned Parquet tables that can be updated while they are being read.

Overwriting a directory loses the old rows if the job then fails. Instead, every write goes to a new
directory and is committed by a small journal entry listing the table's data directories. These
always contain exactly the table's rows, so any Parquet reader can use them. A table with a range
key is partitioned by it, and a merge rewrites only the partitions that contain the merge keys.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from lodgelens import schemas
from lodgelens.operators.partitioning import key_range
from lodgelens.sources.locations import Journal, Location
from lodgelens.staging import WriteResult, write_parquet

_KEY_RANGE_COLUMN = "key_range"
_EMPTY_PARTITION = "empty"

CommitMetadata = Mapping[str, Any]


class PartitionSelection(NamedTuple):
    """A table split into the selected partitions (``rows``) and the remaining ones (``others``)."""

    rows: DataFrame
    others: DataFrame
    other_parts: Sequence[str]


class PartitionFlag(NamedTuple):
    """A non-null predicate that splits a partition into ``name=true`` and ``name=false``."""

    name: str
    holds: Column


class Table:
    """A snapshot of a table as of when it was opened, plus the writes made through this instance.

    ``fallback_reader`` supplies the table's rows until its first commit. ``notes`` is metadata
    committed with the data, so that writers can tell after a restart which writes succeeded.
    """

    def __init__(
        self,
        folder: Location,
        fallback_reader: Callable[[], DataFrame | None] = lambda: None,
        on_commit: Callable[[Table], None] = lambda table: None,
        range_key: str | None = None,
    ):
        self.folder = folder
        self.journal = Journal(folder / "_versions")
        self._standing = fallback_reader
        self._on_commit = on_commit
        self._range_key = self.journal.last["range_key"] if self.version else range_key

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self.journal.length

    @property
    def notes(self) -> CommitMetadata:
        return self.journal.last["notes"] if self.version else {}

    @property
    def schema(self) -> StructType:
        if not self.version:
            return self.read().schema
        return StructType.fromJson(self.journal.last["schema"])

    @property
    def is_empty(self) -> bool:
        """Whether the table is known to be empty from its metadata alone."""
        return self.version > 0 and not self.parts()

    @property
    def data_path(self) -> str:
        """A glob pattern that lets plain Parquet readers load the current data."""
        parts = self.parts() or [_EMPTY_PARTITION]
        return (
            self.folder / (parts[0] if len(parts) == 1 else f"{{{','.join(parts)}}}")
        ).path

    def exists(self) -> bool:
        return self.version > 0 or self._standing() is not None

    def has_noted(self, notes: CommitMetadata) -> bool:
        """Return whether ``notes`` is a non-empty subset of the current commit metadata."""
        return bool(notes) and notes.items() <= self.notes.items()

    def parts(self, version: int | None = None) -> Sequence[str]:
        """Return the data directories of a version (default: current), relative to the table."""
        if version is None or version == self.version:
            return self.journal.last["parts"] if self.version else []
        return self.journal.read(version)["parts"] if version else []

    def read(self) -> DataFrame:
        if self.version:
            return self.scan(self.parts())
        fallback_df = self._standing()
        if fallback_df is None:
            raise FileNotFoundError(f"there is no table {self.folder.path}")
        return fallback_df

    def scan(self, parts: Iterable[str]) -> DataFrame:
        paths = [(self.folder / part).path for part in parts]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def parts_for(self, flag: PartitionFlag) -> Sequence[str]:
        """Return the current data directories, pruning those where the flag is known to be false."""
        return [
            part for part in self.parts() if not part.endswith(f"/{flag.name}=false")
        ]

    def touched_by(
        self, keys: DataFrame | Iterable[int], flag: PartitionFlag | None = None
    ) -> PartitionSelection:
        """Select the partitions that cover the range key values in ``keys``.

        Pass ``key_range`` IDs instead of a DataFrame, if known, to avoid scanning the keys.
        With a ``flag``, only rows that satisfy it are guaranteed to be selected.
        """
        if not (self._range_key and self.parts()):
            return PartitionSelection(self.read(), self.read().filter(lit(False)), ())
        if isinstance(keys, DataFrame):
            keys = [
                row[0]
                for row in keys.select(key_range(self._range_key)).distinct().collect()
            ]
        partition_names = {f"{_KEY_RANGE_COLUMN}={range_id}" for range_id in keys}
        parts = self.parts_for(flag) if flag else self.parts()
        selected_parts = [
            part for part in parts if part.split("/")[1] in partition_names
        ]
        other_parts = sorted(set(self.parts()).difference(selected_parts))
        return PartitionSelection(
            self.scan(selected_parts), self.scan(other_parts), other_parts
        )

    def exchanged_parts(self, versions: Collection[int]) -> tuple[list[str], list[str]]:
        """Return the net added and removed data directories across the given commits."""
        net_changes = Counter()
        for version in versions:
            if version + 1 not in versions:
                net_changes.update(self.parts(version))
            if version - 1 not in versions:
                net_changes.subtract(self.parts(version - 1))
        return sorted(+net_changes), sorted(-net_changes)

    def create(self, schema: StructType, notes: CommitMetadata | None = None) -> None:
        """Commit an empty table with the given schema, discarding earlier commit metadata."""
        self._commit(schema, [], notes or {})

    def replace(
        self,
        frame: DataFrame,
        selection: PartitionSelection | None = None,
        *,
        clustered: bool = False,
        split_by: PartitionFlag | None = None,
        trace: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        expected_rows: int | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Overwrite the table's data and schema, or only the partitions in ``selection``.

        Rows are shuffled to their partitions unless they are already ``clustered`` by the range
        key. ``split_by`` subpartitions by a flag, so a later job can overwrite the flagged rows
        without reading or rewriting the others.

        ``trace`` names audit columns that record what happened to each row. They are returned in
        the result to avoid recomputing the rows, but are excluded from the table schema.
        If the row count differs from ``expected_rows``, the write fails and nothing is committed.
        """
        if selection:
            frame = frame.select(*self.schema.names, *trace)
        parts, result = self._write(frame, clustered, split_by, **metrics)
        if expected_rows not in (None, result.rows):
            raise RuntimeError(
                f"{self.folder.path}: {result.rows} rows, not {expected_rows}"
            )
        unchanged_parts = selection.other_parts if selection else ()
        schema = result.frame.drop(*trace).schema
        self._commit(
            schema, [*unchanged_parts, *parts], {**self.notes, **(notes or {})}
        )
        return result

    def append(
        self,
        frame: DataFrame,
        *,
        notes: CommitMetadata | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Append rows atomically. Empty input leaves an existing table unchanged."""
        if not self.exists():
            return self.replace(frame, notes=notes, **metrics)
        parts, result = self._write(frame.select(self.schema.names), False, **metrics)
        if result.rows:
            if not self.version:
                self.compact()
            self._commit(
                self.schema, [*self.parts(), *parts], {**self.notes, **(notes or {})}
            )
        return result

    def compact(self) -> None:
        """Rewrite the current rows into a single directory, or one per partition."""
        self.replace(self.read())

    def _write(
        self,
        frame: DataFrame,
        clustered: bool,
        split_by: PartitionFlag | None = None,
        **metrics: Column,
    ) -> tuple[list[str], WriteResult]:
        version_dir = f"v{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        path = (self.folder / version_dir).path
        if not self._range_key:
            result = write_parquet(frame, path, **metrics)
            return [version_dir] if result.rows else [], result
        partitioned_df = frame.withColumn(_KEY_RANGE_COLUMN, key_range(self._range_key))
        partitioned_df = (
            partitioned_df
            if clustered
            else partitioned_df.hint("rebalance", _KEY_RANGE_COLUMN)
        )
        partition_cols = [_KEY_RANGE_COLUMN]
        partition_suffix = col(_KEY_RANGE_COLUMN)
        if split_by:
            partitioned_df = partitioned_df.withColumn(split_by.name, split_by.holds)
            partition_cols = [_KEY_RANGE_COLUMN, split_by.name]
            partition_suffix = concat_ws(f"/{split_by.name}=", *partition_cols)
        metrics[_KEY_RANGE_COLUMN] = collect_set(partition_suffix)
        result = write_parquet(
            partitioned_df, path, partition_by=partition_cols, **metrics
        )
        parts = [
            f"{version_dir}/{_KEY_RANGE_COLUMN}={suffix}"
            for suffix in sorted(result.figures.pop(_KEY_RANGE_COLUMN))
        ]
        return parts, result._replace(frame=result.frame.drop(*partition_cols))

    def _commit(
        self, schema: StructType, parts: Sequence[str], notes: CommitMetadata
    ) -> None:
        if not parts:
            (self.folder / _EMPTY_PARTITION).make_folder()
        entry = {"schema": schema.jsonValue(), "range_key": self._range_key}
        self.journal.add(entry | {"parts": parts, "notes": notes})
        self._on_commit(self)


def find_table(
    spark: SparkSession, data_dir: str, name: str, *, validate: bool = False
) -> DataFrame | None:
    """Read a warehouse table, falling back to ``NAME.parquet``. Return None if neither exists.

    Plain Parquet files or directories are read with the declared schema. Set ``validate`` to check
    the actual schema first, since missing columns would otherwise be filled with nulls.
    """
    folder = Location(spark, data_dir)
    table = Table(folder / name)
    parquet_location = folder / f"{name}.parquet"
    declared_schema = schemas.DECLARED_SCHEMAS.get(name)
    if table.version:
        df = table.read()
    elif parquet_location.exists():
        reader = (
            spark.read.schema(declared_schema)
            if declared_schema and not validate
            else spark.read
        )
        df = reader.parquet(parquet_location.path)
    else:
        return None
    if validate:
        schemas.validate_schema(df.schema, declared_schema, name)
        return df.select(declared_schema.names)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, validate: bool = False
) -> DataFrame:
    """Read a table like ``find_table``, but raise ``FileNotFoundError`` if it is missing."""
    df = find_table(spark, data_dir, name, validate=validate)
    if df is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return df
