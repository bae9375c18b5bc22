"""Change data capture: rows added to and removed from a table since a job last read it.

Loads are identified by the files and directories they wrote rather than by their timestamps, so
late-arriving rows, updates and loads that share a timestamp are all counted exactly once.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from lodgelens import schemas
from lodgelens.sources.locations import Location
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import Warehouse

# A table's read position, which can be persisted in notes. Equal watermarks imply equal contents.
Watermark = dict[str, int | str]


class Changes(NamedTuple):
    mark: Watermark
    table: DataFrame
    # Changed rows with a ``sign``: 1 for inserts, -1 for deletes. A row rewritten unchanged has both.
    # None if the changes can't be determined, which requires a full recompute from ``table``.
    rows: DataFrame | None


def signed(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    rows = added.withColumn("sign", lit(1))
    return (
        rows
        if removed is None
        else rows.unionByName(removed.withColumn("sign", lit(-1)))
    )


def read_changes_since(
    warehouse: Warehouse, name: str, watermark: Watermark | None = None
) -> Changes:
    """Read a declared table and its changes since the ``watermark`` of a previous read."""
    source = warehouse.source(name)
    if isinstance(source, Table):
        return _read_table_changes(source, watermark or {})
    return _read_file_changes(source, name, watermark or {})


def compute_files_digest(location: Location) -> int:
    """Return a digest that changes when any file at the location is added, removed or rewritten."""
    return _list_files(location).agg(_digest()).first()[0]


def _read_table_changes(table: Table, watermark: Watermark) -> Changes:
    def get_watermark(version: int) -> Watermark:
        digest = hashlib.sha256(",".join(table.parts(version)).encode()).hexdigest()
        return {"version": version, "digest": digest}

    rows = None
    last_read_version = min(watermark.get("version", 0), table.version)
    if watermark == get_watermark(last_read_version):
        added, removed = table.exchanged_parts(
            range(last_read_version + 1, table.version + 1)
        )
        if all((table.folder / part).exists() for part in removed):
            rows = signed(table.scan(added), table.scan(removed))
    return Changes(get_watermark(table.version), table.read(), rows)


def _read_file_changes(location: Location, name: str, watermark: Watermark) -> Changes:
    """Treat files newer than the watermark as inserts, provided the older files are unchanged."""
    cutoff = timestamp_micros(lit(watermark.get("newest", 0)))
    max_mtime, digest, cutoff_digest = (
        _list_files(location)
        .agg(
            coalesce(unix_micros(F.max("modificationTime")), lit(0)),
            _digest(),
            _digest(col("modificationTime") <= cutoff),
        )
        .first()
    )
    mtime = col("_metadata.file_modification_time")
    scan = location.spark.read.schema(schemas.DECLARED_SCHEMAS[name]).parquet(
        location.path
    )
    table = scan.filter(mtime <= timestamp_micros(lit(max_mtime)))
    rows = (
        signed(table.filter(mtime > cutoff))
        if cutoff_digest == watermark.get("digest")
        else None
    )
    return Changes({"newest": max_mtime, "digest": digest}, table, rows)


def _list_files(location: Location) -> DataFrame:
    return location.spark.read.format("binaryFile").load(location.path)


def _digest(condition: Column | bool = True) -> Column:
    hashes = when(lit(condition), xxhash64("path", "length", "modificationTime"))
    return coalesce(bit_xor(hashes), lit(0))
