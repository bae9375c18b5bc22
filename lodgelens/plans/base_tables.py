"""Warehouse initialisation from existing tables, plus compaction and retention."""

from collections.abc import Iterator
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from lodgelens import schemas
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import Warehouse


def create_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the namespace, then create and load the typed hotels, reviews and photos tables.

    All three inputs are validated against the declared schemas before any table is replaced.
    Returns each column's type, row count and null count, read back from the catalog.
    """
    inputs = {
        name: read_table(spark, data_dir, name, validate=True)
        for name in schemas.BASE_TABLES
    }
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.create_namespace()
    for name, df in inputs.items():
        warehouse.table(name).replace(df)
    created = {name: spark.table(f"{warehouse.namespace}.{name}") for name in inputs}
    return reduce(
        DataFrame.unionByName, (_profile_columns(*table) for table in created.items())
    )


def compact_table(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Compact a table in the warehouse at ``data_dir`` into one folder, or one per partition.

    Appends leave many small folders. No other job may write to the table during compaction.
    Returns the compacted table's rows.
    """
    target = Warehouse(spark, data_dir, data_dir).own_table(table)
    target.compact()
    return target.read()


def expired_folders(
    spark: SparkSession, data_dir: str, *, table: str, keep_versions: int = 10
) -> DataFrame:
    """List the folders of a warehouse table not referenced by its last ``keep_versions`` versions.

    They hold overwritten rows or the output of failed writes, so a retention policy can delete each
    ``path``. Retain any versions that streams and incremental jobs have not yet processed.
    """
    if keep_versions < 1:
        raise ValueError("the current version has to be kept")
    target = Warehouse(spark, data_dir, data_dir).own_table(table)
    if not target.exists():
        raise FileNotFoundError(f"{data_dir} holds no table {table}")
    min_version = max(target.version - keep_versions, 0) + 1
    retained = {
        part for n in range(min_version, target.version + 1) for part in target.parts(n)
    }
    retained_parents = {
        str(parent) for part in retained for parent in PurePosixPath(part).parents
    }

    def find_expired_paths(part: str) -> Iterator[str]:
        if part in retained_parents:
            for name in (target.folder / part).names():
                if "=" in name:
                    yield from find_expired_paths(f"{part}/{name}")
        elif part not in retained:
            yield (target.folder / part).path

    expired = []
    for version_dir in target.folder.names():
        # Newer folders may belong to a write that is still in progress.
        if version_dir.startswith("v") and version_dir < f"v{min_version:08d}":
            expired += find_expired_paths(version_dir)
    return spark.createDataFrame([(path,) for path in sorted(expired)], "path string")


def _profile_columns(table_name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for ordinal, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))
