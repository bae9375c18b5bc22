"""The warehouse: a directory of tables, models and run reports, with a catalog namespace."""

import logging
import re
from functools import cache, partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lodgelens import schemas
from lodgelens.session import new_scratch_path
from lodgelens.sources.locations import Journal, Location
from lodgelens.sources.tables import Table, find_table

logger = logging.getLogger("lodgelens")


class UnfinishedJob(RuntimeError):
    """Raised when a job has saved and reported partial results but could not complete."""


class Warehouse:
    """Provides access to a job's input and output tables.

    Tables are copy-on-write: they are read from ``data_dir`` until the first write creates a copy
    in ``output_dir``. ``data_dir`` is therefore only modified if it is also ``output_dir``. Without
    an ``output_dir``, the job is a dry run into a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = Location(spark, output_dir or new_scratch_path(spark, "run"))
        folder_name = self.root.path.rstrip("/").rpartition("/")[2]
        self.namespace = "lodgelens_" + re.sub(r"[^a-z0-9]+", "_", folder_name.lower())

    def table(self, name: str, formerly: str | None = None) -> Table:
        """Open a table. ``formerly`` is a legacy name to fall back to in ``data_dir``."""

        @cache
        def read_fallback() -> DataFrame | None:
            df = find_table(self.spark, self.data_dir, name)
            if df is None and formerly:
                return find_table(self.spark, self.data_dir, formerly)
            return df

        register = partial(self._register, name)
        return Table(
            self.root / name, read_fallback, register, schemas.RANGE_KEYS.get(name)
        )

    def own_table(self, name: str, range_key: str | None = None) -> Table:
        """Open a table in this warehouse without falling back to ``data_dir``."""
        return Table(
            self.root / name,
            on_commit=partial(self._register, name),
            range_key=range_key,
        )

    def source(self, name: str) -> Table | Location:
        """Resolve the source that ``read`` uses: this warehouse, another one, or plain files."""
        input_root = Location(self.spark, self.data_dir)
        for root in (self.root, input_root):
            if (table := Table(root / name)).version:
                return table
        if not (parquet_location := input_root / f"{name}.parquet").exists():
            raise FileNotFoundError(f"{self.data_dir} holds no table {name}")
        return parquet_location

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def journal(self, name: str) -> Journal:
        """Open the bookkeeping journal with the given name."""
        return Journal(self.root / "_journals" / name)

    def report(self, job: str, **metrics: Any) -> None:
        """Log a job's metrics and persist them in the warehouse."""
        logger.info("%s: %s", job, metrics)
        Journal(self.root / "_reports" / job).add(metrics)

    def last_report(self, job: str) -> dict | None:
        return Journal(self.root / "_reports" / job).last

    def create_namespace(self) -> None:
        """Create the namespace if it is missing. Later commits register their tables in it."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(self.root.uri)}"
        )
        if not self._has_namespace():
            raise RuntimeError(
                f"{self.namespace} belongs to another folder of the same name"
            )

    def adopt(self, *names: str) -> None:
        """Register tables in the namespace, first copying any that exist only in ``data_dir``."""
        self.create_namespace()
        for name in names:
            if (table := self.table(name)).version:
                self._register(name, table)
            else:
                table.compact()

    def create_view(self, view_name: str, query: str) -> None:
        """Create or replace a view that queries the current data of its tables."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace}.{view_name} AS {query}"
        )

    def _has_namespace(self) -> bool:
        catalog = self.spark.catalog
        if not catalog.databaseExists(self.namespace):
            return False
        location = Location(self.spark, catalog.getDatabase(self.namespace).locationUri)
        return self.root.uri in (location.uri, unquote(location.uri))

    def _register(self, name: str, table: Table) -> None:
        """Point an external catalog table at the current files. Dropping it does not delete them."""
        if not self._has_namespace():
            return
        catalog = self.spark.catalog
        qualified_name = f"{self.namespace}.{name}"
        location = _quote_sql_string(Location(self.spark, table.data_path).uri)
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise RuntimeError(
                    f"{qualified_name} exists and doesn't belong to this warehouse"
                )
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
            if self.spark.table(qualified_name).schema == table.schema:
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({table.schema.toDDL()}) USING parquet LOCATION {location}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
