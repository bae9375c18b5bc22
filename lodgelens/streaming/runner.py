"""Utilities for reading a table as a stream and processing each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lodgelens import schemas
from lodgelens.sources.changes import signed
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import temporary_stages


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and stops; the next run resumes from there.
    With an interval such as ``every="5 minutes"``, it runs until stopped. Batch size limits apply
    only to plain files; warehouse table commits are never split across batches.
    """

    every: str | None = None
    bytes_per_batch: int = 64 * 2**30
    files_per_batch: int | None = None

    @property
    def limit(self) -> dict[str, int]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}

    @property
    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """The rows from newly added files and from any files replaced in a warehouse table."""

    number: int
    added: DataFrame
    removed: DataFrame | None = None

    def arrivals(self) -> DataFrame:
        """Return the added rows, excluding those copied unchanged from the removed files."""
        return (
            self.added if self.removed is None else self.added.exceptAll(self.removed)
        )

    def signed(self) -> DataFrame:
        """Return all rows with a ``sign`` column: 1 for added rows and -1 for removed rows."""
        return signed(self.added, self.removed)


class StreamSource:
    """Streams a table's changes to a ``job``, applying the row-wise ``prepare`` transform.

    Plain Parquet tables are streamed file by file. For warehouse tables the journal is streamed,
    so batches contain only committed data. An error is raised if neither kind of table exists.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        table: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._warehouse = warehouse
        self._job = job
        self._prepare = prepare
        self._source = warehouse.source(table)
        self._schema = schemas.DECLARED_SCHEMAS[table]
        self._kind = "files"
        if isinstance(self._source, Table):
            self._kind = (
                "own_table"
                if self._source.folder == warehouse.root / table
                else "table"
            )

    def open_sink(
        self, name: str, schema_ddl: str, range_key: str | None = None
    ) -> Table:
        """Open a sink table that is derived only from this source.

        The sink starts empty. It is reset once the warehouse has its own copy of the source table,
        because all source rows are then reprocessed.
        """
        table = self._warehouse.own_table(name, range_key)
        source_metadata = {"fed_by": self._kind}
        if not table.has_noted(source_metadata):
            table.create(StructType.fromDDL(schema_ddl), source_metadata)
        return table

    def run(self, process_batch: Callable[[MicroBatch], None], pace: Pace) -> None:
        """Call ``process_batch`` on each micro-batch, then clean up its staged data.

        The checkpoint is stored in the warehouse, alongside the tables it belongs to. The last
        batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages():
                process_batch(self._batch(batch_df, batch_id))

        checkpoint_dir = (
            self._warehouse.root / "_streams" / f"{self._job}_of_{self._kind}"
        )
        query = (
            self._stream(pace)
            .writeStream.queryName(f"{self._warehouse.namespace}.{self._job}")
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**pace.trigger)
            .foreachBatch(process_with_cleanup)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _stream(self, pace: Pace) -> DataFrame:
        reader = self._warehouse.spark.readStream
        if self._kind != "files":
            journal_df = reader.text(
                self._source.journal.folder.path, pathGlobFilter="*.json"
            )
            return journal_df.select("_metadata.file_name")
        # The braces make the path a glob; Spark requires a non-glob path to be a directory.
        parent_dir, _, name = self._source.path.rpartition("/")
        stream_df = (
            reader.schema(self._schema)
            .options(**pace.limit)
            .parquet(f"{parent_dir}/{{{name}}}")
        )
        return self._prepare(stream_df)

    def _batch(self, batch_df: DataFrame, batch_id: int) -> MicroBatch:
        if self._kind == "files":
            return MicroBatch(batch_id, batch_df)
        versions = {
            int(file_name.removesuffix(".json")) for (file_name,) in batch_df.collect()
        }
        table = Table(self._source.folder)
        added_parts, removed_parts = table.exchanged_parts(versions)
        removed_df = self._prepare(table.scan(removed_parts)) if removed_parts else None
        return MicroBatch(batch_id, self._prepare(table.scan(added_parts)), removed_df)
