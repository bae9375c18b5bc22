"""Run vectorized code in Spark's Python workers on size-bounded batches of text."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, java_method, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lodgelens
from lodgelens.llm.arrays import pack_binary, unpack_binary
from lodgelens.llm.corpus import sanitize_text
from lodgelens.session import new_scratch_path
from lodgelens.sources.locations import Location

# Vectorized code uses tens of bytes per character, so Spark's batches are sliced further.
SLICE_BYTES = 2**20
# The JVM and the worker each hold several copies of a batch, and retain that memory afterwards.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES
_ELEMENTS_PER_SUM = 2**14

_shipped_app_ids: set[str] = set()
# Maps each ``map_batches`` result to its source DataFrame and the function that produces it.
_origins: WeakKeyDictionary[DataFrame, tuple[DataFrame, Callable]] = WeakKeyDictionary()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers, and cap the Arrow batch size unless it is already set."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_executor_heap(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors to release unused heap from earlier jobs.

    Python workers share an executor's memory with its JVM, which stays at its peak heap size until
    a full GC. One task per core requests a GC, so a busy executor may be skipped.
    """
    num_cores = spark.sparkContext.defaultParallelism
    gc_call = java_method(lit("java.lang.System"), lit("gc"))
    spark.range(0, num_cores, numPartitions=num_cores).select(gc_call).collect()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it needn't be installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package = Path(lodgelens.__file__).parent
    if (
        package.is_dir()
    ):  # Otherwise it is in an archive that spark-submit has already distributed.
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        target = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
        target.create(content.getvalue())
        context.addPyFile(target.uri)
    _shipped_app_ids.add(context.applicationId)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    columns: str,
    most_tasks: int | None = None,
) -> DataFrame:
    """Run ``compute`` on each partition, casting its dicts of arrays to the ``columns`` schema.

    Directly chained calls are fused to run in one Python worker. Otherwise Spark would start one
    worker per step and keep them all, with their memory, for as long as later jobs use any of them.
    """
    prepare_workers(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(columns))
    source, upstream_fn = _origins.get(rows, (rows, iter))
    if most_tasks:
        source = source.coalesce(most_tasks)

    def compute_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(result, schema)
            for result in compute(upstream_fn(batches))
        )
        _release_freed_memory()

    mapped = source.mapInArrow(compute_and_cast, columns)
    _origins[mapped] = source, compute_and_cast
    return mapped


def _release_freed_memory() -> None:
    """Return unused allocator memory to the OS, since idle workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sum_over_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    most_tasks: int | None = None,
) -> np.ndarray:
    """Sum the equal-sized arrays from ``compute`` element-wise in a shuffle; the result is flat."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partial_sum = compute(batches).astype(np.float32).ravel()
        chunk_starts = np.arange(0, len(partial_sum), _ELEMENTS_PER_SUM)
        yield {
            "first": chunk_starts,
            "sums": pack_binary(partial_sum, np.append(chunk_starts, len(partial_sum))),
        }

    def merge_partial_sums(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(s.as_buffer(), np.float32) for b in batches for s in b["sums"]
        )
        total = sum(partial_sum.astype(float) for partial_sum in partial_sums)
        yield pa.record_batch({"first": [key[0].as_py()], "sums": [total.tobytes()]})

    columns = "first long, sums binary"
    totals = (
        map_batches(rows, compute_partial_sums, columns, most_tasks)
        .groupBy("first")
        .applyInArrow(merge_partial_sums, columns)
    )
    return unpack_binary(
        totals.toArrow().sort_by("first")["sums"].combine_chunks(), np.float64
    )[0]


def apply_array_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str, values: Column
) -> Column:
    """Apply ``compute`` to ``values`` as a vectorized Arrow UDF that returns ``return_type``."""
    prepare_workers(SparkSession.active())

    def apply(array: pa.Array) -> pa.Array:
        return compute(array)

    return arrow_udf(apply, return_type)(values)


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``apply_array_udf``, but on small batches of whole texts. Nulls are passed as empty."""

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                compute(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, slice_bytes)
            ]
        )
        _release_freed_memory()
        return results

    return apply_array_udf(compute_in_slices, return_type, sanitize_text(text))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into at most ``slice_bytes`` of ``text`` plus one row."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch["text"], slice_bytes)
    )


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))
