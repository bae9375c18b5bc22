"""Helpers for building small test tables and comparing results with DuckDB on the same files."""

import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens import schemas
from lodgelens.sources.locations import Location

TABLE_SCHEMAS = {**schemas.DECLARED_SCHEMAS, "prior_metrics": schemas.METRICS[:3]}

# Forces small inputs through the execution paths used for large datasets.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


# Defaults for non-nullable columns, so tests only need to specify the relevant ones.
_COLUMN_DEFAULTS = {
    "ingested_at": utc(2025, 1, 1),
    "created_at": utc(2020, 1, 1),
    "last_updated": utc(2020, 1, 1),
    "source": "excel",
    "scored_at": utc(2025, 6, 1),
    "fetched_at": utc(2025, 3, 1),
    "is_fallback": False,
    "query_used": "some hotel",
    "result_rank": 1,
    "requested_at": utc(2025, 10, 1),
    "status_code": 200,
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    filled_rows = [
        {**_COLUMN_DEFAULTS, "row_no": n, "request_id": n, **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def frame(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to each value and return a mapping from input to result."""
    input_df = frame(spark, f"value {data_type}", *((value,) for value in values))
    return dict(input_df.select("value", column_fn("value")).collect())


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before(entry: str) -> Iterator[None]:
    """Inject a failure just before the block writes a metadata file with ``entry`` in its path."""
    original_create_json = Location.create_json

    def fail_or_create(location: Location, content: dict) -> None:
        if entry in location.path:
            raise InterruptedError("stopped by the test")
        original_create_json(location, content)

    with mock.patch.object(Location, "create_json", fail_or_create):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def commit_path(table: str, version: int) -> str:
    return f"/{table}/_versions/{version:08d}"


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    rows = (tuple(record.values()) for record in records(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    unmatched, unexpected = defaultdict(list), []
    for row in tuples(expected):
        unmatched[_mask_floats(row)].append(row)
    for row in tuples(actual):
        candidates = unmatched[_mask_floats(row)]
        match = next((other for other in candidates if _is_close(row, other)), None)
        if match is None:
            unexpected.append(row)
        else:
            candidates.remove(match)
    missing = [row for rows in unmatched.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _is_close(row: tuple, other: tuple) -> bool:
    pairs = ((a, b) for a, b in zip(row, other) if isinstance(a, float))
    return all(math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) for a, b in pairs)
