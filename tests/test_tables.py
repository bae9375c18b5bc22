"""Tests for versioned table storage and the warehouse."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, raise_error

from lodgelens.plans.base_tables import compact_table, expired_folders
from lodgelens.sources.locations import Journal, Location, WriteConflict
from lodgelens.sources.tables import PartitionFlag, read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage, temporary_stages
from tests.support import commit_path, frame, stopped_before, tuples


@pytest.fixture
def warehouse(spark, given, out):
    return Warehouse(spark, given(hotel_photos=[{"hotel_id": "standing"}]), out)


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value int", *pairs)


def test_table_can_be_overwritten_by_query_on_itself(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows(("a", 1)))
    write_result = table.replace(
        table.read().withColumn("value", col("value") + 1), top=F.max("value")
    )
    assert (write_result.rows, write_result.figures) == (1, {"top": 2})
    assert tuples(warehouse.read("t")) == [("a", 2)]


def test_failed_or_interrupted_write_preserves_existing_rows(warehouse, rows):
    warehouse.table("t").replace(rows(("a", 1)))
    with pytest.raises(Exception, match="no good"):
        warehouse.table("t").replace(
            warehouse.read("t").filter(raise_error("no good").isNull())
        )
    with stopped_before(commit_path("t", 2)):
        warehouse.table("t").append(rows(("b", 2)))
    assert tuples(warehouse.read("t")) == [("a", 1)]


def test_second_concurrent_writer_raises_write_conflict(warehouse, rows):
    first = warehouse.table("t")
    second = warehouse.table("t")
    first.replace(rows(("a", 1)))
    with pytest.raises(WriteConflict):
        second.replace(rows(("b", 2)))
    assert tuples(warehouse.read("t")) == [("a", 1)]


def test_trace_columns_are_returned_but_excluded_from_table(warehouse, rows):
    write_result = warehouse.table("t").replace(rows(("a", 1)), trace=["value"])
    assert (write_result.frame.columns, warehouse.read("t").columns) == (
        ["key", "value"],
        ["key"],
    )


def test_append_copies_existing_source_rows_and_skips_empty_input(spark, warehouse):
    photos = warehouse.table("hotel_photos")
    photos.append(photos.read().limit(0))
    assert photos.version == 0
    photos.append(photos.read().withColumn("hotel_id", lit("new")), notes={"batch": 4})
    assert tuples(warehouse.read("hotel_photos").select("hotel_id")) == [
        ("new",),
        ("standing",),
    ]
    assert warehouse.table("hotel_photos").has_noted({"batch": 4})
    assert read_table(spark, warehouse.data_dir, "hotel_photos").count() == 1


def test_overwrites_only_affected_partitions_and_refreshes_catalog(
    spark, warehouse, rows
):
    warehouse.create_namespace()
    table = warehouse.own_table("t", range_key="key")
    table.replace(rows((None, 1), ("10000001", 1), ("10000002", 1), ("20000001", 1)))
    original_partitions = set(table.parts())
    affected = table.touched_by(rows(("19999999", 0), ("30000000", 0)))
    assert tuples(affected.rows) == [("10000001", 1), ("10000002", 1)]
    assert tuples(affected.others) == [(None, 1), ("20000001", 1)]

    table.replace(rows(("10000002", 2), ("30000000", 2)), affected)
    expected = [(None, 1), ("10000002", 2), ("20000001", 1), ("30000000", 2)]
    assert (
        tuples(spark.table(f"{warehouse.namespace}.t"))
        == tuples(table.read())
        == expected
    )
    assert len(original_partitions & set(table.parts())) == 2


def test_expires_only_folders_unreferenced_by_retained_versions(
    spark, warehouse, rows, out
):
    def open_table():
        return warehouse.own_table("t", range_key="key")

    open_table().replace(rows(("10000000", 0), ("20000000", 0)))
    with stopped_before(commit_path("t", 2)):
        open_table().append(rows(("10000000", -1)))
    for value in (1, 2):
        updates = rows(("10000000", value))
        open_table().replace(updates, open_table().touched_by(updates))

    def read_expired_rows(keep_versions):
        paths = expired_folders(
            spark, out, table="t", keep_versions=keep_versions
        ).collect()
        return tuples(
            spark.read.schema(rows().schema).parquet(*(path for (path,) in paths))
        )

    assert read_expired_rows(3) == []
    assert read_expired_rows(2) == [("10000000", 0)]
    assert expired_folders(spark, out, table="t", keep_versions=1).count() == 3


def test_flagged_partition_is_overwritten_and_expires_independently(
    spark, warehouse, rows, out
):
    warehouse.create_namespace()
    table = warehouse.own_table("t", range_key="key")
    unchanged = [(None, None), (None, 1), ("10000001", 1), ("10000001", 1)]
    null_flag = PartitionFlag("blank", isnull("value"))
    write_result = table.replace(
        rows(*unchanged, ("10000002", None)), split_by=null_flag
    )
    assert (
        tuples(write_result.frame)
        == tuples(table.read())
        == [*unchanged, ("10000002", None)]
    )

    updates = rows(("10000002", 2))
    assert table.touched_by(updates).rows.count() == 3
    table.replace(updates, table.touched_by(updates, null_flag))
    assert tuples(spark.table(f"{warehouse.namespace}.t")) == [
        *unchanged,
        ("10000002", 2),
    ]
    ((expired_path,),) = expired_folders(
        spark, out, table="t", keep_versions=1
    ).collect()
    assert tuples(spark.read.parquet(expired_path)) == [("10000002", None)]


def test_temporary_stages_removes_only_stages_created_in_its_scope(rows):
    def get_stage_dir(write_result):
        return Path(write_result.frame.inputFiles()[0].removeprefix("file:")).parent

    retained_dir = get_stage_dir(stage(rows(("a", 1))))
    with temporary_stages():
        temp_dir = get_stage_dir(stage(rows(("b", 2))))
        assert temp_dir.exists()
    assert retained_dir.exists() and not temp_dir.exists()


def test_catalog_reflects_data_and_schema_changes(spark, warehouse, rows):
    warehouse.create_namespace()
    table = warehouse.table("t")
    name = f"{warehouse.namespace}.t"
    table.create(rows().schema)
    warehouse.create_view("v", f"SELECT * FROM {warehouse.namespace}.t")
    assert tuples(spark.table(name)) == []
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    assert tuples(spark.table(f"{warehouse.namespace}.v")) == [("a", 1), ("b", 2)]
    table.replace(table.read().select("value"))
    assert tuples(spark.table(name)) == [(1,), (2,)]


def test_does_not_overwrite_catalog_table_it_does_not_own(spark, warehouse, rows):
    warehouse.create_namespace()
    rows(("theirs", 1)).write.saveAsTable(f"{warehouse.namespace}.t")
    with pytest.raises(RuntimeError, match="doesn't belong"):
        warehouse.table("t").replace(rows(("ours", 2)).select("key"))
    assert tuples(spark.table(f"{warehouse.namespace}.t")) == [("theirs", 1)]


def test_namespace_stays_bound_to_original_location(spark, tmp_path, rows):
    first, second = (
        Warehouse(spark, str(tmp_path), str(tmp_path / parent / "two of a name"))
        for parent in ("100% ours", "theirs")
    )
    first.create_namespace()
    first.table("t").replace(rows(("first", 1)))
    second.table("t").replace(rows(("second", 2)))
    assert tuples(spark.table(f"{first.namespace}.t")) == [("first", 1)]
    with pytest.raises(RuntimeError, match="belongs to another folder"):
        second.create_namespace()


def test_compaction_merges_appends_into_one_folder(spark, warehouse, rows, out):
    for key in "ab":
        warehouse.table("t").append(rows((key, 1)))
    assert tuples(compact_table(spark, out, table="t")) == [("a", 1), ("b", 1)]
    assert len(warehouse.table("t").parts()) == 1


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.read("absent")


def test_journal_returns_latest_entry(spark, out):
    for number in range(1, 12):
        Journal(Location(spark, out)).add({"number": number})
        assert Journal(Location(spark, out)).last == {"number": number}
