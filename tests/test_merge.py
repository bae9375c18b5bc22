"""Tests for the key-based merge operators: update, upsert and replace."""

import pytest
from pyspark.sql.functions import lit

from lodgelens.operators.merge import replace_by_key, update_matches, upsert
from lodgelens.staging import stage
from tests.support import frame, count_rows_read, tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value int", *pairs)


def test_update_overwrites_with_null_and_ignores_unmatched_and_null_keys(rows):
    target = rows((None, 1), ("a", 1), ("a", 2), ("b", 1))
    source = rows((None, 9), (None, 8), ("a", None), ("unknown", 9))
    assert tuples(update_matches(target, source, "key")) == [
        (None, 1, False),
        ("a", None, True),
        ("a", None, True),
        ("b", 1, False),
    ]


def test_update_with_only_changes_sets_audit_column_on_changed_rows(rows):
    target = rows(("same", None), ("other", None)).withColumn("stamp", lit("old"))
    source = rows(("same", None), ("other", 1))
    merged = update_matches(
        target, source, "key", stamp={"stamp": lit("new")}, only_changes=True
    )
    assert tuples(merged) == [("other", 1, "new", True), ("same", None, "old", False)]


def test_upsert_is_idempotent_including_null_key(rows):
    source = rows((None, 7), ("a", None), ("new", 3))
    first_result = upsert(rows(("a", 1), ("stale", 1)), source, "key")
    assert tuples(first_result) == [
        (None, 7, "inserted"),
        ("a", None, "updated"),
        ("new", 3, "inserted"),
        ("stale", 1, "kept"),
    ]
    second_result = upsert(first_result.drop("action"), source, "key")
    assert tuples(second_result.drop("action")) == tuples(first_result.drop("action"))


def test_replace_by_key_replaces_all_matching_rows_with_one(rows):
    target = rows((None, 1), ("a", 1), ("a", 2), ("stale", 1), ("stale", 1))
    assert tuples(replace_by_key(target, rows(("a", None), ("new", 3)), "key")) == [
        (None, 1, "kept"),
        ("a", None, "replaced"),
        ("new", 3, "inserted"),
        ("stale", 1, "kept"),
        ("stale", 1, "kept"),
    ]


def test_replace_by_key_scans_staged_keys_once(spark, rows):
    target = stage(rows(("0", 1), ("stale", 1))).frame
    source = stage(rows(*((str(i), 2) for i in range(1_000)))).frame
    # The source is scanned separately for its keys and its full rows.
    assert (
        count_rows_read(spark, lambda: replace_by_key(target, source, "key").collect())
        < 3_100
    )


@pytest.mark.parametrize("merge", [update_matches, upsert, replace_by_key])
def test_rejects_duplicate_source_keys(rows, merge):
    with pytest.raises(Exception, match="more than one row with key a"):
        merge(rows(("a", 1)), rows(("a", 2), ("a", 3)), "key").collect()
