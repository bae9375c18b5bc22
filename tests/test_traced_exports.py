"""Tests for source-file lineage of rows in CSV exports that have no row numbers."""

import csv
from datetime import date
from itertools import product

import pytest

from lodgelens import schemas
from lodgelens.plans.loading import load_traced_exports
from tests.support import count_rows_read, tuples

HEADERS = [name for name in schemas.REVIEW_SHEET.names if name != "row_no"]
LAYOUTS = list(product([HEADERS, HEADERS[::-1]], ["\n", "\r\n"]))


def write_export(path, headers, line_ending, *rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, headers, lineterminator=line_ending)
        writer.writeheader()
        writer.writerows(rows)


def test_records_are_numbered_by_file_name_and_position(spark, tmp_path):
    multiline_row = {"id": "7", "text": "two\r\nlines", "createddate": " 04/03/2025 "}
    bad_date_rows = (
        {"id": "8", "createddate": day}
        for day in ("4/3/2025", "30/02/2025", "04/03/0000")
    )
    write_export(tmp_path / "c.csv", HEADERS, "\n", *bad_date_rows)
    write_export(tmp_path / "b.csv", HEADERS, "\n")
    write_export(tmp_path / "a +1.csv", HEADERS[::-1], "\r\n", multiline_row, {})
    loaded = load_traced_exports(spark, str(tmp_path), date_formats=["dd/MM/yyyy"])
    actual = loaded.select(
        "load_no", "source_file", "source_row", "text", "created_date"
    )
    assert tuples(actual) == [
        (1, "a +1.csv", 1, "two\r\nlines", date(2025, 3, 4)),
        (2, "a +1.csv", 2, None, None),
        *(
            (2 + source_row, "c.csv", source_row, None, None)
            for source_row in (1, 2, 3)
        ),
    ]


def test_headers_are_scanned_once_regardless_of_layout_count(spark, tmp_path):
    for file_index, layout in enumerate(LAYOUTS):
        write_export(tmp_path / f"{file_index}.csv", *layout, *[{"id": "1"}] * 250)
    # Expect four passes: header detection, parsing, counting and writing.
    assert (
        count_rows_read(spark, lambda: load_traced_exports(spark, str(tmp_path)))
        < 4_100
    )


def test_preserves_blank_duplicate_and_repeated_header_rows_in_all_layouts(
    spark, tmp_path
):
    rows = [{}, {"id": "1"}, {"id": "1"}, dict(zip(HEADERS, HEADERS))]
    for file_index, layout in enumerate(LAYOUTS * 2):
        write_export(tmp_path / f"{file_index}.csv", *layout, *rows)
    (tmp_path / "empty.csv").touch()
    loaded = load_traced_exports(spark, str(tmp_path))
    assert tuples(
        loaded.select("load_no", "source_file", "source_row", "review_id")
    ) == [
        (4 * file_index + source_row, f"{file_index}.csv", source_row, review_id)
        for file_index in range(8)
        for source_row, review_id in enumerate([None, "1", "1", "id"], 1)
    ]


def test_missing_column_in_one_file_raises_schema_error(spark, tmp_path):
    write_export(tmp_path / "a.csv", HEADERS, "\n", {"id": "1"})
    write_export(tmp_path / "b.csv", HEADERS[:-1], "\n", {"id": "2"})
    with pytest.raises(schemas.SchemaError, match="b.csv"):
        load_traced_exports(spark, str(tmp_path))
