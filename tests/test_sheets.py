"""Tests for reading raw CSV and Parquet sheets."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest

from lodgelens import schemas
from lodgelens.plans.loading import load_review_exports, load_reviews
from lodgelens.sources.sheets import read_csv_sheet, read_sheet
from lodgelens.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import make_arrow_table, assert_same_rows, records, tuples


def write_csv(path, table, headers, encoding="utf-8", **dialect):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, **dialect)
        writer.writerow(headers)
        writer.writerows(
            [row.get(h.strip().lower()) for h in headers] for row in records(table)
        )


@pytest.fixture
def sheet():
    rows = generate_edge_case_tables()["raw_reviews"]
    rows += [{"text": "one\ntwo\r\nthree\rfour", "triptype": "x" * 100_000}] * 4
    return make_arrow_table(
        "raw_reviews", [{k: v or None for k, v in row.items()} for row in rows]
    )


def test_csv_values_round_trip_across_layouts(spark, tmp_path, sheet):
    names = sheet.column_names
    layouts = {
        "plain.csv": (names, {"lineterminator": "\n"}),
        "padded & shouted+.csv": (
            [f" {n.upper()}  " for n in names],
            {"lineterminator": "\n"},
        ),
        "reordered [2].csv": (["extra", *reversed(names)], {"quoting": csv.QUOTE_ALL}),
        "from a spreadsheet.csv": (
            names,
            {"encoding": "utf-8-sig", "lineterminator": "\r\n"},
        ),
    }
    for index, (name, (headers, dialect)) in enumerate(layouts.items()):
        subset = sheet.take(list(range(index, len(sheet), len(layouts))))
        write_csv(tmp_path / "raw_reviews.csv" / name, subset, headers, **dialect)
    assert_same_rows(read_sheet(spark, str(tmp_path), "raw_reviews"), sheet)


def test_export_load_matches_sheet_load(spark, tmp_path, given, out, sheet):
    write_csv(
        tmp_path / "exports" / "a.csv", sheet, sheet.column_names, lineterminator="\n"
    )
    expected = load_reviews(spark, given(raw_reviews=records(sheet)))
    assert_same_rows(
        load_review_exports(spark, str(tmp_path / "exports"), out), expected
    )
    assert_same_rows(read_table(spark, out, "hotel_reviews"), expected.drop("row_no"))


def test_truncated_export_fails_load_and_preserves_existing_table(
    spark, tmp_path, out, sheet
):
    export = tmp_path / "exports" / "a.csv"
    write_csv(export, sheet, sheet.column_names, lineterminator="\n")
    loaded = (
        load_review_exports(spark, str(export.parent), out).drop("row_no").toArrow()
    )
    # Simulate a truncated file by appending a row with only two fields.
    export.write_bytes(export.read_bytes() + b"999,12")
    with pytest.raises(Exception, match="MALFORMED"):
        load_review_exports(spark, str(export.parent), out)
    assert_same_rows(read_table(spark, out, "hotel_reviews"), loaded)


@pytest.mark.parametrize(
    "headers, complaint",
    [
        (schemas.REVIEW_SHEET.names[:-1], "triptype is missing"),
        ([*schemas.REVIEW_SHEET.names, " Text"], "text is repeated"),
        (schemas.REVIEW_SHEET.names[1:], "row_no is missing"),
        (["7", "a review, not a header"], "no header with locationid"),
    ],
)
def test_invalid_header_in_one_file_raises_schema_error(
    spark, tmp_path, sheet, headers, complaint
):
    write_csv(tmp_path / "good.csv", sheet, sheet.column_names)
    write_csv(tmp_path / "bad.csv", sheet, headers)
    with pytest.raises(schemas.SchemaError, match=f"bad.csv: {complaint}"):
        read_csv_sheet(spark, str(tmp_path), schemas.REVIEW_SHEET)


def test_assigns_row_numbers_to_single_export(spark, tmp_path):
    hotels = make_arrow_table(
        "raw_hotels", [{"locationid": "9", "name": "two\nlines"}, {"name": "x"}]
    )
    headers = [
        "locationId",
        "name",
        "parentGeo",
        "parentGeoId",
        "latitude",
        "longitude",
    ]
    write_csv(tmp_path / "raw_hotels.csv", hotels, headers)
    assert_same_rows(read_sheet(spark, str(tmp_path), "raw_hotels"), hotels)


def test_parquet_headers_are_trimmed_and_validated(spark, tmp_path):
    hotels = make_arrow_table("raw_hotels", [{"locationid": "1"}])
    path = tmp_path / "raw_hotels.parquet"
    pq.write_table(
        hotels.rename_columns({"locationid": " locationId ", "parentgeo": "parentGeo"}),
        path,
    )
    assert_same_rows(read_sheet(spark, str(tmp_path), "raw_hotels"), hotels)

    pq.write_table(hotels.drop_columns("name").set_column(0, "row_no", [["1"]]), path)
    with pytest.raises(
        schemas.SchemaError, match="row_no is string, not bigint; name is missing"
    ):
        read_sheet(spark, str(tmp_path), "raw_hotels")


def test_parquet_allows_varying_header_whitespace_but_rejects_duplicates(
    spark, tmp_path
):
    hotels = make_arrow_table("raw_hotels", [{"name": "Inn"}])
    folder = tmp_path / "raw_hotels.parquet"
    folder.mkdir()
    pq.write_table(hotels, folder / "a.parquet")
    pq.write_table(hotels.rename_columns({"name": "name "}), folder / "b.parquet")
    assert tuples(read_sheet(spark, str(tmp_path), "raw_hotels")) == tuples(hotels) * 2
    pq.write_table(hotels.append_column("name ", [["Other"]]), folder / "c.parquet")
    with pytest.raises(Exception, match="name is repeated"):
        read_sheet(spark, str(tmp_path), "raw_hotels").collect()


def test_header_whitespace_variants_are_read_without_union(spark, tmp_path):
    for index in range(120):
        hotel = make_arrow_table("raw_hotels", [{"row_no": index, "name": "Inn"}])
        write_csv(
            tmp_path / f"{index}.csv",
            hotel,
            [" " * index + n for n in hotel.column_names],
        )
    sheet = read_csv_sheet(spark, str(tmp_path), schemas.HOTEL_SHEET)
    assert tuples(sheet.select("row_no", "name")) == [
        (index, "Inn") for index in range(120)
    ]
    assert "Union" not in sheet._jdf.queryExecution().optimizedPlan().toString()


def test_missing_row_numbers_are_assigned_by_file_and_position(spark, tmp_path):
    headers = schemas.REVIEW_SHEET.names[1:]
    for name, raw_dates, column_order in [
        ("b [2].csv", ["14/03/2025", "30/02/2025"], headers[::-1]),
        ("a.csv", ["2025-03-04", " 4/3/2025", "4.3.2025"], headers),
    ]:
        rows = make_arrow_table(
            "raw_reviews", [{"createddate": value} for value in raw_dates]
        )
        write_csv(tmp_path / name, rows, column_order)
    loaded = load_review_exports(
        spark, str(tmp_path), date_formats=["d/M/yyyy", "d.M.yyyy"]
    )
    assert tuples(loaded.select("row_no", "created_date")) == [
        *((row_no, date(2025, 3, 4)) for row_no in (1, 2, 3)),
        (10**10 + 1, date(2025, 3, 14)),
        (10**10 + 2, None),
    ]
    assert (
        load_review_exports(spark, str(tmp_path)).dropna(subset="created_date").count()
        == 1
    )
