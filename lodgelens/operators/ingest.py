"""Parse raw spreadsheet rows, where every cell is a string, into the typed table schemas."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from lodgelens import schemas
from lodgelens.functions.cells import as_date, as_double, as_id, as_integer
from lodgelens.operators.ranking import greatest_per_key

# Maps each source column to its target column name and parser.
ColumnMap = dict[str, tuple[str, Callable[[str], Column]]]

HOTEL_COLUMNS: ColumnMap = {
    "locationid": ("hotel_id", as_id),
    "name": ("name", col),
    "parentgeo": ("parent_geo", col),
    "parentgeoid": ("parent_geo_id", as_id),
    "latitude": ("latitude", as_double),
    "longitude": ("longitude", as_double),
}

REVIEW_COLUMNS: ColumnMap = {
    "id": ("review_id", as_id),
    "locationid": ("hotel_id", as_id),
    "userid": ("user_id", as_id),
    "username": ("username", col),
    "language": ("language", col),
    "rating": ("rating", as_integer),
    "additionalratings": ("additional_ratings", col),
    "createddate": ("created_date", as_date),
    "helpfulvotes": ("helpful_votes", as_integer),
    "title": ("title", col),
    "text": ("text", col),
    "staydate": ("stay_date", as_date),
    "triptype": ("trip_type", col),
}

SOURCE_DATE_COLUMNS = ("createddate", "staydate")
HOTEL_SOURCE = "excel"


def _apply_column_map(
    raw_df: DataFrame,
    columns: ColumnMap,
    table: StructType,
    trace: Sequence[str] = (),
    **audit_values: object,
) -> DataFrame:
    parsed_cols = [
        parser(header).alias(name) for header, (name, parser) in columns.items()
    ]
    audit_cols = [lit(value).alias(name) for name, value in audit_values.items()]
    parsed = schemas.add_missing_columns(
        raw_df.select("row_no", *trace, *parsed_cols, *audit_cols), table
    )
    return parsed.select("row_no", *trace, *table.names)


def parse_hotels(raw_df: DataFrame, run_at: datetime) -> DataFrame:
    """Parse each raw row into the hotels schema, with ``row_no`` as the first column."""
    audit_values = {
        "source": HOTEL_SOURCE,
        "created_at": run_at,
        "last_updated": run_at,
    }
    return _apply_column_map(raw_df, HOTEL_COLUMNS, schemas.HOTELS, **audit_values)


def parse_reviews(
    raw_df: DataFrame,
    run_at: datetime,
    date_formats: Sequence[str] = (),
    trace: Sequence[str] = (),
) -> DataFrame:
    """Parse each raw row into the reviews schema, with ``row_no`` and ``trace`` columns first."""
    parse_date = partial(as_date, formats=date_formats)
    date_columns = {
        header: (REVIEW_COLUMNS[header][0], parse_date)
        for header in SOURCE_DATE_COLUMNS
    }
    return _apply_column_map(
        raw_df,
        REVIEW_COLUMNS | date_columns,
        schemas.REVIEWS,
        trace,
        ingested_at=run_at,
    )


def deduplicate_keep_last(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the highest ``row_no`` per key. Rows with a null key are dropped."""
    return greatest_per_key(df.filter(isnotnull(key)), [key], by=["row_no"])
