"""Lenient parsing of spreadsheet cells: invalid values become null instead of failing the load."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    try_to_date,
    when,
    year,
)

from lodgelens.functions.text import trim, trim_to_null

_INTEGER_PATTERN = r"^[+-]?[0-9]+(?=(?:\.0+)?\z)"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = (
    rf"^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?=(?:[ T]{_TIME_PATTERN})?\z)"
)


def _read(cell: Column | str, pattern: str, data_type: str) -> Column:
    # Spark's casts alone are too permissive: they accept 'NaN', '1d' and '2025-03'.
    return regexp_substr(trim(cell), lit(pattern)).try_cast(data_type)


def as_id(cell: Column | str) -> Column:
    """Parse a string id, undoing spreadsheet number formatting: '12.0' becomes '12'."""
    return regexp_replace(trim_to_null(cell), r"^([0-9]+)\.0+\z", "$1")


def as_integer(cell: Column | str) -> Column:
    """Parse a 64-bit integer, also accepting values such as '5.0'."""
    return _read(cell, _INTEGER_PATTERN, "bigint")


def as_double(cell: Column | str) -> Column:
    """Parse a finite double with an optional sign and exponent."""
    number = _read(cell, _DECIMAL_PATTERN, "double")
    return when(F.abs(number) < float("inf"), number)


def as_date(cell: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a yyyy-MM-dd date, discarding a valid trailing time of day.

    Other values fall back to the first matching pattern in ``formats``, such as 'd/M/yyyy'.
    """
    parsed_dates = (try_to_date(trim(cell), pattern) for pattern in formats)
    fallbacks = (when(year(date).between(1, 9999), date) for date in parsed_dates)
    return coalesce(_read(cell, _DATE_PATTERN, "date"), *fallbacks)
