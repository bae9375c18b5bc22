"""Readers for input sheets. Header matching ignores case, surrounding whitespace and order."""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    size,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from lodgelens import schemas
from lodgelens.operators.joins import broadcast_if_small
from lodgelens.operators.ranking import with_running_weight
from lodgelens.sources.changes import compute_files_digest
from lodgelens.sources.locations import Location
from lodgelens.staging import stage

SOURCE_COLUMNS = ("source_file", "source_row")

# RFC 4180: quotes are doubled, backslashes are literal, and fields may span lines.
_CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
}
_REQUIRED_HEADER_COLUMN = "locationid"
_HEADER_PADDING_PATTERN = r"(?<![^,\"])[ \t\uFEFF]+|[ \t]+(?![^,\"\r])"
_ROW_NUMBERS_PER_FILE = 10**10


def _normalize_column_name(header: str) -> str:
    return header.strip().lower()


def _conform_to_schema(sheet: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Normalize column names, validate against the schema and drop undeclared columns."""
    renamed = sheet.toDF(*map(_normalize_column_name, sheet.columns))
    schemas.validate_schema(renamed.schema, schema, source)
    return renamed.select(schema.names)


def _locate_sheet(spark: SparkSession, data_dir: str, name: str) -> Location:
    for extension in ("parquet", "csv"):
        if (location := Location(spark, data_dir) / f"{name}.{extension}").exists():
            return location
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_sheet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the sheet ``raw_hotels`` or ``raw_reviews`` from ``NAME.parquet`` or ``NAME.csv``."""
    path = _locate_sheet(spark, data_dir, name).path
    schema = schemas.DECLARED_SCHEMAS[name]
    if path.endswith(".csv"):
        return read_csv_sheet(spark, path, schema)
    return read_parquet_sheet(spark, [path], schema)


def compute_delivery_id(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the sheet's current files that changes with each delivery."""
    return f"{compute_files_digest(_locate_sheet(spark, data_dir, name)) % 2**64:016x}"


def source_file_path() -> Column:
    """Return each row's source path as ``file``, with glob characters escaped."""
    path = _decode_uri("_metadata.file_path")
    return regexp_replace(path, r"[\]\[{}*?\\]", r"\\$0").alias("file")


def _decode_uri(uri: str) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_parquet_sheet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files or directories, coalescing columns that share a normalized name."""
    merged = spark.read.parquet(*paths, mergeSchema=True)
    variants: dict[str, list[Column]] = {}
    for index, header in enumerate(merged.columns):
        variants.setdefault(_normalize_column_name(header), []).append(col(f"_{index}"))

    def coalesce_variants(name: str, columns: list[Column]) -> Column:
        if len(columns) == 1:
            return columns[0]
        is_ambiguous = size(array_compact(array(*columns))) > 1
        duplicate_error = raise_error(f"{paths[0]}: {name} is repeated")
        return when(is_ambiguous, duplicate_error).otherwise(coalesce(*columns))

    indexed = merged.toDF(*(f"_{index}" for index in range(len(merged.columns))))
    sheet = indexed.select(
        [coalesce_variants(*item).alias(item[0]) for item in variants.items()]
    )
    return _conform_to_schema(sheet, schema, paths[0])


def read_csv_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or a directory of files, each with its own header. Empty fields become null.

    If no file has ``row_no``, rows are numbered by file name and position within the file.
    Multiline CSV files aren't splittable, so large inputs should be delivered as multiple files.
    """
    files = _read_file_headers(spark, path)
    sheets = _read_sheets_by_layout(files, path, schema)
    if not any(
        "row_no" in map(_normalize_column_name, sheet.columns)
        for sheet in sheets.values()
    ):
        offsets = with_running_weight(files, [], ["file"], lit(_ROW_NUMBERS_PER_FILE))
        sheets = {
            file: _with_row_numbers(sheet, offsets) for file, sheet in sheets.items()
        }
    conformed = (
        _conform_to_schema(sheet, schema, file) for file, sheet in sheets.items()
    )
    return reduce(DataFrame.unionByName, conformed)


def read_csv_sheet_with_lineage(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_csv_sheet``, but with each row's ``source_file`` and ``source_row``.

    ``row_no`` is assigned consecutively from 1 by file name and position, ignoring any row numbers
    in the input. The files are parsed once, and numbering doesn't shuffle the row data.
    """
    data_schema = StructType([field for field in schema if field.name != "row_no"])
    lineage = {
        "source_file": _decode_uri("_metadata.file_name"),
        "_file": source_file_path(),
        "_read": monotonically_increasing_id(),
    }
    full_schema = StructType.fromDDL(
        f"{data_schema.toDDL()}, source_file string, _file string, _read long"
    )
    # Stage the headers: reading them scans the files, and they are used twice for mixed layouts.
    headers = stage(_read_file_headers(spark, path)).frame
    sheets = _read_sheets_by_layout(headers, path, data_schema)
    conformed = (
        _conform_to_schema(s.withColumns(lineage), full_schema, file)
        for file, s in sheets.items()
    )
    records = stage(reduce(DataFrame.unionByName, conformed)).frame

    # Each file is read in order by a single task, so its records have consecutive ids.
    file_stats = records.groupBy("source_file", "_file").agg(
        F.min("_read").alias("_first"), count("*").alias("records")
    )
    offsets = with_running_weight(
        file_stats, [], ["source_file", "_file"], col("records")
    )
    offset_lookup = broadcast_if_small(
        offsets.select("_file", "_first", "weight_before")
    )
    row_in_file = col("_read") - col("_first") + 1
    row_numbers = {
        "source_row": row_in_file,
        "row_no": col("weight_before") + row_in_file,
    }
    numbered = records.join(offset_lookup, "_file").withColumns(row_numbers)
    return numbered.select(*schema.names, *SOURCE_COLUMNS)


def _read_sheets_by_layout(
    files: DataFrame, path: str, schema: StructType
) -> dict[str, DataFrame]:
    """Return one scan per layout (column order and line ending), keyed by its first file's path."""
    layout = lower(regexp_replace("header", _HEADER_PADDING_PATTERN, ""))
    samples = files.groupBy(layout).agg(F.min(struct("file", "header"))).collect()
    if not samples:
        raise FileNotFoundError(f"{path} holds no CSV file")

    paths = _group_paths_by_layout(files, layout) if len(samples) > 1 else {}
    sheets = {}
    for layout_key, (first_file, header) in samples:
        if not header:
            raise schemas.SchemaError(
                f"{first_file}: no header with {_REQUIRED_HEADER_COLUMN} in line 1"
            )
        reader = _build_csv_reader(files.sparkSession, header, schema)
        sheets[first_file] = reader.csv(paths[layout_key] if paths else [path])
    return sheets


def _group_paths_by_layout(files: DataFrame, layout: Column) -> dict[str, list[str]]:
    """Collect file paths by layout. The result is no larger than Spark's own file listing."""
    paths = {}
    for layout_key, file in files.select(layout, "file").collect():
        paths.setdefault(layout_key, []).append(file)
    return paths


def _with_row_numbers(sheet: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``row_no`` as the file's offset plus the row's position within the file."""
    indexed = sheet.withColumns(
        {"_file": source_file_path(), "_read": monotonically_increasing_id()}
    )
    row_in_file = row_number().over(Window.partitionBy("_file").orderBy("_read"))
    offset_lookup = offsets.select("file", "weight_before").toDF("_file", "_reserved")
    return indexed.join(offset_lookup, "_file").withColumn(
        "row_no", col("_reserved") + row_in_file
    )


def _build_csv_reader(
    spark: SparkSession, header_line: str, schema: StructType
) -> DataFrameReader:
    types = {field.name: field.dataType for field in schema}
    headers = next(csv.reader([header_line.removeprefix("\N{BYTE ORDER MARK}")]))
    fields = [
        StructField(name, types.get(_normalize_column_name(name), schemas.STRING))
        for name in headers
    ]
    # Set the line ending explicitly; with auto-detection, Spark also rewrites it inside values.
    line_ending = "\r\n" if header_line.endswith("\r") else "\n"
    return spark.read.schema(StructType(fields)).options(
        **_CSV_DIALECT, lineSep=line_ending
    )


def _read_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with its first line as ``header``, or '' if that line isn't a header.

    Only the first split of each file is read.
    """
    lines = (
        spark.read.text(path, lineSep="\n")
        .filter(col("_metadata.file_block_start") == 0)
        .select(source_file_path(), "value")
        .withColumn("line", monotonically_increasing_id())
    )
    # Blank out lines that can't be headers to keep free text out of the aggregation.
    candidate = when(col("value").rlike(f"(?i){_REQUIRED_HEADER_COLUMN}"), col("value"))
    return (
        lines.groupBy("file", candidate.otherwise("").alias("header"))
        .agg(F.min("line").alias("line"))
        .groupBy("file")
        .agg(min_by("header", "line").alias("header"))
    )
