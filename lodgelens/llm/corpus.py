"""Helpers for reading corpus tables and joining per-document decisions back by document key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

# Ids may be null or duplicated, so documents use a composite key of id and text hash. Rows with
# the same key are duplicate deliveries of the same document.
DOCUMENT_KEY = ("doc_id", "text_hash")

_HASH_RANGE = 2**40


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and a non-null ``text`` to avoid column name collisions."""
    return documents.select(*key_columns(), sanitize_text().alias("text"))


def corpus_sort_key(*tiebreak_cols: str) -> Column:
    """Build a sort key that orders by id (nulls last), then text hash, then ``tiebreak_cols``."""
    return struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, *tiebreak_cols)


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents, each nested in a ``row`` struct, to at most one decision per key."""
    rows = documents.select(
        struct("*").alias("row"), struct(*key_columns()).alias("key")
    )
    return rows.join(
        decisions,
        [col("key")[name].eqNullSafe(col(name)) for name in DOCUMENT_KEY],
        how,
    )


def held_out() -> Column:
    """Check whether a document is in the 25% held-out test split; null if its id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def is_sampled(fraction: Column | float, *key_cols: str) -> Column:
    """Deterministically sample about ``fraction`` of rows by hash, regardless of partitioning."""
    return pmod(xxhash64(*key_cols), lit(_HASH_RANGE)) < fraction * _HASH_RANGE
