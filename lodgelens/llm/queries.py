"""Queries that run each operator, with production settings, on the full tables in a directory.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Spans and token ids
are summarized as counts and digests, so that two runs are easy to compare.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    sha2,
    size,
    transform,
)

from lodgelens.llm import personal_data, secret_scan
from lodgelens.llm.corpus import DOCUMENT_KEY, held_out, join_decisions, read_corpus
from lodgelens.llm.decontamination import find_leaks
from lodgelens.llm.language import fit_language_model
from lodgelens.llm.line_dedup import compute_line_removals
from lodgelens.llm.near_duplicates import cluster_near_duplicates
from lodgelens.llm.packing import pack_documents
from lodgelens.llm.quality import fit_quality_model
from lodgelens.llm.shards import write_shards
from lodgelens.llm.tasks import apply_array_udf
from lodgelens.llm.tokens import Vocabulary
from lodgelens.llm.vector_search import quantize, top_inner_products
from lodgelens.session import new_scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
GOOD_QUALITY_THRESHOLD = 0.7


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts by kind and a digest of unobfuscated ones."""
    detections = read_corpus(spark, data_dir).select(
        "doc_id", personal_data.personal_data_spans().alias("found")
    )
    direct_spans = F.filter("found", lambda span: ~span.disguised)
    return _build_span_report(
        detections, direct_spans, personal_data.PII_KINDS, "n_disguised"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share; training excludes the held-out fold."""
    documents = read_corpus(spark, data_dir)
    model = fit_language_model(documents.filter(~held_out()))
    return documents.select("doc_id", model.identify().alias("found")).select(
        "doc_id",
        _held_out_flag(),
        col("found.lang").alias("lang_pred"),
        "found.score",
        greatest(size("found.spans") - 1, lit(0)).alias("n_switches"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen lines, and the number removed."""
    removals = compute_line_removals(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return removals.select("row.*", size("removed").cast("long").alias("n_removed"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum overlap."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    leaks = find_leaks(documents, read_corpus(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("items"), F.max("overlap").alias("most")
    )
    return join_decisions(documents, leak_stats, "left").select(
        "key.doc_id",
        isnotnull("items").alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        coalesce("most", lit(0.0)).alias("overlap"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 2,048-token sequence and its token id checksum."""
    return packed_pieces(read_corpus(spark, data_dir)).drop("ids")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Pack the documents, write them as shuffled shards, and return the sequence index.

    ``output_dir`` must not exist yet; it defaults to a new path in the shared scratch directory.
    """
    vocabulary = Vocabulary.load(TOKENIZER_FILE, END_ID)
    pieces = pack_documents(read_corpus(spark, data_dir), vocabulary)
    return write_shards(
        pieces, output_dir or new_scratch_path(spark, "shards"), vocabulary.dtype, key
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts by kind and a digest of pattern matches."""
    detections = read_corpus(spark, data_dir).select(
        "doc_id", secret_scan.secret_spans().alias("found")
    )
    pattern_spans = F.filter(
        "found", lambda span: span.kind.isin(*secret_scan.PATTERN_KINDS)
    )
    return _build_span_report(
        detections, pattern_spans, secret_scan.PATTERN_KINDS, "n_entropy"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from 0 to 1 and count bad lines; training excludes the held-out fold."""
    documents = read_corpus(spark, data_dir)
    model = fit_quality_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return documents.select("doc_id", model.assess().alias("found")).select(
        "doc_id",
        _held_out_flag(),
        "found.score",
        (col("found.score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("found.lines").alias("n_lines"),
        size(F.filter("found.lines", lambda line: line.good < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id (the smallest member id) and link count."""
    return cluster_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for embeddings whose id is divisible by 50.

    Components are first scaled by 256 and floored, which makes the scores exact integers.
    """
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack with the production tokenizer and add a CRC-32 of each piece's token ids as uint32."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, END_ID)
    dtype = vocabulary.dtype

    def compute_checksums(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids, dtype).astype("<u4") for ids in pieces.to_pylist()
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    ids_crc32 = apply_array_udf(compute_checksums, "long", col("ids")).alias(
        "ids_crc32"
    )
    return pack_documents(documents, vocabulary).select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _held_out_flag() -> Column:
    """Flag held-out documents. A null id is in no fold, so is neither trained on nor held out."""
    return coalesce(held_out(), lit(False)).alias("held_out")


def _build_span_report(
    detections: DataFrame,
    base_spans: Column,
    kinds: Sequence[str],
    extra_count_col: str,
) -> DataFrame:
    """Count and hash ``base_spans``, list all spans, and count the rest as ``extra_count_col``."""

    def serialize_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("found").alias("spans"),
        (size("found") - size("base")).cast("long").alias(extra_count_col),
    )
