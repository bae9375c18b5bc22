"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
Every result is materialised to shared storage, so losing an executor recomputes at most part of
one stage. Empty tables are supported, and extra columns pass through regardless of their names.
Stages that run Python workers first release unused executor heap to free memory for them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lodgelens.functions.text import has_letter
from lodgelens.llm.corpus import read_corpus
from lodgelens.llm.decontamination import drop_contaminated
from lodgelens.llm.language import fit_language_model
from lodgelens.llm.line_dedup import dedup_lines
from lodgelens.llm.near_duplicates import drop_near_duplicates
from lodgelens.llm.queries import packed_pieces
from lodgelens.llm.tasks import release_executor_heap
from lodgelens.staging import stage

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one known language accounts for at least half of the words.

    Null texts and texts without letters are dropped too. The model is trained on the documents'
    ``lang`` column, which is not modified. If there are no labels, all texts with letters are kept.
    """
    release_executor_heap(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    return docs.filter(model.identify()["score"] >= MIN_LANGUAGE_SHARE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents that end up blank."""
    deduped_docs = dedup_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the smallest id."""
    release_executor_heap(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table in ``sf_dir``."""
    release_executor_heap(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token ids and pack them into 2,048-token sequences."""
    release_executor_heap(spark)
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir)).frame
    return docs
