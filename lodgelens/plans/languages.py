"""Train a language detector on reviews with a declared language and apply it to the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, length, lit

from lodgelens.functions import language
from lodgelens.functions.measures import safe_divide
from lodgelens.functions.text import has_letter
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.language_detection import LanguageDetector, count_ngrams
from lodgelens.operators.origins import with_country_label
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.sentiment.routing import ReviewScorer, is_scorable
from lodgelens.sources.models import load_detector, save_detector
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

DEFAULT_TEST_FROM = date(2025, 1, 1)

# Shorter texts carry too little signal to evaluate the detector reliably.
_MIN_TEST_TEXT_LENGTH = 40


def _load_or_train_detector(
    warehouse: Warehouse, train_df: DataFrame, retrain: bool
) -> LanguageDetector:
    if retrain:
        save_detector(warehouse, LanguageDetector.fit(train_df))
    return load_detector(warehouse)


def language_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``language_profiles``: character n-gram frequencies (n = 1 to 3) per language.

    A '_' in an n-gram marks a word boundary.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = count_ngrams(warehouse.read("hotel_reviews"))
    with_length = counts.select(
        "lang_code", "gram", length("gram").alias("gram_length"), "occurrences"
    )
    ngrams = stage(with_length).frame
    totals = ngrams.groupBy("lang_code", "gram_length").agg(
        F.sum("occurrences").alias("total")
    )
    profiles = lookup_join(ngrams, totals, ["lang_code", "gram_length"], "inner")
    shares = profiles.select(
        *ngrams.columns, safe_divide("occurrences", "total").alias("share")
    )
    return warehouse.table("language_profiles").replace(shares).frame


def language_detect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = DEFAULT_TEST_FROM,
    retrain: bool = True,
) -> DataFrame:
    """Train a language detector and write each review's language to ``detected_languages``.

    Trains on reviews created before ``test_from`` and reports per-language accuracy on the later
    ones. If ``retrain`` is False, the saved detector is used.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = warehouse.read("hotel_reviews").select(
        "review_id", "language", "created_date", "text"
    )
    is_held_out = col("created_date") >= test_from
    detector = _load_or_train_detector(warehouse, reviews.filter(~is_held_out), retrain)
    predictions = (
        warehouse.table("detected_languages")
        .replace(detector.detect(repartition_small_scan(reviews)))
        .frame
    )

    code = language.two_letter_code("language")
    is_test_row = (
        is_held_out
        & code.isin(detector.codes)
        & (length("text") >= _MIN_TEST_TEXT_LENGTH)
    )
    accuracy = avg((col("detected_language") == code).cast("int"))
    # Safe to collect: one row per two-letter language code.
    results = sorted(
        predictions.filter(is_test_row)
        .groupBy(code)
        .agg(F.count("*"), accuracy)
        .collect()
    )
    by_language = {
        lang: {"test_rows": count, "accuracy": score} for lang, count, score in results
    }
    warehouse.report("language_detect", by_language=by_language)
    return predictions


def score_reviews_detected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Score reviews whose declared language maps to no scorer, routing by detected language.

    Does not modify the reviews table. If ``retrain`` is False, the saved detector is used.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = warehouse.read("hotel_reviews")
    detector = _load_or_train_detector(warehouse, reviews, retrain)
    unrouted = reviews.filter(
        is_scorable() & language.declared_route("language").isNull()
    )
    texts = repartition_small_scan(
        unrouted.select("review_id", "language", "text", "sentiment_score")
    )
    scorer = ReviewScorer(warehouse.read("english_lexicon"), detector=detector)
    return scorer.rescore(texts).select("review_id", "text", "route", "sentiment_score")


def infer_missing_origins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Infer the traveller's origin from the text, for reviews without a usable language code.

    Writes the result to ``inferred_origins`` and returns it. Also writes separate declared and
    inferred counts per hotel and origin to ``hotel_country_stats_inferred``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = warehouse.read("hotel_reviews").select(
        "review_id", "hotel_id", "language", "text"
    )
    detector = _load_or_train_detector(warehouse, reviews, retrain)
    undeclared = reviews.filter(
        language.usable_code("language").isNull() & has_letter("text")
    )
    labelled = detector.detect(repartition_small_scan(undeclared)).select(
        *reviews.columns,
        language.country_label("detected_language").alias("country_label"),
    )
    inferred = warehouse.table("inferred_origins").replace(labelled).frame

    counts = (
        with_country_label(reviews)
        .withColumn("declared", lit(True))
        .unionByName(inferred.withColumn("declared", lit(False)))
        .groupBy("hotel_id", "country_label")
        .agg(
            count_if("declared").alias("declared_count"),
            count_if(~col("declared")).alias("inferred_count"),
        )
    )
    warehouse.table("hotel_country_stats_inferred").replace(counts)
    return inferred
