"""Read-only plans that run individual sentiment scorers and evaluate their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from lodgelens.functions.labels import (
    is_negative,
    is_positive,
    is_rated_high,
    is_rated_low,
)
from lodgelens.functions.language import language_group, primary_code
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.sentiment.english import (
    english_dictionary,
    with_compound_score,
)
from lodgelens.operators.sentiment.english_extended import (
    extended_dictionary,
    with_extended_score,
)
from lodgelens.operators.sentiment.routing import ReviewScorer, is_scorable
from lodgelens.operators.sentiment.vietnamese import (
    with_lexicon_score,
    with_phrase_score,
)
from lodgelens.sources.tables import read_table


def vi_lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review, regardless of language, with the built-in Vietnamese lexicon."""
    texts = repartition_small_scan(
        read_table(spark, data_dir, "hotel_reviews").select("review_id", "text")
    )
    return with_lexicon_score(texts, "text").select("review_id", "score")


def en_compound_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review, regardless of language, with the rule-based English scorer."""
    texts = repartition_small_scan(
        read_table(spark, data_dir, "hotel_reviews").select("review_id", "text")
    )
    dictionary = english_dictionary(read_table(spark, data_dir, "english_lexicon"))
    return with_compound_score(texts, col("text"), dictionary).select(
        "review_id", "score"
    )


def en_compound_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score English reviews with the full rule set, including ``stored_score`` for comparison.

    Extends ``en_compound_score`` to handle emoticons, emoji, idioms and negations such as
    'no', 'least', 'never so' and 'without doubt'.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    english_reviews = reviews.filter(
        isnotnull("text") & (language_group("language") == "en")
    )
    stored_score = col("sentiment_score").alias("stored_score")
    texts = repartition_small_scan(
        english_reviews.select("review_id", "hotel_id", stored_score, "text")
    )
    dictionary = extended_dictionary(read_table(spark, data_dir, "english_lexicon"))
    return with_extended_score(texts, col("text"), dictionary).drop("text")


def phrase_lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score Vietnamese reviews with the ``phrase_lexicon`` table, matching whole words.

    A longer phrase overrides the words it contains, so 'không tốt' can score as negative.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    vietnamese_reviews = reviews.filter(
        isnotnull("text") & (language_group("language") == "vi")
    )
    texts = repartition_small_scan(
        vietnamese_reviews.select("review_id", "hotel_id", "text")
    )
    lexicon = read_table(spark, data_dir, "phrase_lexicon")
    return with_phrase_score(texts, "text", lexicon).drop("text")


def scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ``score_reviews`` scoring against star ratings, by language and scorer.

    Among reviews with a clearly high or low rating, counts those whose sentiment label agrees with
    the rating, those whose label contradicts it, and those that score 0. Many zero scores indicate
    that a language needs its own lexicon or the trained model.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    eval_reviews = reviews.filter(is_scorable() & (is_rated_high() | is_rated_low()))
    texts = repartition_small_scan(
        eval_reviews.select(
            "review_id", "language", "rating", "text", "sentiment_score"
        )
    )
    agrees = when(is_rated_high(), is_positive()).otherwise(is_negative())
    contradicts = when(is_rated_high(), is_negative()).otherwise(is_positive())
    return (
        ReviewScorer(read_table(spark, data_dir, "english_lexicon"))
        .rescore(texts)
        .groupBy(primary_code("language").alias("lang_code"), "route")
        .agg(
            count("*").alias("review_count"),
            count_if(agrees).alias("agreeing"),
            count_if(contradicts).alias("contradicting"),
            count_if(col("sentiment_score") == 0).alias("scoring_zero"),
        )
        .withColumn("accuracy", col("agreeing") / col("review_count"))
    )
