"""Language-agnostic sentiment scoring with unigram and bigram weights learned from star ratings.

A term's weight is its log odds of appearing in a positive review, shrunk by a margin of error so
that rare terms such as names get no weight. Training is a single count aggregation over the texts,
and the model is a human-readable table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    signum,
    size,
    sqrt,
    tanh,
)

from lodgelens.functions.text import word_bigrams, words_of_any_script
from lodgelens.operators.dictionary import Dictionary
from lodgelens.staging import stage

# Smoothing prior: each term gets this many pseudo-reviews at the base rate.
_PRIOR_REVIEWS = 10
_MARGIN_IN_STANDARD_ERRORS = 1.5


def _with_terms(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("_words", words_of_any_script("text"))
    return tokenized.withColumn("_terms", array_union("_words", word_bigrams("_words")))


def learn_term_weights(examples: DataFrame, is_positive: Column) -> DataFrame:
    """Learn a ``weight`` for each term whose log odds exceed the margin of error in magnitude."""
    labeled_terms = _with_terms(examples).select(
        is_positive.alias("positive"), explode("_terms").alias("term")
    )
    counts = stage(
        labeled_terms.groupBy("term").agg(
            count("*").alias("review_count"), count_if("positive").alias("positives")
        ),
        base_rate=(F.sum("positives") + 1) / (F.sum("review_count") + 2),
    )
    base_rate = counts.figures["base_rate"] or 0.5
    positives = col("positives") + _PRIOR_REVIEWS * base_rate
    negatives = col("review_count") + _PRIOR_REVIEWS - positives
    log_odds = log(positives / base_rate) - log(negatives / (1 - base_rate))
    magnitude = (
        F.abs(log_odds)
        - sqrt(1 / positives + 1 / negatives) * _MARGIN_IN_STANDARD_ERRORS
    )
    weight = (signum(log_odds) * magnitude).alias("weight")
    return counts.frame.filter(magnitude > 0).select("term", "review_count", weight)


def with_learned_score(
    df: DataFrame, weights: DataFrame, into: str = "score"
) -> DataFrame:
    """Score ``text`` by the sum of its term weights, normalized for text length."""
    dictionary = Dictionary(weights, col("term"), col("weight"))
    total = aggregate("_weights", lit(0.0), lambda acc, w: coalesce(acc + w, acc))
    score = tanh(total / sqrt(size("_terms") + 1))
    with_weights = dictionary.look_up(_with_terms(df), "_terms", "_weights")
    return with_weights.select(*df.columns, score.alias(into))
