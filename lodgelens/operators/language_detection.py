"""Language detection using character n-grams (based on Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

from lodgelens.functions.language import two_letter_code
from lodgelens.functions.nulls import all_not_null
from lodgelens.functions.text import ALPHABETIC_LETTER, compose, has_letter, matches
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.staging import stage

FALLBACK_LANGUAGE = "en"

# Overlapping character unigrams, bigrams and trigrams of words padded with '_' on both sides.
# The dot after each lookahead consumes a whole code point, so surrogate pairs are not split.
_NGRAM_PATTERNS = ("([^_])", "(?=(..)).", "(?=(.[^_].)).")
# With at most 26 x 26 codes, this keeps the model under 180 MB; a dozen codes take 3 MB.
_NUM_HASH_BUCKETS = 2**15
_SMOOTHING = 0.01


def _count_words(reviews: DataFrame) -> DataFrame:
    """Count each space-delimited ``word`` per declared ``lang_code``.

    Counting words first means the expensive n-gram extraction runs once per distinct word.
    """
    labelled = reviews.select(two_letter_code("language").alias("lang_code"), "text")
    return (
        repartition_small_scan(labelled.filter(all_not_null("lang_code", "text")))
        .select("lang_code", explode(split("text", " ")).alias("word"))
        .groupBy("lang_code", "word")
        .count()
    )


def _aggregate_ngram_counts(word_counts: DataFrame, ngrams: Column) -> DataFrame:
    exploded = word_counts.select("lang_code", "count", explode(ngrams).alias("gram"))
    return exploded.groupBy("lang_code", "gram").agg(
        F.sum("count").alias("occurrences")
    )


def count_ngrams(reviews: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``gram`` in review text per declared ``lang_code``."""
    padded_word = concat(lit(" "), lower("word"), lit(" "))
    word_counts = _count_words(reviews).withColumn(
        "padded", regexp_replace(padded_word, r"\P{L}+", "_")
    )
    ngrams = concat(*(matches("padded", pattern, 1) for pattern in _NGRAM_PATTERNS))
    return _aggregate_ngram_counts(word_counts, ngrams)


def _disjoint_ngrams(text: Column | str) -> Column:
    """Split words into chunks of up to three letters, and East Asian text into single characters.

    This covers the whole text with a sixth as many n-grams as overlapping extraction.
    """
    ngrams = matches(lower(compose(text)), rf"{ALPHABETIC_LETTER}{{1,3}}+|\p{{L}}")
    return coalesce(ngrams, array())


def _hash_ngrams(df: DataFrame, ngrams: Column) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_BUCKETS, inputCol="_grams", outputCol="_features"
    )
    return hashing_tf.transform(df.withColumn("_grams", ngrams))


@dataclass(frozen=True)
class LanguageDetector:
    """A naive Bayes classifier over hashed n-grams, with language codes as class labels.

    Training takes one pass, and feature hashing makes the model size independent of the
    vocabulary, so inference is a projection with no shuffle. With fewer than two codes there is
    nothing to classify and ``model`` is None.
    """

    codes: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, reviews: DataFrame) -> LanguageDetector:
        """Train a detector on the reviews that declare a two-letter language code."""
        word_counts = _count_words(reviews).withColumn(
            "grams", _disjoint_ngrams("word")
        )
        ngram_counts = stage(
            _aggregate_ngram_counts(word_counts, col("grams")),
            codes=collect_set("lang_code"),
        )
        codes = sorted(ngram_counts.figures["codes"])
        if len(codes) < 2:
            return cls(codes, None)
        label_index = array_position(lit(codes), col("lang_code")) - 1
        estimator = NaiveBayes(
            featuresCol="_features",
            weightCol="occurrences",
            predictionCol="_code_index",
            rawPredictionCol="",
            probabilityCol="",
            smoothing=_SMOOTHING,
        )
        training_df = _hash_ngrams(
            ngram_counts.frame.withColumn("label", label_index), array("gram")
        )
        return cls(codes, estimator.fit(training_df))

    def detect(
        self,
        df: DataFrame,
        text: Column | str = "text",
        fallback: str = FALLBACK_LANGUAGE,
    ) -> DataFrame:
        """Add a ``detected_language`` column, using ``fallback`` for text without letters."""
        if self.model:
            predictions = self.model.transform(_hash_ngrams(df, _disjoint_ngrams(text)))
        else:
            predictions = df.withColumn("_code_index", lit(0))
        code = get(
            lit(self.codes).cast("array<string>"), col("_code_index").cast("int")
        )
        detected = coalesce(when(has_letter(text), code), lit(fallback))
        return predictions.select(*df.columns, detected.alias("detected_language"))
