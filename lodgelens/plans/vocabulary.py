"""Term frequencies and sentiment vocabulary derived from review text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from lodgelens.functions.labels import has_valid_rating, is_negative, is_positive
from lodgelens.functions.language import language_group
from lodgelens.functions.text import spaced_tokens, words
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.ranking import top_per_group
from lodgelens.operators.sentiment.english import english_dictionary
from lodgelens.sources.tables import read_table
from lodgelens.sources.warehouse import Warehouse
from lodgelens.staging import stage

NEGATION_WINDOW = 3

# Pseudo-count of average-rated reviews that shrinks each word's learned weight towards zero.
_PRIOR_REVIEWS = 20


def _filter_english_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(isnotnull("text") & (language_group("language") == "en"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and total, positive and negative reviews per language group and token."""
    reviews = read_table(spark, data_dir, "hotel_reviews").filter(isnotnull("text"))
    texts = repartition_small_scan(
        reviews.select("language", "sentiment_score", "text")
    )
    sorted_tokens = texts.select(
        language_group("language").alias("language_group"),
        "sentiment_score",
        sort_array(words("text")).alias("token"),
    )
    # Tokens are sorted, so one that differs from its predecessor is a first occurrence in its
    # review. This counts reviews and occurrences in one aggregation, without shuffling by review.
    with_previous = arrays_zip("token", array_prepend("token", "").alias("previous"))
    is_first = col("token") != col("previous")
    return (
        sorted_tokens.select("language_group", "sentiment_score", inline(with_previous))
        .filter(isnotnull("token"))
        .groupBy("language_group", "token")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first).alias("review_count"),
            count_if(is_first & is_positive()).alias("positive_reviews"),
            count_if(is_first & is_negative()).alias("negative_reviews"),
        )
    )


def hotel_praise_and_complaints(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return each hotel's top praise and complaint terms, ranked by English review count.

    Terms up to ``NEGATION_WINDOW`` tokens after a negator are excluded, e.g. 'not clean'.
    """

    def to_mention(entry: Column, index: Column) -> Column:
        preceding = (
            get("entries", index - offset) for offset in range(1, NEGATION_WINDOW + 1)
        )
        negation = coalesce(*(previous["negator"] for previous in preceding))
        polarity = when(entry["valence"] > 0, "praise").otherwise("complaint")
        mention = struct(polarity.alias("side"), get("terms", index).alias("term"))
        return when(entry["valence"].isNotNull() & negation.isNull(), mention)

    reviews = _filter_english_reviews(read_table(spark, data_dir, "hotel_reviews"))
    texts = repartition_small_scan(
        reviews.select("hotel_id", "text").filter(isnotnull("hotel_id"))
    )
    tokenised = texts.withColumn("terms", spaced_tokens(lower("text")))
    dictionary = english_dictionary(read_table(spark, data_dir, "english_lexicon"))
    mentions = array_distinct(array_compact(transform("entries", to_mention)))
    counts = (
        dictionary.look_up(tokenised, "terms", "entries")
        .select("hotel_id", inline(mentions))
        .groupBy("hotel_id", "side", "term")
        .agg(count("*").alias("review_count"))
    )
    ranked = top_per_group(
        counts, ["hotel_id", "side"], [desc("review_count"), "term"], top
    )
    return ranked.select("hotel_id", "side", "position", "term", "review_count")


def lexicon_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_reviews: int = 30,
    suggestions: int = 200,
) -> DataFrame:
    """Learn a weight for every frequent English word from the star ratings of its reviews.

    The weight is the smoothed difference between those reviews' mean rating and the global mean.
    All weights are written to ``learned_word_weights`` and returned. The words missing from the
    lexicon with the largest absolute weights are written to ``lexicon_suggestions``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    reviews = _filter_english_reviews(warehouse.read("hotel_reviews")).filter(
        has_valid_rating()
    )
    lexicon = warehouse.read("english_lexicon").withColumnRenamed("term", "token")
    valences = lexicon.filter(col("kind") == "valence").select(
        "token", col("weight").alias("lexicon_weight")
    )
    weights = _learn_word_weights(reviews, min_reviews).join(valences, "token", "left")
    saved_weights = warehouse.table("learned_word_weights").replace(weights).frame
    candidates = saved_weights.join(lexicon, "token", "left_anti").drop(
        "lexicon_weight"
    )
    top_candidates = candidates.orderBy(desc(F.abs("learned_weight")), "token").limit(
        suggestions
    )
    warehouse.table("lexicon_suggestions").replace(top_candidates)
    return saved_weights


def _learn_word_weights(rated_reviews: DataFrame, min_reviews: int) -> DataFrame:
    # Append an empty sentinel token to every review to compute the global mean in the same pass.
    tokens = array_append(array_distinct(words("text")), "")
    is_word = col("token") != ""
    review_count = col("review_count")
    stats = stage(
        repartition_small_scan(rated_reviews.select("rating", "text"))
        .select("rating", explode(tokens).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("review_count"), avg("rating").alias("stars"))
        .filter((review_count >= min_reviews) | ~is_word),
        mean=F.max(when(~is_word, col("stars"))),
    )
    weight = (
        (col("stars") - lit(stats.figures["mean"]))
        * review_count
        / (review_count + _PRIOR_REVIEWS)
    )
    return stats.frame.filter(is_word).select(
        "token", review_count, weight.alias("learned_weight")
    )
