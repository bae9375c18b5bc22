"""Aspect-level ratings and sentiment for each hotel (rooms, service, etc.)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    lower,
    reverse,
    split,
    transform,
)

from lodgelens.functions.documents import object_members
from lodgelens.functions.labels import is_negative, is_positive
from lodgelens.functions.language import language_group
from lodgelens.functions.measures import safe_divide
from lodgelens.functions.nulls import all_not_null
from lodgelens.functions.text import WORD_CHARACTERS, matches
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.sentiment.english import (
    english_dictionary,
    with_compound_score,
)
from lodgelens.sources.tables import read_table
from lodgelens.staging import stage

# English keywords used to match a clause to each aspect.
ASPECT_WORDS = {
    "rooms": ("room", "rooms", "bathroom", "shower", "balcony"),
    "sleep": ("bed", "beds", "mattress", "pillow", "pillows"),
    "service": ("staff", "service", "manager", "reception", "housekeeping"),
    "food": ("breakfast", "buffet", "restaurant", "food", "coffee", "dinner"),
    "facilities": ("pool", "spa", "gym", "garden", "lift", "wifi", "parking"),
    "location": ("location", "view", "beach", "neighbourhood"),
    "value": ("price", "prices", "value"),
}
_ASPECT_BY_WORD = {
    word: aspect for aspect, words in ASPECT_WORDS.items() for word in words
}
_ASPECT_WORD_PATTERN = (
    f"(?<![{WORD_CHARACTERS}])(?i:{'|'.join(_ASPECT_BY_WORD)})(?![{WORD_CHARACTERS}])"
)
# Split at "but" or after closing punctuation, which is kept because it can add emphasis.
_STATEMENT_BREAK_PATTERN = r"(?<=[.!?;\n])(?![.!?;\n])| (?i:but) "
# A clause extends through the first aspect keyword to the last comma before the next keyword.
_CLAUSE_PATTERN = rf"(?s)\G.*?{_ASPECT_WORD_PATTERN}[^,]*+(?:,(?![^,]*?{_ASPECT_WORD_PATTERN})[^,]*+)*+,?"


def aspect_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse aspect ratings and compare each hotel's average with the overall average.

    A valid rating is a member of ``additional_ratings`` whose value is an integer from 1 to 5. For
    duplicate keys, only the last occurrence is used.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews")
    columns = ("hotel_id", "additional_ratings")
    documents = repartition_small_scan(
        reviews.select(*columns).filter(all_not_null(*columns))
    )
    reversed_members = documents.withColumn(
        "members", reverse(object_members("additional_ratings"))
    )
    rating = col("value").cast("int")

    def is_valid_rating(member: Column, index: Column) -> Column:
        is_last_occurrence = array_position("members.name", member["name"]) == index + 1
        return member["value"].isin("1", "2", "3", "4", "5") & is_last_occurrence

    by_hotel = stage(
        reversed_members.select(
            "hotel_id", inline(F.filter("members", is_valid_rating))
        )
        .groupBy("hotel_id", col("name").alias("aspect"))
        .agg(
            count("*").alias("mark_count"),
            F.sum(rating).alias("mark_sum"),
            count_if(rating <= 2).alias("low_marks"),
        )
    ).frame
    overall_rating = (F.sum("mark_sum") / F.sum("mark_count")).alias("overall_mark")
    overall = by_hotel.groupBy("aspect").agg(overall_rating)
    average_rating = safe_divide("mark_sum", "mark_count").alias("average_mark")
    return lookup_join(by_hotel, overall, "aspect", "inner").select(
        "hotel_id", "aspect", "mark_count", average_rating, "low_marks", "overall_mark"
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per hotel and aspect from English reviews.

    Many reviews have no aspect ratings, and a single score per review hides mixed opinions, such
    as good staff but a bad bed. Each clause that mentions an aspect is therefore scored separately.
    Clauses are split at sentence boundaries, at "but", and at a comma between two aspects.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews").filter(
        language_group("language") == "en"
    )
    mentions = (
        repartition_small_scan(
            reviews.select("hotel_id", "text").filter(all_not_null("hotel_id", "text"))
        )
        .select(
            "hotel_id",
            explode(split("text", _STATEMENT_BREAK_PATTERN)).alias("statement"),
        )
        .select(
            "hotel_id", explode(matches("statement", _CLAUSE_PATTERN)).alias("clause")
        )
        .withColumn("aspect", explode(_extract_aspects("clause")))
    )
    dictionary = english_dictionary(read_table(spark, data_dir, "english_lexicon"))
    return (
        with_compound_score(mentions, col("clause"), dictionary)
        .groupBy("hotel_id", "aspect")
        .agg(
            count("*").alias("mention_count"),
            avg("score").alias("average_sentiment"),
            count_if(is_positive("score")).alias("positive_mentions"),
            count_if(is_negative("score")).alias("negative_mentions"),
        )
    )


def _extract_aspects(text_column: str) -> Column:
    aspect_map = create_map(
        *(lit(item) for pair in _ASPECT_BY_WORD.items() for item in pair)
    )
    keywords = matches(lower(text_column), _ASPECT_WORD_PATTERN)
    return array_distinct(transform(keywords, lambda word: aspect_map[word]))
