"""Extract complaint subjects (opinion targets) without a language-specific lexicon or grammar.

Words that are strongly overrepresented in complaints, such as "awful" or "slow", are treated as
complaint terms. Their subjects, such as the bed or the breakfast, are praised just as often, so
they are selected from the neutral words nearby. Terms have the format 'language:word'.
"""

from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    signum,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lodgelens.operators.dictionary import Dictionary
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.sentences import tokenize_with_sentence_padding, count_bigrams
from lodgelens.staging import stage

# Spark's stop word list names, keyed by language code.
_STOP_WORD_LISTS = {
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fr": "french",
    "it": "italian",
    "nl": "dutch",
    "pt": "portuguese",
    "ru": "russian",
}
# Word roles, ordered from most to least likely to be a subject.
_NEUTRAL, _MODIFIER, _GRIEVANCE = range(3)

_MAX_TERM_DISTANCE = 5
_MIN_OCCURRENCES = 3
# Thresholds for opinion words: the minimum absolute z-score of a word's count in complaints,
# and the minimum odds ratio, in either direction, of it appearing in one.
_LEAST_EXCESS, _LEAST_ODDS_RATIO = 3.0, 2.0
# Modifiers such as "very" or "seemed" directly precede an opinion word at least this often.
_MIN_MODIFIER_RATIO = 0.25
_MAX_OCCURRENCES_PER_TEXT = 0.9


def term(word: Column | str) -> Column:
    return concat("language", lit(":"), word)


def classify_word_roles(texts: DataFrame, is_complaint: Column) -> DataFrame:
    """Assign a ``role`` to each ``term`` that can be a complaint term or its subject.

    ``texts`` must have ``language`` and ``text`` columns. Positive words, stop words, words that
    occur in nearly every text and words too rare to classify are excluded.
    """
    bigrams = stage(count_bigrams(texts, is_complaint)).frame
    word_counts = bigrams.groupBy("language", "word").agg(
        F.sum("uses").alias("uses"), F.sum("marked_uses").alias("complaining")
    )
    word_polarity = stage(_with_complaint_polarity(word_counts)).frame

    opinion_words = word_polarity.filter(col("leaning") != 0).withColumnRenamed(
        "word", "following"
    )
    modifier_counts = (
        bigrams.join(opinion_words, ["language", "following"], "left_semi")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("modifying"))
    )
    role = (
        when(col("leaning") > 0, _GRIEVANCE)
        .when(col("modifying") >= col("uses") * _MIN_MODIFIER_RATIO, _MODIFIER)
        .otherwise(_NEUTRAL)
    )
    return (
        word_polarity.filter((col("leaning") >= 0) & ~col("is_ubiquitous"))
        .join(modifier_counts, ["language", "word"], "left")
        .select(term("word").alias("term"), role.alias("role"))
        .join(_build_stop_terms(texts), "term", "left_anti")
    )


def with_subjects(complaints: DataFrame, roles: DataFrame) -> DataFrame:
    """Add distinct ``subjects``: the nearest neutral term to each complaint term in its sentence.

    A complaint term with no such term in range, such as "cockroaches", is its own subject.
    """

    def find_subject(role: Column, index: Column) -> Column:
        def build_sort_key(offset: Column) -> Column:
            candidate_role = get("_roles", index + offset)
            candidate = get("_terms", index + offset)
            sort_key = struct(
                candidate_role, F.abs(offset), offset, candidate.alias("term")
            )
            return when(candidate_role.isNotNull(), sort_key)

        candidates = transform(
            sequence(lit(-_MAX_TERM_DISTANCE), lit(_MAX_TERM_DISTANCE)), build_sort_key
        )
        return when(role == _GRIEVANCE, array_min(candidates)["term"])

    # Null padding keeps the search window from crossing sentence boundaries.
    tokenized = complaints.withColumn(
        "_terms", tokenize_with_sentence_padding(term(lit("")), gap=_MAX_TERM_DISTANCE)
    )
    tagged = Dictionary(roles, col("term"), col("role")).look_up(
        tokenized, "_terms", "_roles"
    )
    subjects = array_distinct(array_compact(transform("_roles", find_subject)))
    return tagged.select(*complaints.columns, subjects.alias("subjects"))


def _with_complaint_polarity(word_counts: DataFrame) -> DataFrame:
    """Add ``leaning``: 1 if overrepresented in complaints, -1 if underrepresented, otherwise 0."""
    is_word = col("word") != ""
    complaint_count = col("complaining")
    count = col("uses")
    language_stats = word_counts.groupBy("language").agg(
        F.sum(when(~is_word, count)).alias("texts"),
        (F.sum(when(is_word, complaint_count)) / F.sum(when(is_word, count))).alias(
            "rate"
        ),
    )
    rate = col("rate")
    z_score = try_divide(
        complaint_count - count * rate, sqrt(count * rate * (1 - rate))
    )
    odds = complaint_count * (1 - rate), (count - complaint_count) * rate
    meets_odds_ratio = greatest(*odds) >= least(*odds) * _LEAST_ODDS_RATIO
    is_opinion_word = meets_odds_ratio & (F.abs(z_score) >= _LEAST_EXCESS)
    frequent_words = word_counts.filter(is_word & (count >= _MIN_OCCURRENCES))
    return lookup_join(frequent_words, language_stats, "language", "inner").withColumns(
        {
            "leaning": when(is_opinion_word, signum(z_score)).otherwise(0),
            "is_ubiquitous": count > col("texts") * _MAX_OCCURRENCES_PER_TEXT,
        }
    )


def _build_stop_terms(texts: DataFrame) -> DataFrame:
    terms = " ".join(
        f"{code}:{word}"
        for code, language in _STOP_WORD_LISTS.items()
        for word in _load_stop_words(language)
    )
    one_row = texts.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode(split(lit(terms), " ")).alias("term"))


@cache
def _load_stop_words(language: str) -> list[str]:
    """Load Spark's stop words, splitting contractions at the apostrophe to match the tokenizer."""
    return (
        " ".join(StopWordsRemover.loadDefaultStopWords(language))
        .replace("'", " ")
        .split()
    )
