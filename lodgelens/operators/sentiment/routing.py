"""Route each review to the sentiment scorer for its language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from lodgelens.functions.language import (
    COMPOUND_ROUTE,
    LEXICON_ROUTE,
    declared_route,
    looks_vietnamese,
)
from lodgelens.operators.language_detection import LanguageDetector
from lodgelens.operators.sentiment.english import (
    english_dictionary,
    with_compound_score,
)
from lodgelens.operators.sentiment.english_extended import (
    extended_dictionary,
    with_extended_score,
)
from lodgelens.operators.sentiment.vietnamese import with_lexicon_score


def is_scorable() -> Column:
    """Return whether a review has the non-null ID and text required for scoring."""
    return isnotnull("review_id") & isnotnull("text")


class ReviewScorer:
    """Scores Vietnamese reviews with the built-in lexicon, and all others with the English rules.

    Reviews are routed by their declared language. If that yields no route, the language is
    inferred from the text, using ``detector`` if provided or the share of Vietnamese letters
    otherwise. ``full_rules`` adds emoticons, emoji, idioms and special-case negations to the
    English rules.
    """

    def __init__(
        self,
        english_lexicon: DataFrame,
        *,
        full_rules: bool = False,
        detector: LanguageDetector | None = None,
    ):
        build_dictionary = extended_dictionary if full_rules else english_dictionary
        self._dictionary = build_dictionary(english_lexicon)
        self._with_english_score = (
            with_extended_score if full_rules else with_compound_score
        )
        self._detector = detector

    def rescore(self, reviews: DataFrame, condition: Column | None = None) -> DataFrame:
        """Set ``sentiment_score`` and add ``route``, by default for all scorable reviews.

        Rows that don't match ``condition`` keep their score and get a null route. Both scorers run
        in a single pass, each processing only the texts routed to it.
        """
        routed = self._with_route(
            reviews, is_scorable() if condition is None else condition
        )
        use_lexicon = col("route") == LEXICON_ROUTE
        use_rules = col("route") == COMPOUND_ROUTE
        vi_text = when(use_lexicon, col("text"))
        en_text = when(use_rules, col("text"))
        scored = with_lexicon_score(routed, vi_text, "_by_lexicon")
        scored = self._with_english_score(
            scored, en_text, self._dictionary, "_by_rules"
        )
        score = when(use_lexicon, col("_by_lexicon")).when(use_rules, col("_by_rules"))
        rescored = scored.withColumn(
            "sentiment_score", score.otherwise(col("sentiment_score"))
        )
        return rescored.select(routed.columns)

    def _with_route(self, reviews: DataFrame, condition: Column) -> DataFrame:
        declared = declared_route("language")
        if self._detector:
            unrouted_text = when(condition & declared.isNull(), col("text"))
            df = self._detector.detect(reviews, unrouted_text)
            is_vietnamese = col("detected_language") == "vi"
        else:
            df = reviews
            is_vietnamese = looks_vietnamese("text")
        detected = when(is_vietnamese, LEXICON_ROUTE).otherwise(COMPOUND_ROUTE)
        route = when(condition, coalesce(declared, detected))
        return df.select(*reviews.columns, route.alias("route"))
