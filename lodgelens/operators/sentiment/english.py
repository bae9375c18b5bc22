"""English sentiment scoring from word valences, adjusted for nearby words and punctuation.

Implements the core VADER rules and constants from Hutto and Gilbert, "A Parsimonious
Rule-based Model for Sentiment Analysis of Social Media Text", ICWSM 2014.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    element_at,
    get,
    least,
    lit,
    lower,
    nullif,
    sequence,
    size,
    split,
    sqrt,
    struct,
    upper,
    when,
)

from lodgelens.functions.text import occurrences, spaced_tokens
from lodgelens.operators.dictionary import MAX_INLINE_TERMS, Dictionary

CAPITALS_EMPHASIS = 0.733
# Scale factors for a booster's effect at a distance of one, two and three tokens.
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_EMPHASIS, MOST_EXCLAMATIONS = 0.292, 4
# Emphasis by number of question marks: 0, 1, 2, 3, and 4 or more.
QUESTION_EMPHASIS = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALISATION_ALPHA = 15

# Valences that cancel out leave a floating-point error, which emphasis must not amplify.
_EPSILON = 1e-9
_ENTRY_KINDS = ("valence", "booster", "negator")


def english_dictionary(
    lexicon: DataFrame, most_inline_terms: int = MAX_INLINE_TERMS
) -> Dictionary:
    """Index a (term, kind, weight) lexicon, storing each weight in a field named after its kind."""
    weights = (
        when(col("kind") == kind, col("weight")).alias(kind) for kind in _ENTRY_KINDS
    )
    return Dictionary(lexicon, col("term"), struct(*weights), most_inline_terms)


def with_compound_score(
    rows: DataFrame, text: Column, dictionary: Dictionary, into: str = "score"
) -> DataFrame:
    """Score text by valence, adjusted for all caps, boosters, negation, contrast and punctuation."""
    prepared = with_lexicon_entries(
        rows.withColumn("_text", text), spaced_tokens("_text"), dictionary
    )
    has_lowercase = col("_text").rlike(r"\p{Ll}")
    scored = with_summed_score(prepared, _contextual_valence, has_lowercase, into)
    return scored.select(*rows.columns, into)


def _contextual_valence(index: Column) -> Column:
    """Return a token's valence, adjusted for all caps and the three preceding tokens."""

    def apply_modifier(valence: Column, distance: Column) -> Column:
        modifier = lexicon_entry_at(index - distance)
        boosted = boost_magnitude(valence, modifier["booster"] * damping(distance))
        return coalesce(boosted, valence * modifier["negator"], valence)

    base_valence = boost_magnitude(
        lexicon_entry_at(index)["valence"], capitals_emphasis(index)
    )
    return aggregate(modifier_distances(), base_valence, apply_modifier)


def with_lexicon_entries(
    rows: DataFrame, tokens: Column, dictionary: Dictionary
) -> DataFrame:
    """Add three parallel arrays: ``_tokens``, their lowercased ``_terms`` and ``_entries``."""
    # Lowercasing the tokens as one string is much cheaper than applying a lambda to each.
    terms = split(lower(array_join("_tokens", "\n")), "\n")
    tokenized = rows.withColumn("_tokens", tokens).withColumn("_terms", terms)
    return dictionary.look_up(tokenized, "_terms", "_entries")


def with_summed_score(
    rows: DataFrame,
    valence_fn: Callable[[Column], Column],
    emphasize_caps: Column,
    into: str,
) -> DataFrame:
    """Sum the token valences, apply contrast and punctuation weighting, and normalize the result.

    ``rows`` must contain the arrays from ``with_lexicon_entries`` and their source ``_text``.
    """
    contrast_index = col("_contrast")
    total = col("_total")

    def add_token(acc: Column, index: Column) -> Column:
        weight = when(index < contrast_index, BEFORE_CONTRAST).when(
            index > contrast_index, AFTER_CONTRAST
        )
        updated = acc + valence_fn(index) * weight.otherwise(1.0)
        return when(lexicon_entry_at(index)["valence"].isNull(), acc).otherwise(updated)

    text_level_cols = {
        "_contrast": nullif(array_position("_terms", CONTRAST_WORD), lit(0)) - 1,
        "_capitals": when(emphasize_caps, CAPITALS_EMPHASIS).otherwise(0.0),
    }
    indices = sequence(lit(0), size("_entries"))
    boosted_total = when(
        F.abs(total) > _EPSILON, boost_magnitude(total, _punctuation_emphasis())
    )
    return (
        rows.withColumns(text_level_cols)
        .withColumn("_total", aggregate(indices, lit(0.0), add_token))
        .withColumn("_total", boosted_total.otherwise(0.0))
        .withColumn(into, F.round(total / sqrt(total * total + NORMALISATION_ALPHA), 3))
    )


def lexicon_entry_at(index: Column) -> Column:
    """Return a token's lexicon entry, or null if it has none or ``index`` is out of bounds."""
    return get("_entries", index)


def is_all_caps(index: Column) -> Column:
    token = get("_tokens", index)
    return (token != get("_terms", index)) & (token == upper(token))


def capitals_emphasis(index: Column) -> Column:
    return when(is_all_caps(index), col("_capitals")).otherwise(0.0)


def modifier_distances() -> Column:
    return sequence(lit(1), lit(len(BOOSTER_DAMPING)))


def damping(distance: Column) -> Column:
    return element_at(lit(list(BOOSTER_DAMPING)), distance)


def boost_magnitude(value: Column, amount: Column) -> Column:
    return value + when(value < 0, -1.0).otherwise(1.0) * amount


def _punctuation_emphasis() -> Column:
    exclamations = least(occurrences("_text", "!"), lit(MOST_EXCLAMATIONS))
    questions = least(occurrences("_text", "?"), lit(len(QUESTION_EMPHASIS) - 1))
    return exclamations * EXCLAMATION_EMPHASIS + get(
        lit(list(QUESTION_EMPHASIS)), questions
    )
