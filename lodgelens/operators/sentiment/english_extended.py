"""Extended VADER rules for English: emoticons, emoji, idioms and special-case negations."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    from_json,
    get,
    inline,
    java_method,
    lit,
    lower,
    replace,
    sequence,
    upper,
    when,
)
from pyspark.sql.types import ArrayType

from lodgelens import schemas
from lodgelens.functions.text import matches
from lodgelens.operators.dictionary import Dictionary
from lodgelens.operators.sentiment import english

BOOST = 0.293
NEGATION = -0.74
EMPHATIC_NEVER = 1.25

# Built-in negators, intensifiers, hedges, emoticons, emoji and idioms. They supplement the
# lexicon table, which takes precedence when it contains the same term.
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt
    mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt
""".split()
INTENSIFIERS = """
    absolutely amazingly awfully completely considerable considerably decidedly deeply enormous
    enormously entirely especially exceptional exceptionally extreme extremely fabulously fully
    greatly highly hugely incredible incredibly intensely major majorly more most particularly
    purely quite really remarkably so substantially thoroughly total totally tremendous
    tremendously uber unbelievably unusually utter utterly very
""".split()
HEDGES = """
    almost barely hardly kind-of kinda kindof less little marginal marginally occasional
    occasionally partly scarce scarcely slight slightly somewhat sort-of sorta sortof
""".split()
HEDGE_PHRASES = ("just enough", "kind of", "sort of")
# An emoticon consists of eyes, an optional nose and a mouth. The mouth determines its valence.
_EYES, _NOSES = ":;=", ("", "-", "^")
_MOUTHS = {")": 2.0, "))": 2.6, "]": 2.0, "d": 2.3, "p": 1.2, "*": 2.0}
_MOUTHS |= {
    "(": -1.9,
    "((": -2.6,
    "[": -1.9,
    "/": -1.4,
    "\\": -1.3,
    "|": -0.5,
    "@": -2.4,
}
EMOTICONS = {
    **{
        e + n + mouth: valence
        for e in _EYES
        for n in _NOSES
        for mouth, valence in _MOUTHS.items()
    },
    ":-)": 1.3,
    ";)": 0.9,
    ":-(": -1.5,
    ":'(": -2.2,
    "<3": 1.9,
    "</3": -2.9,
    "^^": 1.8,
    "^_^": 2.0,
    "-_-": -1.2,
}
# Common emoji by valence. Other emoji fall back to their Unicode name.
_EMOJI_BY_VALENCE = {
    3.0: "😍🥰🤩😘❤♥💕💖💙💚💯",
    2.0: "👍👌👏🙌😀😃😄😁😊☺😋🤗🥳🎉⭐🌟",
    1.0: "🙂😉😌🙏✨✅",
    -1.0: "😐😑😕🙁🙄😬",
    -2.0: "👎☹😞😔😟😒😢😩😫😖😤❌",
    -3.0: "😠😡🤬😭😱🤢🤮💔💩",
}
EMOJI = {
    emoji: valence for valence, group in _EMOJI_BY_VALENCE.items() for emoji in group
}

# Phrases treated as a single token, whose valence overrides that of the individual words.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

_EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1FB00))
_EMOJI = (
    "[" + "".join(f"{chr(block[0])}-{chr(block[-1])}" for block in _EMOJI_BLOCKS) + "]"
)


def extended_dictionary(lexicon: DataFrame) -> Dictionary:
    """Index a (term, kind, weight) lexicon together with the built-in supplemental terms."""
    supplement = _build_supplemental_lexicon(lexicon.sparkSession).join(
        lexicon, "term", "left_anti"
    )
    return english.english_dictionary(lexicon.unionByName(supplement))


def with_extended_score(
    rows: DataFrame, text: Column, dictionary: Dictionary, into: str = "score"
) -> DataFrame:
    """Score text with the full rule set. ``dictionary`` must come from ``extended_dictionary``."""
    normalized = _with_emoji_as_tokens(rows.withColumn("_text", text), dictionary)
    prepared = english.with_lexicon_entries(normalized, _tokens("_text"), dictionary)
    has_non_caps_token = exists(
        "_tokens", lambda token: (token != upper(token)) | (token == lower(token))
    )
    scored = english.with_summed_score(
        prepared, _contextual_valence, has_non_caps_token, into
    )
    return scored.select(*rows.columns, into)


def _build_supplemental_lexicon(spark: SparkSession) -> DataFrame:
    entries = [
        *((term, "negator", NEGATION) for term in NEGATORS),
        *((term, "booster", BOOST) for term in INTENSIFIERS),
        *((term, "booster", -BOOST) for term in HEDGES),
        *(
            (term, "valence", valence)
            for term, valence in (EMOTICONS | EMOJI | IDIOMS).items()
        ),
    ]
    records = json.dumps(
        [dict(zip(schemas.ENGLISH_LEXICON.names, entry)) for entry in entries]
    )
    parsed = from_json(lit(records), ArrayType(schemas.ENGLISH_LEXICON))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _with_emoji_as_tokens(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Pad each emoji in ``_text`` with spaces, using its Unicode name if not in the dictionary."""

    def call_character_method(method: str) -> Column:
        return java_method(lit("java.lang.Character"), lit(method), col("code_point"))

    blocks = (sequence(lit(block[0]), lit(block[-1])) for block in _EMOJI_BLOCKS)
    one_row = rows.sparkSession.range(1, numPartitions=1)
    code_points = one_row.select(explode(concat(*blocks)).alias("code_point"))
    names = Dictionary(
        code_points,
        call_character_method("toString"),
        lower(call_character_method("getName")),
    )

    def replace_emoji(acc: Column, emoji: Column) -> Column:
        token = when(emoji["_entry"].isNull(), emoji["_name"]).otherwise(
            emoji["_emoji"]
        )
        return replace(acc, emoji["_emoji"], concat_ws(" ", lit(""), token, lit("")))

    with_emoji = rows.withColumn("_emoji", array_distinct(matches("_text", _EMOJI)))
    enriched = dictionary.look_up(
        names.look_up(with_emoji, "_emoji", "_name"), "_emoji", "_entry"
    )
    replaced_text = aggregate(
        arrays_zip("_emoji", "_name", "_entry"), col("_text"), replace_emoji
    )
    return enriched.withColumn("_text", replaced_text)


def _tokens(text: str) -> Column:
    """Tokenize on whitespace, keeping each idiom as a single token.

    To preserve emoticons, outer punctuation is only stripped if at least three characters remain.
    """
    non_space = r"\P{IsWhite_Space}"
    punct = r"\p{Punct}"
    word = f"(?i:{'|'.join(IDIOMS)})(?={punct}*+(?!{non_space}))|{non_space}{{3,}}(?<!{punct})"
    return matches(text, f"(?:{punct}++(?={word}))?({word}|{non_space}+){punct}*", 1)


def _term_at(index: Column) -> Column:
    return coalesce(get("_terms", index), lit(""))


def _contextual_valence(index: Column) -> Column:
    """Return a token's valence after applying all rules that depend on nearby tokens."""
    terms = {offset: _term_at(index + offset) for offset in range(-3, 2)}

    def phrase(first: int, last: int) -> Column:
        return concat_ws(" ", *(terms[offset] for offset in range(first, last + 1)))

    valence = english.lexicon_entry_at(index)["valence"]
    follows_no = (
        (terms[-1] == "no")
        | (terms[-2] == "no")
        | ((terms[-3] == "no") & terms[-1].isin("or", "nor"))
    )
    is_hedged = phrase(-2, -1).isin(*HEDGE_PHRASES) | phrase(-3, -2).isin(
        *HEDGE_PHRASES
    )
    base_valence = english.boost_magnitude(
        valence * when(follows_no, NEGATION).otherwise(1.0),
        english.capitals_emphasis(index) - when(is_hedged, BOOST).otherwise(0.0),
    )
    adjusted = aggregate(
        english.modifier_distances(),
        base_valence,
        lambda acc, distance: _apply_modifier(acc, index, distance),
    )

    follows_least = (terms[-1] == "least") & ~terms[-2].isin("at", "very")
    negates_next = (terms[0] == "no") & english.lexicon_entry_at(index + 1)[
        "valence"
    ].isNotNull()
    is_modifier_only = negates_next | (phrase(0, 1) == "kind of")
    return adjusted * when(is_modifier_only, 0.0).when(
        follows_least, NEGATION
    ).otherwise(1.0)


def _apply_modifier(valence: Column, index: Column, distance: Column) -> Column:
    """Adjust ``valence`` for a booster or negator ``distance`` tokens before ``index``."""
    position = index - distance
    modifier = english.lexicon_entry_at(position)
    term = _term_at(position)
    boost = (
        modifier["booster"] + english.capitals_emphasis(position)
    ) * english.damping(distance)

    def is_negator_before(negator: str, *next_terms: str) -> Column:
        has_next_term = _term_at(index - 1).isin(*next_terms) | _term_at(
            position + 1
        ).isin(*next_terms)
        return (distance > 1) & (term == negator) & has_next_term

    factor = (
        when(is_negator_before("never", "so", "this"), EMPHATIC_NEVER)
        .when(is_negator_before("without", "doubt"), 1.0)
        .otherwise(coalesce(modifier["negator"], when(term.contains("n't"), NEGATION)))
    )
    return coalesce(english.boost_magnitude(valence, boost), valence * factor, valence)
