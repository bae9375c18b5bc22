"""Unicode-aware trimming, tokenising and normalising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    greatest,
    isnotnull,
    java_method,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    translate,
    when,
    zip_with,
)

# The characters with Unicode's White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Scripts tokenised per character: Thai and all code points from the CJK radicals upwards.
_SYLLABIC_RANGES = r"\x{0E00}-\x{0E7F}\x{2E80}-\x{10FFFF}"
ALPHABETIC_LETTER = rf"[\p{{L}}&&[^{_SYLLABIC_RANGES}]]"
ANY_SCRIPT_WORD = rf"{ALPHABETIC_LETTER}+|\p{{L}}"

_ICU_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains a letter in any script; false for null."""
    return coalesce(rlike(text, lit(r"\p{L}")), lit(False))


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column | str) -> Column:
    """Tokenise the lowercased text into runs of letters, numbers and underscores."""
    return matches(lower(text), f"[{WORD_CHARACTERS}]+")


def words_of_any_script(text: Column | str) -> Column:
    """Tokenise into lowercase NFC words, with one token per character in East Asian scripts."""
    return matches(lower(compose(text)), ANY_SCRIPT_WORD)


def spaced_tokens(text: Column | str) -> Column:
    """Split on whitespace and strip each token's surrounding ASCII punctuation, preserving case.

    Internal punctuation is kept, so "wasn't" and "check-in" are one token each.
    """
    return matches(
        text, r"[^\p{IsWhite_Space}\p{Punct}]\P{IsWhite_Space}*(?<!\p{Punct})"
    )


def word_bigrams(tokens: Column | str) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    bigram_count = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, lit(1), bigram_count),
        F.slice(tokens, lit(2), bigram_count),
        lambda first, second: concat(first, lit(" "), second),
    )


def occurrences(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring`` in the text."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("int")


def _normalize(text: Column | str, method: str) -> Column:
    # Spark SQL has no normalisation function, but calling its bundled ICU avoids a Python UDF.
    normalized = java_method(lit(_ICU_NORMALIZER_CLASS), lit(method), text, lit(False))
    return when(isnotnull(text), normalized)


def compose(text: Column | str) -> Column:
    """Normalise the text to Unicode NFC.

    Spark allows this only in projections and filters, and won't push later filters down past it.
    """
    return _normalize(text, "compose")


def fold_place(name: Column | str) -> Column:
    """Trim, lowercase and strip accents from a place name: ' Đà Nẵng' becomes 'da nang'."""
    decomposed = _normalize(lower(trim(name)), "decompose")
    return translate(regexp_replace(decomposed, r"\p{M}", ""), "đ", "d")
