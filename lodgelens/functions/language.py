"""Derive traveller origin and sentiment scorer routing from a review's declared language."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_substr,
    rlike,
    try_element_at,
    when,
)

from lodgelens.functions.text import trim

# Maps each language code to a traveller origin label.
COUNTRY_LABELS = {
    "vi": "Vietnam",
    "en": "English-speaking",
    "ru": "Russia",
    "ko": "Korea",
    "ja": "Japan",
    "zh": "China",
    "fr": "France",
    "de": "Germany",
    "es": "Spain",
    "it": "Italy",
}
OTHER_COUNTRY = "Other/Unknown"

LEXICON_ROUTE = "lexicon"
COMPOUND_ROUTE = "compound"

# Letters almost unique to Vietnamese, and the percentage of characters they must exceed in a text.
_VIETNAMESE_LETTER_PATTERN = "[Ă-ăĐ-đƠ-ơƯ-ưẠ-ỹ]"
_VIETNAMESE_PERCENT_THRESHOLD = 5


def normalize_language_code(language: Column | str) -> Column:
    """Trim and lowercase the declared language code."""
    return lower(trim(language))


def usable_code(language: Column | str) -> Column:
    """Return the normalised code if it is one to four letters, else null (as for 'en-US')."""
    return regexp_substr(normalize_language_code(language), lit(r"^[a-z]{1,4}\z"))


def primary_code(language: Column | str) -> Column:
    """Like ``usable_code``, but strip the region subtag first: 'en-US' and 'en_AU' become 'en'."""
    return regexp_substr(
        normalize_language_code(language), lit(r"^[a-z]{1,4}(?=[-_]|\z)")
    )


def two_letter_code(language: Column | str) -> Column:
    """Return the normalised code if it is two letters, else null. Models train only on these."""
    return regexp_substr(normalize_language_code(language), lit(r"^[a-z]{2}\z"))


def country_label(code: Column | str) -> Column:
    """Map a language code to its traveller origin label, preserving nulls."""
    labels = create_map(
        *(lit(item) for pair in COUNTRY_LABELS.items() for item in pair)
    )
    return coalesce(try_element_at(labels, code), when(isnotnull(code), OTHER_COUNTRY))


def language_group(language: Column | str) -> Column:
    """Return 'vi' or 'en' if the declared code has that prefix, else 'other'."""
    code = normalize_language_code(language)
    return (
        when(code.startswith("vi"), "vi")
        .when(code.startswith("en"), "en")
        .otherwise("other")
    )


def declared_route(language: Column | str) -> Column:
    """Select the scorer by declared language; null if it must be inferred from the text."""
    code = normalize_language_code(language)
    return when(code.startswith("vi"), LEXICON_ROUTE).when(
        code.startswith("en"), COMPOUND_ROUTE
    )


def looks_vietnamese(text: Column | str) -> Column:
    """Detect Vietnamese heuristically from the proportion of Vietnamese-specific letters."""
    vietnamese_count = regexp_count(text, lit(_VIETNAMESE_LETTER_PATTERN)).cast(
        "bigint"
    )
    char_count = length(lower(text)).cast("bigint")
    # Cheap pre-filter: most texts have no characters in these wider code point ranges.
    is_candidate = rlike(text, lit("[Ă-ưẠ-ỹ]"))
    return is_candidate & (
        vietnamese_count * 100 > char_count * _VIETNAMESE_PERCENT_THRESHOLD
    )
