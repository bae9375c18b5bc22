"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

To catch obfuscated values, a chain of transducers normalizes homoglyphs, spelled-out digits and
words such as "at" or "dot". Each records its edits, so matches in the normalized text map back to
exact source offsets. Detection takes a single pass over the texts and is linear in their length.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lodgelens.llm.tasks import apply_text_udf

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,disguised:boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(("kind", "start", "end", "disguised"), ("string", "int64", "int64", "bool"))
    )
)

# The lookbehinds and possessive quantifiers don't affect matches; they avoid rescanning long runs.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL_PATTERN = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN.pattern}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic letters, Greek letters and punctuation, paired with their ASCII look-alikes.
_HOMOGLYPHS = (
    ("асеһіјорѕхуАВСЕНІЈКМОРЅТХУ", "acehijopsxyABCEHIJKMOPSTXY"),
    ("αικορυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aikopuvABEHIKMNOPTXYZ"),
    ("。−", ".-"),
)
_HOMOGLYPH_TO_ASCII = {
    glyph: char for glyphs, chars in _HOMOGLYPHS for glyph, char in zip(glyphs, chars)
}
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_NAME_TO_DIGIT = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_AMBIGUOUS_ARTICLE = "un"
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"

_NON_LATIN_PATTERN = "[^\x01-\x7f\xc0-\u024f]"
_DIGIT_NAME_PATTERN = rf"(?ai:{'|'.join(_NAME_TO_DIGIT)})\b"
_OPEN = r" {0,3}[\[({<] {0,3}"
_CLOSE = r" {0,3}[\])}>] {0,3}"
_OBFUSCATED_DOT_PATTERN = (
    rf"(?:{_OPEN}(?ai:{_DOT_NAMES}|\.){_CLOSE}| (?ai:{_DOT_NAMES}) )"
)
# A bare "at" is ordinary prose unless an obfuscated domain follows.
_OBFUSCATED_AT_PATTERN = (
    rf"{_OPEN}(?ai:{_AT_NAMES}|@){_CLOSE}| (?:@|AT) "
    rf"| (?ai:{_AT_NAMES}) (?=[A-Za-z0-9.-]++{_OBFUSCATED_DOT_PATTERN}[A-Za-z])"
)
# Texts that don't match this pattern can't contain an identifier, even an obfuscated one.
_PREFILTER_PATTERN = (
    rf"[0-9@\[({{<]|{_NON_LATIN_PATTERN}| AT |(?i:\b(?:{_DOT_NAMES}|{_AMBIGUOUS_ARTICLE}[ -]{_AMBIGUOUS_ARTICLE}|"
    rf"{'|'.join(name for name in _NAME_TO_DIGIT if name != _AMBIGUOUS_ARTICLE)})\b)"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class Edit(NamedTuple):
    """A mapping from a range of a transducer's output to the input range it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shift subsequent offsets."""
        edits: list[Edit] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.replace(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


@lru_cache(maxsize=2**14)
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Cf", "Pd"):
        return "-" if category == "Pd" else ""
    normalized = "".join(
        _HOMOGLYPH_TO_ASCII.get(c, c) for c in unicodedata.normalize("NFKC", character)
    )
    return normalized if normalized.isascii() else character


def _normalize_digit_names(match: re.Match) -> str:
    names = re.split("[ -]", match[0].lower())
    return (
        match[0]
        if names == [_AMBIGUOUS_ARTICLE]
        else "".join(_NAME_TO_DIGIT[name] for name in names)
    )


TRANSDUCERS = (
    Transducer(
        re.compile(_NON_LATIN_PATTERN), lambda match: _normalize_character(match[0])
    ),
    Transducer(
        re.compile(rf"\b{_DIGIT_NAME_PATTERN}(?:[ -]{_DIGIT_NAME_PATTERN})*"),
        _normalize_digit_names,
    ),
    Transducer(
        re.compile(
            rf"(?<=[A-Za-z0-9])(?=[ \[({{<])(?:({_OBFUSCATED_AT_PATTERN})|{_OBFUSCATED_DOT_PATTERN})(?=[A-Za-z0-9])"
        ),
        lambda match: "@" if match[1] else ".",
    ),
    Transducer(re.compile(r"\b(?ai:plus) (?=[0-9])"), lambda _: "+"),
)


def personal_data_spans(text: Column | str = "text") -> Column:
    """Return the PII spans in the full text as ``SPANS_SCHEMA``, sorted by kind and then offset.

    Offsets are in code points of the source and end-exclusive. Direct matches are the leftmost
    non-overlapping matches of each kind, minus those that fail validation: IP octets up to 255,
    cards of 16 to 19 digits with a valid Luhn checksum, phones of 8 to 15 digits. Direct matches
    are always kept. Spans found only after normalization are added and flagged as ``disguised``.
    A null text has no spans.
    """
    return apply_text_udf(
        lambda texts: pa.array(_find_spans_batch(texts), _SPANS_ARROW_TYPE),
        SPANS_SCHEMA,
        text,
    )


def redact_personal_data(text: Column | str = "text") -> Column:
    """Replace each group of overlapping spans with a tag like ``[EMAIL]``; null becomes empty."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _find_spans_batch(texts)), pa.string()
        )

    return apply_text_udf(redact_batch, "string", text)


def find_spans(text: str) -> list[Span]:
    normalized_text, edit_history = text, []
    for transducer in TRANSDUCERS:
        normalized_text, edits = transducer.rewrite(normalized_text)
        edit_history.append(edits)
    direct_spans = set(_detect_pii(text))
    normalized_spans = set()
    for kind, start, end in (
        _detect_pii(normalized_text) if normalized_text != text else ()
    ):
        for edits in reversed(edit_history):
            start = _get_source_range(edits, start)[0]
            end = _get_source_range(edits, end - 1)[1]
        normalized_spans.add((kind, start, end))
    spans = (
        Span(*span, disguised=span not in direct_spans)
        for span in direct_spans | normalized_spans
    )
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _get_source_range(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input range that produced the output character at ``position``."""
    num_prior_edits = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_prior_edits:
        edit = edits[num_prior_edits - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    end = 0 if "@" in text else len(text)
    while match := _EMAIL_PATTERN.match(text, end) or _NEXT_EMAIL_PATTERN.search(
        text, end
    ):
        yield "email", *match.span()
        end = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_valid_ipv4),
        ("card", _CARD_PATTERN, _is_valid_card_number),
        (
            "phone",
            _PHONE_PATTERN,
            lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
        ),
    ):
        yield from ((kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0]))


def _is_valid_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _redact(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= end:
            parts += [text[end : span.start], f"[{span.kind.upper()}]"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])
